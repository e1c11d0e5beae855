"""Declared schemas of the raw tables and column lists of the built tables."""

from __future__ import annotations

from pyspark.sql import types as T

ORDERS = "shop_orders"
CUSTOMERS = "shop_customers"
PRODUCTS = "shop_products"
SNAPSHOTS = "customer_snapshots"
QUALITY_RULES = "quality_rules"
RAW_TABLES = (ORDERS, CUSTOMERS, PRODUCTS)

RAW_SCHEMAS: dict[str, T.StructType] = {
    ORDERS: T.StructType(
        [
            T.StructField("order_id", T.StringType()),
            T.StructField("customer_id", T.StringType()),
            T.StructField("product_id", T.StringType()),
            T.StructField("order_date", T.StringType()),
            T.StructField("quantity", T.LongType()),
            T.StructField("unit_price", T.DoubleType()),
            T.StructField("discount", T.DoubleType()),
            T.StructField("amount", T.DoubleType()),
            T.StructField("status", T.StringType()),
            T.StructField("payment_method", T.StringType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    CUSTOMERS: T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("segment", T.StringType()),
            T.StructField("signup_date", T.StringType()),
            T.StructField("is_active", T.BooleanType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    PRODUCTS: T.StructType(
        [
            T.StructField("product_id", T.StringType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("cost", T.DoubleType()),
            T.StructField("brand", T.StringType()),
            T.StructField("is_available", T.BooleanType()),
            T.StructField("created_at", T.TimestampType()),
        ]
    ),
    SNAPSHOTS: T.StructType(
        [
            T.StructField("customer_id", T.StringType()),
            T.StructField("snapshot_date", T.DateType()),
            T.StructField("customer_name", T.StringType()),
            T.StructField("city", T.StringType()),
            T.StructField("region", T.StringType()),
            T.StructField("segment", T.StringType()),
        ]
    ),
    QUALITY_RULES: T.StructType(
        [
            T.StructField("rule_id", T.LongType()),
            T.StructField("table_name", T.StringType()),
            T.StructField("rule", T.StringType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("min_value", T.DoubleType()),
            T.StructField("max_value", T.DoubleType()),
            T.StructField("allowed_values", T.ArrayType(T.StringType())),
        ]
    ),
}

# Key of each raw table, and the load-time column that orders its copies.
RAW_KEYS = {ORDERS: "order_id", CUSTOMERS: "customer_id", PRODUCTS: "product_id"}
LOAD_TIME = "created_at"

# Columns every raw table must carry before anything is built from it.
REQUIRED_COLUMNS = {
    ORDERS: ("order_id", "customer_id", "product_id", "amount", "order_date"),
    CUSTOMERS: ("customer_id", "customer_name", "city", "region"),
    PRODUCTS: ("product_id", "product_name", "category", "price"),
}

# Order statuses staging keeps, compared exactly.
VALID_STATUSES = ("completed", "pending", "cancelled", "refunded")
COMPLETED = "completed"

# Share of an order's amount booked as profit in staging.
STAGING_PROFIT_RATE = 0.35

# Calendar covered by the date dimension.
CALENDAR_START = "2022-01-01"
CALENDAR_END = "2024-12-31"

# Validity columns of the customer dimension when no history is kept.
DIM_VALID_FROM = "2022-01-01"
OPEN_VALID_TO = "9999-12-31"

STG_ORDERS_COLUMNS = (
    "order_id", "customer_id", "product_id", "order_date", "quantity", "unit_price",
    "discount", "amount", "status", "payment_method", "created_at", "order_year",
    "order_month", "order_quarter", "order_dow", "is_weekend", "revenue", "profit",
)
STG_CUSTOMERS_COLUMNS = (
    "customer_id", "customer_name", "email", "city", "region", "segment", "signup_date",
    "is_active", "created_at",
)
STG_PRODUCTS_COLUMNS = (
    "product_id", "product_name", "category", "price", "cost", "brand", "is_available",
    "created_at", "margin",
)
DIM_CUSTOMERS_COLUMNS = (
    "customer_id", "customer_name", "email", "city", "region", "segment", "signup_date",
    "is_active", "valid_from", "valid_to", "is_current", "record_hash",
)
DIM_PRODUCTS_COLUMNS = (
    "product_id", "product_name", "category", "brand", "price", "cost", "margin",
    "is_available",
)
DIM_DATE_COLUMNS = (
    "date_id", "full_date", "year", "quarter", "month", "month_name", "week", "day",
    "day_name", "is_weekend", "is_month_end", "is_quarter_end",
)
FACT_ORDERS_COLUMNS = (
    "order_id", "customer_id", "product_id", "date_id", "order_date", "order_year",
    "order_month", "order_quarter", "quantity", "unit_price", "discount", "discount_amount",
    "gross_revenue", "net_revenue", "cogs", "gross_profit", "status", "payment_method",
    "city", "region", "segment", "category", "brand", "is_weekend",
)
MART_MONTHLY_REVENUE_COLUMNS = (
    "order_year", "order_month", "region", "total_orders", "total_revenue", "total_profit",
    "avg_order_value", "total_customers",
)
MART_CUSTOMER_SEGMENTS_COLUMNS = (
    "customer_id", "segment", "region", "total_orders", "total_spent", "avg_order_value",
    "first_order", "last_order", "clv_bucket",
)
MART_PRODUCT_PERFORMANCE_COLUMNS = (
    "product_id", "category", "brand", "total_orders", "total_qty", "total_revenue",
    "total_profit", "avg_price", "avg_discount", "profit_margin_pct", "revenue_rank",
)
HISTORY_COLUMNS = (
    "customer_id", "customer_name", "city", "region", "segment", "valid_from", "valid_to",
    "is_current",
)
