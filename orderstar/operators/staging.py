"""Staging: one clean row per order, customer and product.

Deduplication runs first, so an order whose first copy is invalid disappears even
when a later copy would pass; the filters never reach back past it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import day_name, is_weekend, parse_date, parse_order_timestamp
from orderstar.functions.money import round_half_even
from orderstar.functions.text import clean_email, clean_name
from orderstar.operators.dedup import keep_first
from orderstar.schemas import (
    STAGING_PROFIT_RATE,
    STG_CUSTOMERS_COLUMNS,
    STG_ORDERS_COLUMNS,
    STG_PRODUCTS_COLUMNS,
    VALID_STATUSES,
)

# Reasons a raw order row does not reach staging, in the order they are tested.
DUPLICATE = "duplicate"
NEGATIVE_AMOUNT = "negative_amount"
INVALID_STATUS = "invalid_status"
REJECTION_REASONS = (DUPLICATE, NEGATIVE_AMOUNT, INVALID_STATUS)


def zero_fill(x: Column) -> Column:
    """NULL or NaN becomes 0."""
    return F.when(x.isNull() | F.isnan(x), F.lit(0.0)).otherwise(x)


def nan_to_null(x: Column) -> Column:
    return F.when(~F.isnan(x), x)


def order_rejection(amount: Column, status: Column) -> Column:
    """Why a first copy fails staging: negative amount, unknown status, or NULL if kept."""
    return (
        F.when(zero_fill(amount) < 0, F.lit(NEGATIVE_AMOUNT))
        .when(~F.coalesce(status.isin(*VALID_STATUSES), F.lit(False)), F.lit(INVALID_STATUS))
    )


def first_order_copies(orders: DataFrame) -> DataFrame:
    """Raw columns of the earliest-loaded copy of every order."""
    return keep_first(orders, "order_id")


def clean_orders(
    first: DataFrame, profit_rate: float = STAGING_PROFIT_RATE, extra: tuple[str, ...] = ()
) -> DataFrame:
    """Staging rules for already deduplicated raw orders; ``extra`` columns pass through."""
    kept = first.filter(order_rejection(F.col("amount"), F.col("status")).isNull())
    d = parse_order_timestamp(F.col("order_date"))
    amount = zero_fill(F.col("amount"))
    out = kept.select(
        "order_id",
        "customer_id",
        "product_id",
        d.alias("order_date"),
        "quantity",
        "unit_price",
        zero_fill(F.col("discount")).alias("discount"),
        amount.alias("amount"),
        "status",
        "payment_method",
        "created_at",
        *extra,
    )
    od = F.col("order_date")
    return out.select(
        *out.columns,
        F.year(od).alias("order_year"),
        F.month(od).alias("order_month"),
        F.quarter(od).alias("order_quarter"),
        day_name(od).alias("order_dow"),
        is_weekend(od).alias("is_weekend"),
        F.col("amount").alias("revenue"),
        (F.col("amount") * F.lit(profit_rate)).alias("profit"),
    ).select(*STG_ORDERS_COLUMNS, *extra)


def stg_orders(orders: DataFrame, profit_rate: float = STAGING_PROFIT_RATE) -> DataFrame:
    """Clean raw orders: keep the first copy of each order, fill missing money, drop
    negative amounts and unknown statuses, parse dates and add date parts."""
    return clean_orders(first_order_copies(orders), profit_rate)


def quarantine_orders(orders: DataFrame) -> DataFrame:
    """Every raw order row staging drops, with raw values and a reason.

    ``duplicate`` for any row that is not the kept copy of its order (of identical
    copies exactly one is kept), then ``negative_amount``, then ``invalid_status``.
    Together with the staged rows this accounts for every raw row.
    """
    first = first_order_copies(orders)
    duplicates = orders.exceptAll(first).withColumn("reason", F.lit(DUPLICATE))
    rejected = first.withColumn("reason", order_rejection(F.col("amount"), F.col("status")))
    return duplicates.unionByName(rejected.filter(F.col("reason").isNotNull()))


def stg_customers(customers: DataFrame) -> DataFrame:
    """Clean raw customers: first record per customer, tidy name and e-mail, parse the
    signup date and default the active flag to true."""
    first = keep_first(customers, "customer_id")
    return first.select(
        "customer_id",
        clean_name(F.col("customer_name")).alias("customer_name"),
        clean_email(F.col("email")).alias("email"),
        "city",
        "region",
        "segment",
        parse_date(F.col("signup_date")).alias("signup_date"),
        F.coalesce(F.col("is_active"), F.lit(True)).alias("is_active"),
        "created_at",
    ).select(*STG_CUSTOMERS_COLUMNS)


def stg_products(products: DataFrame) -> DataFrame:
    """Clean raw products: first record per product, clip negative prices to 0, fill
    missing cost with half the price, add the margin and default availability."""
    first = keep_first(products, "product_id")
    raw_price = nan_to_null(F.col("price"))
    price = F.when(raw_price < 0, F.lit(0.0)).otherwise(raw_price)
    clipped = first.withColumn("price", price)
    cost = F.coalesce(nan_to_null(F.col("cost")), F.col("price") * F.lit(0.5))
    filled = clipped.withColumn("cost", cost)
    margin = round_half_even(
        F.try_divide(F.col("price") - F.col("cost"), F.when(F.col("price") != 0, F.col("price"))) * 100, 2
    )
    return filled.select(
        "product_id",
        "product_name",
        "category",
        "price",
        "cost",
        "brand",
        F.coalesce(F.col("is_available"), F.lit(True)).alias("is_available"),
        "created_at",
        margin.alias("margin"),
    ).select(*STG_PRODUCTS_COLUMNS)


# What staging returns, stated as DuckDB SQL over the raw tables.  The CTEs are
# shared by the statements for the star schema and the marts.
_SPACE_SQL = r"[\t\n\x0B\f\r\x1C-\x1F\x{85}\p{Z}]"
_ZERO_FILL_SQL = "CASE WHEN {c} IS NULL OR isnan({c}) THEN 0.0 ELSE {c} END"
STAGING_CTES_SQL = rf"""
WITH first_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at) AS _rn FROM shop_orders)
  WHERE _rn = 1
),
stg_orders_base AS (
  SELECT order_id, customer_id, product_id,
    CASE WHEN regexp_full_match(order_date, '\d{{4}}-\d{{2}}-\d{{2}}( \d{{2}}:\d{{2}}:\d{{2}})?')
      THEN TRY_CAST(order_date AS TIMESTAMP) END AS order_date,
    quantity, unit_price,
    {_ZERO_FILL_SQL.format(c="discount")} AS discount,
    {_ZERO_FILL_SQL.format(c="amount")} AS amount,
    status, payment_method, created_at
  FROM first_orders
  WHERE {_ZERO_FILL_SQL.format(c="amount")} >= 0
    AND status IN ('completed', 'pending', 'cancelled', 'refunded')
),
stg_orders AS (
  SELECT *,
    CAST(year(order_date) AS INTEGER) AS order_year,
    CAST(month(order_date) AS INTEGER) AS order_month,
    CAST(quarter(order_date) AS INTEGER) AS order_quarter,
    dayname(order_date) AS order_dow,
    coalesce(dayofweek(order_date) IN (0, 6), false) AS is_weekend,
    amount AS revenue,
    amount * 0.35 AS profit
  FROM stg_orders_base
),
first_customers AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY created_at) AS _rn FROM shop_customers)
  WHERE _rn = 1
),
stg_customers AS (
  SELECT customer_id,
    CASE WHEN customer_name IS NOT NULL THEN array_to_string(list_transform(
      regexp_extract_all(regexp_replace(customer_name, '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g'),
                         '(\p{{L}}+|\P{{L}}+)', 1),
      lambda p: CASE WHEN regexp_matches(p, '^\p{{L}}') THEN upper(substring(p, 1, 1)) || regexp_replace(lower(substring(p, 2)), 'σ$', 'ς')
                ELSE p END), '') END AS customer_name,
    regexp_replace(lower(email), '^{_SPACE_SQL}+|{_SPACE_SQL}+$', '', 'g') AS email,
    city, region, segment,
    CASE WHEN regexp_full_match(signup_date, '\d{{4}}-\d{{2}}-\d{{2}}') THEN TRY_CAST(signup_date AS DATE) END
      AS signup_date,
    coalesce(is_active, true) AS is_active,
    created_at
  FROM first_customers
),
first_products AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY created_at) AS _rn FROM shop_products)
  WHERE _rn = 1
),
clipped_products AS (
  SELECT * REPLACE (CASE WHEN price IS NULL OR isnan(price) THEN NULL WHEN price < 0 THEN 0.0 ELSE price END
                    AS price)
  FROM first_products
),
filled_products AS (
  SELECT * REPLACE (CASE WHEN cost IS NULL OR isnan(cost) THEN price * 0.5 ELSE cost END AS cost)
  FROM clipped_products
),
stg_products AS (
  SELECT product_id, product_name, category, price, cost, brand,
    coalesce(is_available, true) AS is_available, created_at,
    CASE WHEN price != 0 THEN round_even((price - cost) / price * 100 * 100, 0) / 100 END AS margin
  FROM filled_products
)"""

STG_ORDERS_SQL = STAGING_CTES_SQL + "\nSELECT * FROM stg_orders"
STG_CUSTOMERS_SQL = STAGING_CTES_SQL + "\nSELECT * FROM stg_customers"
STG_PRODUCTS_SQL = STAGING_CTES_SQL + "\nSELECT * FROM stg_products"

QUARANTINE_REJECTED_ORDERS_SQL = rf"""
WITH numbered AS (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at) AS _rn FROM shop_orders)
SELECT * EXCLUDE (_rn), CASE WHEN _rn > 1 THEN 'duplicate'
    WHEN {_ZERO_FILL_SQL.format(c="amount")} < 0 THEN 'negative_amount'
    WHEN status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled', 'refunded') THEN 'invalid_status'
  END AS reason
FROM numbered
WHERE _rn > 1 OR {_ZERO_FILL_SQL.format(c="amount")} < 0
  OR status IS NULL OR status NOT IN ('completed', 'pending', 'cancelled', 'refunded')"""
