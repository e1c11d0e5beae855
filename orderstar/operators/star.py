"""Star schema: customer, product and date dimensions and the order fact.

The fact joins staged orders to staged customers and products with plain
equi-joins and lets the planner choose the strategy: both dimensions grow with
the data, so neither is forced into a broadcast.  Adaptive execution turns a join
into a broadcast only after measuring the dimension, and splits the partition of
a hot customer (one wholesale account holds a tenth of all orders); see
``dimension_join``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.dates import date_key, day_name, is_weekend, month_name
from orderstar.functions.hashing import record_hash
from orderstar.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    DIM_CUSTOMERS_COLUMNS,
    DIM_DATE_COLUMNS,
    DIM_PRODUCTS_COLUMNS,
    DIM_VALID_FROM,
    FACT_ORDERS_COLUMNS,
    OPEN_VALID_TO,
)


def dimension_join(facts: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Left join of ``facts`` to ``dim``, which is unique on ``key``.

    The dimension joins on an expression of its key.  Its deduplication has already
    partitioned it by the key itself; reusing that partitioning would keep adaptive
    execution from splitting the partition of a key that holds many facts.
    """
    keyed = dim.withColumn("_join_key", F.concat(F.col(key), F.lit(""))).drop(key)
    return facts.join(keyed, F.col(key) == F.col("_join_key"), "left").drop("_join_key")


def tracked_hash(df: DataFrame) -> DataFrame:
    """Add ``record_hash``, the fingerprint of (customer_name, city, segment)."""
    return df.withColumn("record_hash", record_hash(F.col("customer_name"), F.col("city"), F.col("segment")))


def dim_customers(stg_customers: DataFrame, valid_from: str = DIM_VALID_FROM, extra: tuple[str, ...] = ()) -> DataFrame:
    """Customer dimension with validity columns and the tracked-attribute fingerprint; ``extra`` columns pass through."""
    out = stg_customers.select(
        "customer_id", "customer_name", "email", "city", "region", "segment", "signup_date",
        "is_active",
        F.lit(valid_from).cast("date").alias("valid_from"),
        F.lit(OPEN_VALID_TO).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
        *extra,
    )
    return tracked_hash(out).select(*DIM_CUSTOMERS_COLUMNS, *extra)


def dim_products(stg_products: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Product dimension: the cleaned product attributes; ``extra`` columns pass through."""
    return stg_products.select(*DIM_PRODUCTS_COLUMNS, *extra)


def dim_date(spark: SparkSession, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive."""
    n_days = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days + 1
    days = spark.range(n_days).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("full_date")
    )
    d = F.col("full_date")
    month_end = d == F.last_day(d)
    return days.select(
        date_key(d).alias("date_id"),
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week"),
        F.dayofmonth(d).alias("day"),
        day_name(d).alias("day_name"),
        is_weekend(d).alias("is_weekend"),
        month_end.alias("is_month_end"),
        (month_end & (F.month(d) % 3 == 0)).alias("is_quarter_end"),
    ).select(*DIM_DATE_COLUMNS)


def fact_orders(
    stg_orders: DataFrame,
    stg_customers: DataFrame | None,
    stg_products: DataFrame | None,
    discount_once: bool = False,
    extra: tuple[str, ...] = (),
) -> DataFrame:
    """Order fact: every staged order enriched with customer and product attributes,
    a date key and five money measures.

    By default the discount is taken again from the already discounted amount
    (``net_revenue = amount - unit_price * quantity * discount``), matching the
    published figures.  With ``discount_once`` gross revenue is
    ``unit_price * quantity`` and net revenue is the charged amount.  ``extra``
    columns of the staged orders or dimensions pass through after the fact's own.  Without
    a dimension (None) its join is left out, and so are the columns that need it.
    """
    def attributes(dim: DataFrame, *columns: str) -> DataFrame:
        return dim.select(*columns, *(c for c in extra if c in dim.columns and c not in stg_orders.columns))

    joined, missing = stg_orders, set()
    if stg_customers is None:
        missing |= {"city", "region", "segment"}
    else:
        joined = dimension_join(joined, attributes(stg_customers, "customer_id", "city", "region", "segment"), "customer_id")
    if stg_products is None:
        missing |= {"category", "brand", "cogs", "gross_profit"}
    else:
        joined = dimension_join(joined, attributes(stg_products, "product_id", "category", "brand", "cost"), "product_id")
    list_value = F.col("unit_price") * F.col("quantity")
    discount_amount = list_value * F.col("discount")
    if discount_once:
        gross = list_value
        net = F.col("amount")
    else:
        gross = F.col("amount")
        net = gross - discount_amount
    # Date parts are taken from the date again here, so the joins don't shuffle them.
    day = F.col("order_date")
    parts = {"order_year": F.year(day), "order_month": F.month(day), "order_quarter": F.quarter(day), "is_weekend": is_weekend(day)}
    measured = joined.withColumns(parts).select(
        "*",
        date_key(day).alias("date_id"),
        discount_amount.alias("discount_amount"),
        gross.alias("gross_revenue"),
        net.alias("net_revenue"),
    )
    if stg_products is not None:
        measured = measured.withColumn("cogs", F.col("cost") * F.col("quantity"))
        measured = measured.withColumn("gross_profit", F.col("net_revenue") - F.col("cogs"))
    return measured.select(*(c for c in FACT_ORDERS_COLUMNS if c not in missing), *extra)


def _fact_sql(discount_once: bool) -> str:
    from orderstar.operators.staging import STAGING_CTES_SQL

    gross = "o.unit_price * o.quantity" if discount_once else "o.amount"
    net = "o.amount" if discount_once else "o.amount - o.unit_price * o.quantity * o.discount"
    return STAGING_CTES_SQL + f""",
fact_orders AS (
  SELECT o.order_id, o.customer_id, o.product_id,
    CAST(year(o.order_date) * 10000 + month(o.order_date) * 100 + day(o.order_date) AS INTEGER) AS date_id,
    o.order_date, o.order_year, o.order_month, o.order_quarter, o.quantity, o.unit_price, o.discount,
    o.unit_price * o.quantity * o.discount AS discount_amount,
    {gross} AS gross_revenue,
    {net} AS net_revenue,
    p.cost * o.quantity AS cogs,
    ({net}) - p.cost * o.quantity AS gross_profit,
    o.status, o.payment_method, c.city, c.region, c.segment, p.category, p.brand, o.is_weekend
  FROM stg_orders o
  LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
  LEFT JOIN stg_products p ON o.product_id = p.product_id
)"""


# What the fact returns, as DuckDB SQL over the raw tables; the CTE chain ends
# with ``fact_orders`` so other statements can build on it.
FACT_CTES_SQL = _fact_sql(discount_once=False)
FACT_DISCOUNT_ONCE_CTES_SQL = _fact_sql(discount_once=True)
FACT_ORDERS_SQL = FACT_CTES_SQL + "\nSELECT * FROM fact_orders"
FACT_ORDERS_DISCOUNT_ONCE_SQL = FACT_DISCOUNT_ONCE_CTES_SQL + "\nSELECT * FROM fact_orders"
DIM_PRODUCTS_SQL = (
    FACT_CTES_SQL
    + "\nSELECT product_id, product_name, category, brand, price, cost, margin, is_available FROM stg_products"
)
