"""Aggregate marts over completed orders.

Grouped aggregates drop rows with a NULL group key; money is summed exactly
(see ``orderstar.functions.money``).  All three are single hash aggregations
with map-side partial aggregation, so a hot customer or product is combined
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.money import money_mean, money_sum, round_half_even
from orderstar.operators.ranking import average_rank_desc
from orderstar.schemas import (
    COMPLETED,
    MART_CUSTOMER_SEGMENTS_COLUMNS,
    MART_MONTHLY_REVENUE_COLUMNS,
    MART_PRODUCT_PERFORMANCE_COLUMNS,
)

# Upper bounds (inclusive) of the lifetime-value buckets, on rounded spend.
CLV_BUCKETS = (("Low", 10_000.0), ("Medium", 50_000.0), ("High", 200_000.0))
CLV_TOP = "Platinum"


def completed(fact: DataFrame) -> DataFrame:
    """Completed orders, the base of every revenue figure."""
    return fact.filter(F.col("status") == COMPLETED)


def non_null(df: DataFrame, *cols: str) -> DataFrame:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def clv_bucket(spent: Column) -> Column:
    """Lifetime-value bucket of rounded spend; 0 or less gives NULL."""
    expr = F.when(spent <= 0, F.lit(None).cast("string"))
    for name, upper in CLV_BUCKETS:
        expr = expr.when(spent <= upper, F.lit(name))
    return expr.otherwise(F.lit(CLV_TOP))


def mart_monthly_revenue(fact: DataFrame) -> DataFrame:
    """Completed orders per year, month and region: order count, revenue, profit,
    mean order value and distinct customers."""
    keys = ("order_year", "order_month", "region")
    return (
        non_null(completed(fact), *keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money_sum(F.col("net_revenue")).alias("total_revenue"),
            money_sum(F.col("gross_profit")).alias("total_profit"),
            money_mean(F.col("net_revenue")).alias("avg_order_value"),
            F.count_distinct("customer_id").alias("total_customers"),
        )
        .select(*MART_MONTHLY_REVENUE_COLUMNS)
    )


def mart_customer_segments(fact: DataFrame) -> DataFrame:
    """Completed-order spend per customer with first and last order and a
    lifetime-value bucket."""
    keys = ("customer_id", "segment", "region")
    agg = (
        non_null(completed(fact), *keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            money_sum(F.col("net_revenue")).alias("total_spent"),
            money_mean(F.col("net_revenue")).alias("avg_order_value"),
            F.min("order_date").alias("first_order"),
            F.max("order_date").alias("last_order"),
        )
    )
    return agg.withColumn("clv_bucket", clv_bucket(F.col("total_spent"))).select(
        *MART_CUSTOMER_SEGMENTS_COLUMNS
    )


def mart_product_performance(fact: DataFrame) -> DataFrame:
    """Completed-order volume, revenue, profit, mean price and discount per product,
    with margin and a global revenue rank (ties share the average rank)."""
    keys = ("product_id", "category", "brand")
    agg = (
        non_null(completed(fact), *keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("total_qty"),
            money_sum(F.col("net_revenue")).alias("total_revenue"),
            money_sum(F.col("gross_profit")).alias("total_profit"),
            money_mean(F.col("unit_price")).alias("avg_price"),
            money_mean(F.col("discount")).alias("avg_discount"),
        )
    )
    margin = round_half_even(
        F.col("total_profit") / F.when(F.col("total_revenue") != 0, F.col("total_revenue")) * 100, 2
    )
    with_margin = agg.withColumn("profit_margin_pct", margin)
    return average_rank_desc(with_margin, "total_revenue", "revenue_rank").select(
        *MART_PRODUCT_PERFORMANCE_COLUMNS
    )


def _marts_sql() -> dict[str, str]:
    from orderstar.functions.money import sql_money_mean as mean
    from orderstar.functions.money import sql_money_sum as total
    from orderstar.operators.star import FACT_CTES_SQL

    monthly = f"""
SELECT order_year, order_month, region, count(*) AS total_orders,
  {total('net_revenue')} AS total_revenue, {total('gross_profit')} AS total_profit,
  {mean('net_revenue')} AS avg_order_value, count(DISTINCT customer_id) AS total_customers
FROM fact_orders
WHERE status = 'completed' AND order_year IS NOT NULL AND order_month IS NOT NULL AND region IS NOT NULL
GROUP BY order_year, order_month, region"""
    segments = f""",
seg AS (
  SELECT customer_id, segment, region, count(*) AS total_orders,
    {total('net_revenue')} AS total_spent, {mean('net_revenue')} AS avg_order_value,
    min(order_date) AS first_order, max(order_date) AS last_order
  FROM fact_orders
  WHERE status = 'completed' AND customer_id IS NOT NULL AND segment IS NOT NULL AND region IS NOT NULL
  GROUP BY customer_id, segment, region
),
mart_customer_segments AS (
  SELECT *, CASE WHEN total_spent <= 0 THEN NULL WHEN total_spent <= 10000 THEN 'Low'
    WHEN total_spent <= 50000 THEN 'Medium' WHEN total_spent <= 200000 THEN 'High' ELSE 'Platinum' END
    AS clv_bucket
  FROM seg
)"""
    products = f""",
prod AS (
  SELECT product_id, category, brand, count(*) AS total_orders,
    CAST(coalesce(sum(quantity), 0) AS BIGINT) AS total_qty,
    {total('net_revenue')} AS total_revenue, {total('gross_profit')} AS total_profit,
    {mean('unit_price')} AS avg_price, {mean('discount')} AS avg_discount
  FROM fact_orders
  WHERE status = 'completed' AND product_id IS NOT NULL AND category IS NOT NULL AND brand IS NOT NULL
  GROUP BY product_id, category, brand
),
mart_product_performance AS (
  SELECT *,
    CASE WHEN total_revenue != 0 THEN round_even(total_profit / total_revenue * 100 * 100, 0) / 100 END
      AS profit_margin_pct,
    CAST(rank() OVER (ORDER BY total_revenue DESC)
         + (count(*) OVER (PARTITION BY total_revenue) - 1) // 2 AS BIGINT) AS revenue_rank
  FROM prod
)"""
    monthly_cte = f""",
mart_monthly_revenue AS ({monthly}
)"""
    return {
        "monthly": FACT_CTES_SQL + "\n" + monthly,
        "ctes": FACT_CTES_SQL + monthly_cte + segments + products,
    }


# What the marts return, as DuckDB SQL over the raw tables.
MARTS_CTES_SQL = _marts_sql()["ctes"]
MART_MONTHLY_REVENUE_SQL = _marts_sql()["monthly"]
MART_CUSTOMER_SEGMENTS_SQL = MARTS_CTES_SQL + "\nSELECT * FROM mart_customer_segments"
MART_PRODUCT_PERFORMANCE_SQL = (
    MARTS_CTES_SQL
    + """
SELECT product_id, category, brand, total_orders, total_qty, total_revenue, total_profit, avg_price,
  avg_discount, profit_margin_pct, revenue_rank FROM mart_product_performance"""
)
