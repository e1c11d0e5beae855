"""What later copies of an order change in revenue that counts its first copy only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.functions.money import money_sum
from orderstar.operators.staging import zero_fill
from orderstar.schemas import COMPLETED

_COPIED = ("status", "amount", "unit_price", "quantity", "discount")


def counted_revenue(copy: Column) -> Column:
    """Net revenue of an order copy as the fact computes it; NULL where the copy isn't a completed sale."""
    amount = zero_fill(copy["amount"])
    net = amount - copy["unit_price"] * copy["quantity"] * zero_fill(copy["discount"])
    return F.when((copy["status"] == COMPLETED) & (amount >= 0), net)


def correction_impact(orders: DataFrame) -> DataFrame:
    """Re-sent orders by the status first and last loaded, with their revenue by either copy.

    The first and last copies are picked by one aggregation, so an order with very many
    copies is combined before the shuffle.  Orders loaded once, or more than once at the
    same instant only, have nothing to correct.
    """
    copy = F.struct(*_COPIED)
    sent = orders.groupBy("order_id").agg(
        F.min_by(copy, "created_at").alias("first"),
        F.max_by(copy, "created_at").alias("last"),
        F.min("created_at").alias("first_loaded"),
        F.max("created_at").alias("last_loaded"),
    )
    again = sent.filter("first_loaded < last_loaded")
    return again.groupBy(F.col("first.status").alias("first_status"), F.col("last.status").alias("last_status")).agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(counted_revenue(F.col("first"))).alias("revenue_published"),
        money_sum(counted_revenue(F.col("last"))).alias("revenue_corrected"),
    )


# The same as DuckDB SQL over the raw tables.
ORDER_CORRECTION_IMPACT_SQL = """
WITH ranked AS (
  SELECT order_id, created_at, status,
    CASE WHEN amount IS NULL OR isnan(amount) THEN 0 ELSE amount END AS amount,
    unit_price * quantity * CASE WHEN discount IS NULL OR isnan(discount) THEN 0 ELSE discount END AS off,
    row_number() OVER (PARTITION BY order_id ORDER BY created_at) AS up,
    row_number() OVER (PARTITION BY order_id ORDER BY created_at DESC) AS down
  FROM shop_orders
), valued AS (
  SELECT *, CASE WHEN status = 'completed' AND amount >= 0 THEN CAST(round_even((amount - off) * 10000, 0) AS HUGEINT) END AS units
  FROM ranked
), pairs AS (
  SELECT a.status AS first_status, b.status AS last_status, a.units AS a_units, b.units AS b_units
  FROM valued a JOIN valued b ON a.order_id = b.order_id AND a.up = 1 AND b.down = 1 AND a.created_at < b.created_at
)
SELECT first_status, last_status, count(*) AS orders,
  round_even(coalesce(sum(a_units), 0) / 100.0, 0) / 100 AS revenue_published,
  round_even(coalesce(sum(b_units), 0) / 100.0, 0) / 100 AS revenue_corrected
FROM pairs GROUP BY ALL"""
