"""Figures of every span of months, with exact distinct customers.

Distinct customers do not add up over months, but first purchases do.  A customer counts in a
span exactly once: in the first month of it with a purchase, which is the month whose previous
purchase month lies before the span.  So each slice needs only the number of
customers for every pair of (month, previous purchase month), a table bounded by the calendar,
and all spans follow from it by sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.money import sum_units, total_from_units
from orderstar.operators.marts import completed
from orderstar.operators.star import FACT_CTES_SQL
from orderstar.schemas import CALENDAR_END, CALENDAR_START

SLICERS = ("region", "category")
MONTHS_A_WORD = 62


def month_number(day: str) -> int:
    d = dt.date.fromisoformat(day)
    return 12 * d.year + d.month - 1


def slices() -> Column:
    """One row for each setting of the slicers that a row of the fact belongs to, in column ``s``."""
    region, category, every = F.col("region").alias("region"), F.col("category").alias("category"), F.lit(None).cast("string")
    settings = (F.struct(r.alias("region"), c.alias("category")) for r in (every, region) for c in (every, category))
    return F.explode(F.array_distinct(F.array(*settings))).alias("s")


def customers_any_period(fact: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Completed orders, revenue and distinct customers for every span of calendar months, region and category.

    A null region or category means all orders, those without the attribute included.
    """
    first, last = month_number(start), month_number(end)
    month = 12 * F.year("order_date") + F.month("order_date") - 1
    rows = completed(fact).withColumn("month", month).where(F.col("month").between(first, last))
    sums = rows.groupBy("month", *SLICERS).agg(F.count("*").alias("orders"), sum_units(F.col("net_revenue")).alias("units"))
    sums = sums.select("month", "orders", "units", slices()).withColumn("previous", F.lit(None).cast("int"))

    # A customer's months are the bits of a few integers, so each of them is one short row a slice.
    place = F.col("month") - first
    words = [f"months_{i}" for i in range((last - first) // MONTHS_A_WORD + 1)]
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % MONTHS_A_WORD).cast("int"))
    seen = rows.where("customer_id IS NOT NULL").groupBy("customer_id", *SLICERS).agg(
        *(F.bit_or(F.when(F.floor(place / MONTHS_A_WORD) == i, bit).otherwise(0)).alias(w) for i, w in enumerate(words))
    )
    seen = seen.select("customer_id", *words, slices()).groupBy("customer_id", "s").agg(*(F.bit_or(w).alias(w) for w in words))
    alike = seen.groupBy("s", *words).agg(F.count("*").alias("customers"))
    held = F.filter(
        F.sequence(F.lit(0), F.lit(last - first)),
        lambda m: F.getbit(F.element_at(F.array(*words), (F.floor(m / MONTHS_A_WORD) + 1).cast("int")), m % MONTHS_A_WORD) == 1,
    )
    bought = alike.select("s", "customers", held.alias("held")).select("s", "customers", "held", F.posexplode("held").alias("i", "m"))
    earlier = F.when(F.col("i") > 0, F.get("held", F.col("i") - 1)).otherwise(-1)
    firsts = bought.groupBy("s", (F.col("m") + first).alias("month"), (earlier + first).alias("previous")).agg(F.sum("customers").alias("customers"))
    pairs = sums.unionByName(firsts, allowMissingColumns=True)
    # For each first month of a span: what each later month adds, then the totals up to it.
    begun = pairs.withColumn("from", F.explode(F.sequence(F.lit(first), "month")))
    added = begun.groupBy("s", "from", "month").agg(
        F.sum(F.when(F.col("previous") < F.col("from"), F.col("customers")).otherwise(0)).alias("customers"),
        F.sum("orders").alias("orders"),
        F.sum("units").alias("units"),
    )
    by_start = Window.partitionBy("s", "from").orderBy("month")
    # Until the next month with orders, longer spans have the same figures.
    until = F.lead("month", 1, last + 1).over(by_start) - 1
    totals = added.select("s", "from", "month", until.alias("until"), *(F.sum(c).over(by_start).alias(c) for c in ("customers", "orders", "units")))
    totals = totals.withColumn("to", F.explode(F.sequence("month", "until")))
    return totals.select(
        month_start("from").alias("from_month"), month_start("to").alias("to_month"), "s.region", "s.category",
        F.col("orders").alias("total_orders"),
        total_from_units(F.coalesce("units", F.lit(0)).cast("decimal(38,0)")).alias("total_revenue"),
        F.col("customers").alias("unique_customers"),
    )


def month_start(number: str):
    return F.make_date(F.floor(F.col(number) / 12).cast("int"), (F.col(number) % 12 + 1).cast("int"), F.lit(1))


def _any_period_sql() -> str:
    from orderstar.functions.money import sql_money_sum

    return FACT_CTES_SQL + f""",
months AS (SELECT CAST(m AS DATE) AS m FROM generate_series(DATE '{CALENDAR_START}', DATE '{CALENDAR_END}', INTERVAL 1 MONTH) t(m)),
spans AS (SELECT a.m AS from_month, b.m AS to_month FROM months a JOIN months b ON a.m <= b.m)
SELECT from_month, to_month, region, category, count(*) AS total_orders,
  {sql_money_sum("net_revenue")} AS total_revenue, count(DISTINCT customer_id) AS unique_customers
FROM fact_orders JOIN spans ON date_trunc('month', order_date) BETWEEN from_month AND to_month
WHERE status = 'completed'
GROUP BY GROUPING SETS ((from_month, to_month), (from_month, to_month, region), (from_month, to_month, category), (from_month, to_month, region, category))
HAVING (grouping(region) = 1 OR region IS NOT NULL) AND (grouping(category) = 1 OR category IS NOT NULL)"""


# What the figures are, as DuckDB SQL over the raw tables that counts each span by itself.
CUSTOMERS_ANY_PERIOD_SQL = _any_period_sql()
