"""Operational profiles: late data, calendar coverage, attribute spellings and
restatement of reported revenue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.functions.dates import day_number, utc_day_number
from orderstar.functions.text import canonical
from orderstar.schemas import CALENDAR_END, CALENDAR_START

LATE_DAYS = 30


def late_arrival_profile(stg_orders: DataFrame, late_days: int = LATE_DAYS) -> DataFrame:
    """Per order month: orders, those loaded more than ``late_days`` after the order
    date (UTC load date), the largest lag and the late share."""
    rows = stg_orders.filter(F.col("order_date").isNotNull()).withColumn(
        "_lag", utc_day_number(F.col("created_at")) - day_number(F.col("order_date"))
    )
    agg = rows.groupBy("order_year", "order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("_lag") > late_days).alias("late_orders"),
        F.max("_lag").cast("int").alias("max_lag_days"),
    )
    return agg.withColumn("late_share", F.col("late_orders") / F.col("orders"))


def orders_outside_calendar(fact: DataFrame, start: str = CALENDAR_START, end: str = CALENDAR_END) -> DataFrame:
    """Fact orders with a NULL date key or one before or after the calendar, all
    three reasons always present."""
    first = int(start.replace("-", ""))
    last = int(end.replace("-", ""))
    d = F.col("date_id")
    done = F.col("status") == "completed"
    reasons = {"null_date": d.isNull(), "before_calendar": d < first, "after_calendar": d > last}
    aggs = []
    for name, cond in reasons.items():
        aggs.append(F.count_if(cond).alias(f"{name}_all"))
        aggs.append(F.count_if(cond & done).alias(f"{name}_done"))
    one = fact.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("reason"),
                    F.col(f"{name}_all").alias("order_count"),
                    F.col(f"{name}_done").alias("completed_count"),
                )
                for name in reasons
            ]
        )
    )
    return one.select(stacked.alias("_r")).select("_r.*")


def customer_attribute_profile(stg_customers: DataFrame, columns: tuple[str, ...] = ("region", "segment", "city")) -> DataFrame:
    """Distinct stored spellings of customer attributes, with their canonical form
    and customer count; NULL is its own value."""
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    )
    long = stg_customers.select(stacked.alias("_a")).select("_a.*")
    agg = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("customers"))
    return agg.select("column_name", "value", canonical(F.col("value")).alias("canonical"), "customers")


def revenue_restatement(as_of: DataFrame, final: DataFrame) -> DataFrame:
    """Compare two monthly revenue marts: orders and revenue before and after, and
    the change, per (year, month, region) present in either."""
    keys = ["order_year", "order_month", "region"]
    a = as_of.select(*keys, F.col("total_orders").alias("orders_as_of"), F.col("total_revenue").alias("revenue_as_of"))
    b = final.select(*keys, F.col("total_orders").alias("orders_final"), F.col("total_revenue").alias("revenue_final"))
    j = a.join(b, keys, "full")
    out = j.select(
        *keys,
        F.coalesce("orders_as_of", F.lit(0)).cast("long").alias("orders_as_of"),
        F.coalesce("orders_final", F.lit(0)).cast("long").alias("orders_final"),
        F.coalesce("revenue_as_of", F.lit(0.0)).alias("revenue_as_of"),
        F.coalesce("revenue_final", F.lit(0.0)).alias("revenue_final"),
    )
    # Both sides are 2-decimal totals; take the difference in cents so it is exact.
    change = (F.rint(F.col("revenue_final") * 100) - F.rint(F.col("revenue_as_of") * 100)) / 100
    return out.withColumn("revenue_change", change)


def _attribute_profile_sql() -> str:
    from orderstar.operators.staging import _SPACE_SQL, STAGING_CTES_SQL

    strip = "regexp_replace({c}, '^{s}+|{s}+$', '', 'g')"
    parts = [
        f"SELECT '{c}' AS column_name, {c} AS value, lower({strip.format(c=c, s=_SPACE_SQL)}) AS canonical FROM stg_customers"
        for c in ("region", "segment", "city")
    ]
    return STAGING_CTES_SQL + ",\nlong AS (" + "\nUNION ALL ".join(parts) + """)
SELECT column_name, value, any_value(canonical) AS canonical, count(*) AS customers FROM long
GROUP BY column_name, value"""


# What the attribute profile returns, as DuckDB SQL over the raw customers.
CUSTOMER_ATTRIBUTE_PROFILE_SQL = _attribute_profile_sql()
