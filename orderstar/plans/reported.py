"""Monthly revenue as it was reported after every daily load.

Each load adds to the groups of the monthly revenue mart that its orders belong to.  What it adds is
stored once per load and group: counts, exact sums, and customers the group did not have before.
Running sums then give the mart's row after any load, and the days on which it stayed the same.
Loads are applied in the order of their dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.money import mean_from_units, sum_units, total_from_units, units
from orderstar.operators.marts import completed, non_null
from orderstar.schemas import MART_MONTHLY_REVENUE_COLUMNS, OPEN_VALID_TO
from orderstar.sources.layers import MART, STAGING, Warehouse

LOAD = "load_date"
GROUP = ("order_year", "order_month", "region")
HISTORY = "monthly_revenue_as_reported"
CUSTOMERS, ADDED = "reported_customers", "reported_additions"
_GROUP_FIELDS = [T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType()), T.StructField("region", T.StringType())]
CUSTOMER_SCHEMA = T.StructType([*_GROUP_FIELDS, T.StructField("customer_id", T.StringType()), T.StructField(LOAD, T.DateType())])
ADDED_SCHEMA = T.StructType([
    *_GROUP_FIELDS,
    T.StructField(LOAD, T.DateType()),
    *(T.StructField(c, T.LongType()) for c in ("orders", "valued", "customers")),
    *(T.StructField(c, T.DecimalType(38, 0)) for c in ("revenue", "profit")),
])


class ReportedRevenue:
    """The history of a warehouse's monthly revenue."""

    def __init__(self, wh: Warehouse):
        self.wh = wh

    def _additions(self) -> DataFrame:
        return self.wh.load_appended(ADDED, ADDED_SCHEMA, STAGING)

    def apply(self, fact: DataFrame) -> None:
        """Add the loads that are not in the history yet; ``fact`` carries the date of each order's load.

        Customers are stored before the additions that mark a load as done, so a run that was stopped in
        between can simply be repeated.
        """
        rows = non_null(completed(fact), *GROUP).join(self._additions().select(LOAD).distinct(), LOAD, "left_anti")
        known = self.wh.load_appended(CUSTOMERS, CUSTOMER_SCHEMA, STAGING)
        first = rows.where("customer_id is not null").groupBy(*GROUP, "customer_id").agg(F.min(LOAD).alias(LOAD))
        self.wh.append(first.join(known, [*GROUP, "customer_id"], "left_anti").select(*CUSTOMER_SCHEMA.fieldNames()), CUSTOMERS, STAGING)
        customers = self.wh.load_appended(CUSTOMERS, CUSTOMER_SCHEMA, STAGING).groupBy(*GROUP, LOAD).agg(F.count("*").alias("customers"))
        sums = rows.groupBy(*GROUP, LOAD).agg(
            F.count("*").alias("orders"),
            F.count(units(F.col("net_revenue"))).alias("valued"),
            F.coalesce(sum_units(F.col("net_revenue")), F.lit(0)).cast("decimal(38,0)").alias("revenue"),
            F.coalesce(sum_units(F.col("gross_profit")), F.lit(0)).cast("decimal(38,0)").alias("profit"),
        )
        added = sums.join(customers, [*GROUP, LOAD], "left").na.fill(0, ["customers"])
        self.wh.append(added.select(*ADDED_SCHEMA.fieldNames()), ADDED, STAGING)
        self.wh.save(self._ranges(), HISTORY, MART)

    def _ranges(self) -> DataFrame:
        """Every order changes its group's row, so each load that adds to a group begins a new range."""
        loads = Window.partitionBy(*GROUP).orderBy(LOAD)
        orders, valued, customers, revenue, profit = (F.sum(c).over(loads).cast(t) for c, t in (
            ("orders", "long"), ("valued", "long"), ("customers", "long"), ("revenue", "decimal(38,0)"), ("profit", "decimal(38,0)")
        ))
        measures = {
            "total_orders": orders,
            "total_revenue": total_from_units(revenue),
            "total_profit": total_from_units(profit),
            "avg_order_value": mean_from_units(revenue, valued),
            "total_customers": customers,
        }
        until = F.coalesce(F.lead(LOAD).over(loads), F.lit(OPEN_VALID_TO).cast("date"))
        figures = [measures[c].alias(c) for c in MART_MONTHLY_REVENUE_COLUMNS if c not in GROUP]
        return self._additions().select(*GROUP, F.col(LOAD).alias("reported_from"), until.alias("reported_to"), *figures)

    def history(self) -> DataFrame:
        return self.wh.load(HISTORY, MART)

    def as_of(self, day: str) -> DataFrame:
        """The mart as it was reported on a day."""
        then = F.lit(day).cast("date")
        return self.history().where((F.col("reported_from") <= then) & (then < F.col("reported_to"))).select(*MART_MONTHLY_REVENUE_COLUMNS)
