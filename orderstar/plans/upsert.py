"""Staged orders maintained by merging daily loads keyed by order id.

The state holds the first copy of every order within each daily load, rejected or
not.  It is partitioned by load month: a merge adds files and rewrites none, so
smaller partitions would only mean more small files.  Reading keeps the earliest copy over all
loads, so an order whose first copy failed staging stays out even when a later
load re-sends a valid copy.

A merge looks only at stored copies of the dates it brings.  Copies that
are stored already are not stored again, so merging a load twice, or an older load
once more, changes nothing, and neither does completing a merge that was stopped
half-way.  A backfill of many loads in one job leaves the state of merging them
one day at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.functions.dates import utc_day_number
from orderstar.operators import staging
from orderstar.operators.dedup import keep_first
from orderstar.schemas import ORDERS, RAW_SCHEMAS
from orderstar.sources.layers import STAGING, Warehouse

STATE_TABLE = "order_first_copies"
STATE_SCHEMA = T.StructType([*RAW_SCHEMAS[ORDERS].fields, T.StructField("load_date", T.DateType()), T.StructField("load_month", T.StringType())])


def load_date(orders: DataFrame) -> DataFrame:
    """Add ``load_date``, the UTC calendar date of ``created_at`` (a daily load)."""
    return orders.withColumn("load_date", F.date_from_unix_date(utc_day_number(F.col("created_at"))))


def in_months(copies: DataFrame) -> DataFrame:
    """Dated copies as the state stores them."""
    return copies.withColumn("load_month", F.date_format("load_date", "yyyy-MM")).select(*STATE_SCHEMA.fieldNames())


class StagedOrders:
    """The first-copy state in a warehouse and the staged orders derived from it."""

    def __init__(self, wh: Warehouse, name: str = STATE_TABLE):
        self.wh = wh
        self.name = name

    def state(self) -> DataFrame:
        return self.wh.load_appended(self.name, STATE_SCHEMA, STAGING)

    def merge(self, load: DataFrame) -> None:
        """Merge one daily load, or several."""
        dated = load_date(load.select(*RAW_SCHEMAS[ORDERS].fieldNames()))
        oldest, newest = dated.agg(F.min("load_date"), F.max("load_date")).first()
        if oldest is None:
            return
        # An order's copies of one day share its load time's date: deduplicate by both.
        copy = ["load_date", "order_id"]
        months = F.col("load_month").between(f"{oldest:%Y-%m}", f"{newest:%Y-%m}")
        stored = self.state().filter(months & F.col("load_date").between(oldest, newest))
        if stored.isEmpty():
            # Shuffled once, by date, rows are both deduplicated and written from there: a task has few months.
            fresh = in_months(keep_first(dated.repartitionByRange(*copy), copy))
        else:
            fresh = in_months(keep_first(dated, copy).join(stored, [*copy, "created_at"], "left_anti")).hint("rebalance", "load_month")
        self.wh.append(fresh, self.name, STAGING, partition_by=["load_month"])

    def staged(self) -> DataFrame:
        """The staged orders: staging rules on the first copy of every order."""
        return staging.clean_orders(staging.first_order_copies(self.state().drop("load_date", "load_month")))
