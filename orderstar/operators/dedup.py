"""Keep-first deduplication.

One row per key: the copy with the earliest load time.  It is the first row of a window over the
key, of which Spark looks for the first copies in each map task before the shuffle (a key with
millions of copies ships one row per map task).  Rows are shuffled as they are, with only the
columns that a query uses.  Copies equal in key and load time are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_first(df: DataFrame, key: str | list[str], order_by: str = "created_at") -> DataFrame:
    """One row per value of ``key``, one column or several: the one with the smallest ``order_by``.

    Columns and their order are unchanged.  A NULL key forms one group.
    """
    copy = F.row_number().over(Window.partitionBy(key).orderBy(order_by))
    return df.withColumn("_copy_number", copy).where("_copy_number = 1").drop("_copy_number")


def duplicate_count(df: DataFrame, key: str) -> DataFrame:
    """One row: ``row_count``, ``distinct_keys`` (NULL counted as one value), ``duplicates_removed``."""
    distinct = F.count_distinct(F.col(key)) + F.max(F.col(key).isNull().cast("int"))
    return df.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.coalesce(distinct, F.lit(0)).cast("long").alias("distinct_keys"),
    ).withColumn("duplicates_removed", F.col("row_count") - F.col("distinct_keys"))
