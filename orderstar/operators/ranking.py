"""Global ranking and top-k without funnelling rows through one task.

A global ``rank()`` window has no partition key, so Spark sorts every row in a
single task.  ``average_rank_desc`` instead ranks the distinct values, splitting
them into buckets by a fixed monotone function of the value (64 buckets per
decade of magnitude).  The bucket totals, a table whose size is bounded by that
function rather than by the data, give each bucket its offset; inside a bucket
the values are ranked by a window partitioned by bucket.  Many equal values
collapse to one row before any of this, so a hot value costs nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets per decade of magnitude; the bucket table holds at most a few
# thousand rows whatever the data size.
BUCKETS_PER_DECADE = 64
_POSITIVE = 1_000_000
_INFINITE = 2_000_000


def _bucket(v: Column) -> Column:
    """Monotone non-decreasing integer bucket of a double."""
    mag = F.floor(F.log10(F.abs(v)) * F.lit(BUCKETS_PER_DECADE))
    return (
        F.when(v == F.lit(float("inf")), F.lit(_INFINITE))
        .when(v == F.lit(float("-inf")), F.lit(-_INFINITE))
        .when(v > 0, F.lit(_POSITIVE) + mag)
        .when(v < 0, F.lit(-_POSITIVE) - mag)
        .otherwise(F.lit(0))
        .cast("long")
    )


def average_rank_desc(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: 1 + rows with a greater ``value`` + (other rows with an equal one) / 2,
    truncated.  Values 9, 5, 5, 5, 2, 2 rank 1, 3, 3, 3, 5, 5.  NULL values get NULL."""
    counts = (
        df.filter(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
        .groupBy(value)
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_bucket", _bucket(F.col(value)))
    )
    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    # Bounded by the bucket function (a few thousand rows at most), so one
    # partition and a broadcast are safe here.
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_n").over(
                Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_bucket").orderBy(F.col(value).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked = counts.join(F.broadcast(offsets), "_bucket").select(
        value,
        (
            F.lit(1)
            + F.col("_offset")
            + F.coalesce(F.sum("_n").over(within), F.lit(0))
            + F.floor((F.col("_n") - 1) / 2)
        )
        .cast("long")
        .alias(out),
    )
    return df.join(ranked, value, "left").select(*df.columns, out)


def share_below(df: DataFrame, value: str, out: str) -> DataFrame:
    """Add ``out``: the share of all rows whose ``value``, never NULL or NaN, is lower.

    Works like ``average_rank_desc``: different values are counted, and ordered bucket by bucket.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_n")).withColumn("_bucket", _bucket(F.col(value).cast("double")))
    totals = counts.groupBy("_bucket").agg(F.sum("_n").alias("_bucket_n"))
    # Bounded by the bucket function, as above.
    offsets = totals.select(
        "_bucket",
        (F.sum("_bucket_n").over(Window.orderBy("_bucket")) - F.col("_bucket_n")).alias("_offset"),
        F.sum("_bucket_n").over(Window.partitionBy()).alias("_all"),
    )
    lower = F.sum("_n").over(Window.partitionBy("_bucket").orderBy(value)) - F.col("_n") + F.col("_offset")
    shares = counts.join(F.broadcast(offsets), "_bucket").select(value, (lower / F.col("_all")).alias(out))
    return df.join(shares, value).select(*df.columns, out)


def top_k(df: DataFrame, k: int, order: list[Column], position: str = "position") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``position``.

    Runs as a distributed take-ordered (each task keeps its own k best), then a
    window over those at most k rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(position, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(
    df: DataFrame, group: list[str], k: int, order: list[Column], position: str = "position"
) -> DataFrame:
    """Up to ``k`` rows per group by ``order`` with a 1-based ``position`` within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(position, F.row_number().over(w).cast("int")).filter(F.col(position) <= k)
