"""Approximate aggregates for panels that must stay cheap at full scale.

All three are mergeable one-pass summaries: each task builds a small sketch of
its rows and only the sketches are shuffled, so the cost no longer grows with
the number of distinct customers or products.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.operators.marts import completed, non_null

# The pandas functions below run in executor Python workers; shipping them by
# value means executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# HLL sketch size (2^12 buckets): about 1.6% relative standard error; small sets
# stay in the sketch's exact list and set modes.
HLL_LG_K = 12
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10_000
# Counters kept per task by the frequent-items summary, and the share a product
# must reach to be reported (between the 0.9% floor and the 1% guarantee).
HEAVY_HITTER_COUNTERS = 2_000
HEAVY_HITTER_SHARE = 0.0095


def approx_distinct_customers_monthly(fact: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (year, month, region) of completed orders: exact order count and the HLL
    estimate of distinct customers."""
    keys = ("order_year", "order_month", "region")
    return (
        non_null(completed(fact), *keys)
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("total_orders"),
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col("customer_id"), lg_k)).alias("approx_customers"),
        )
    )


def approx_order_value_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per month of completed orders: order count and approximate median and 90th
    percentile of net revenue (values taken from the data)."""
    rows = non_null(completed(fact), "order_year", "order_month", "net_revenue")
    q = F.percentile_approx(F.col("net_revenue"), [0.5, 0.9], accuracy)
    agg = rows.groupBy("order_year", "order_month").agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
    return agg.select("order_year", "order_month", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


_SUMMARY = T.StructType([T.StructField("product_id", T.StringType()), T.StructField("n", T.LongType())])


def _frequent_items(counters: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: pd.Series | None = None
        rows = 0
        for b in batches:
            vc = b["product_id"].value_counts()
            rows += int(vc.sum())
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * counters:
                counts = _reduce(counts, counters)
        if counts is not None:
            counts = _reduce(counts, counters)
            yield pd.DataFrame({"product_id": counts.index.astype(object), "n": counts.values.astype("int64")})
        # The task's row count travels as the NULL product.
        yield pd.DataFrame({"product_id": [None], "n": [rows]})

    return summarise


def _reduce(counts: pd.Series, counters: int) -> pd.Series:
    """Misra-Gries step: keep the largest counters, less the first one dropped.

    Every count then underestimates the truth by at most rows / (counters + 1).
    """
    if len(counts) <= counters:
        return counts
    top = counts.nlargest(counters + 1)
    cut = top.iloc[-1]
    kept = top.iloc[:-1] - cut
    return kept[kept > 0]


def approx_top_products(
    orders: DataFrame, counters: int = HEAVY_HITTER_COUNTERS, share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Products holding at least ``share`` of completed orders, with their approximate
    order count, in one pass.

    Each task keeps a frequent-items summary of ``counters`` counters; summaries add
    up, and the merged count of any product is low by at most N / (counters + 1),
    0.05% of N with the default.  So every product at 1% or more is reported, none
    under 0.9% is, and counts are within 0.1% of N.  ``orders`` is any table with
    one row per order carrying ``status`` and ``product_id`` (the fact, or staged
    orders, which hold the same rows).
    """
    rows = non_null(completed(orders), "product_id").select("product_id")
    summaries = rows.mapInPandas(_frequent_items(counters), _SUMMARY)
    merged = summaries.groupBy("product_id").agg(F.sum("n").alias("n"))
    total = merged.filter(F.col("product_id").isNull()).select(F.col("n").alias("_total"), F.lit(1).alias("_k"))
    cand = merged.filter(F.col("product_id").isNotNull()).withColumn("_k", F.lit(1))
    # ``total`` is a single row, so broadcasting it is safe.
    j = cand.join(F.broadcast(total), "_k")
    return j.filter(F.col("n") >= F.col("_total") * F.lit(share)).select(
        "product_id", F.col("n").alias("approx_orders")
    )
