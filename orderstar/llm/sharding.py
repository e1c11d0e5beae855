"""Shards from stable keys by jump consistent hashing.

A key jumps from shard to shard as shards are appended; its last jump below the number of
shards is its place.  No table of the ring is kept, and one more shard takes an even share of
keys from all others and moves nothing else.

Defined cases: rows with the same key, null included, share a shard; a null text has size 16
and the checksum of no bytes; a table without rows gives a table without rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.tables import written

ROW_BYTES = 16


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each 64-bit key, from 0 to ``shards`` - 1."""
    keys = keys.astype(np.uint64)
    place, target = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        place[moving] = target[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1)
        target[moving] = ((place[moving] + 1) * step).astype(np.int64)
        moving = moving[target[moving] < shards]
    return place.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key column of any type."""

    @F.pandas_udf("int")
    def placed(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy().view(np.uint64), shards))

    return placed(F.xxhash64(key))


def write_shards(docs: DataFrame, path: str, shards: int, id_col: str = "doc_id") -> None:
    """Write ``docs`` as Parquet with one folder for each shard."""
    docs.withColumn("shard", shard_of(F.col(id_col), shards)).write.partitionBy("shard").parquet(path)


def shard_layout(docs: DataFrame, shards: int = 40, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's shard, its place in the shard, and its shard if one more were appended.

    Places are counted within each task's share of a shard and shifted by the counts of the
    shares before it, so no task holds a whole shard.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        F.monotonically_increasing_id().alias("row"),
    )
    rows = rows.withColumn("shard", shard_of(F.col("doc_id"), shards)).withColumn("grown_shard", shard_of(F.col("doc_id"), shards + 1))
    stored = written(rows, "shards").withColumn("share", F.shiftright("row", 33))
    counts = stored.groupBy("shard", "share").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("share")) - F.col("n")
    shares = counts.select("shard", "share", before.alias("before"))
    own = F.row_number().over(Window.partitionBy("shard", "share").orderBy("row"))
    placed = stored.withColumn("own", own).join(shares, ["shard", "share"])
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", (F.col("before") + F.col("own") - 1).alias("slot"), "grown_shard")
