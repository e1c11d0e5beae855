"""URL filtering by host and path rules and by a list of URLs.

A URL is first judged by rules.  Where none fits, it is looked up in a list of canonical URLs:
a blocked Bloom filter of the list lets possible hits through, and a hash join with the list
itself removes the false ones.  The filter has a fixed largest size; a list that outgrows it only
sends more URLs to the join, never a wrong verdict.

Defined cases: a null URL or one without "://" has an empty host and path, fits no rule and is
allowed; repeated rows are judged each; an empty list blocks nothing.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import written

WORDS = 8  # 64-bit words in a block; each URL sets one bit in each word of its block
BITS_A_URL = 16
MOST_BLOCKS = 1 << 17  # 8 MB
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host(url: str) -> Column:
    """From the first "://" up to "/", "?", "#" or the end, with A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path(url: str) -> Column:
    """What follows the host, up to "?", "#" or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def canonical(host_col: str, path_col: str) -> Column:
    """Host and path without a leading "www." or "m." and without a closing "/" or ".html"."""
    return F.concat(F.regexp_replace(host_col, r"^(www|m)\.", ""), F.regexp_replace(path_col, r"(\.html|/)$", ""))


def fitting_rule(rules: dict[str, str], host_col: str, path_col: str) -> Column:
    """The longest rule that fits, else null.  A rule "host/path" fits the host, its subdomains, and paths that start so."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, rest = rule.partition("/")
        on_host = (F.col(host_col) == name) | F.endswith(F.col(host_col), F.lit(f".{name}"))
        found = F.when(on_host & F.startswith(F.col(path_col), F.lit(slash + rest)), rule).otherwise(found)
    return found


def positions(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each hash and, for each word of the block, the bit that the hash sets."""
    hashes = hashes.astype(np.uint64)
    bits = (hashes[:, None] >> (np.arange(WORDS, dtype=np.uint64) * np.uint64(6))) & np.uint64(63)
    return ((hashes >> np.uint64(48)) * np.uint64(0x9E3779B1) + (hashes & np.uint64(0xFFFFFFFF))) % np.uint64(blocks), np.uint64(1) << bits


def bloom_filter(listed: DataFrame, count: int) -> np.ndarray:
    """The filter of the column ``canonical``: (block, word).  Tasks fill parts of it; only set blocks are gathered."""
    blocks = int(min(MOST_BLOCKS, max(1, -(-count * BITS_A_URL // (64 * WORDS)))))

    def each(batches):
        mine = np.zeros((blocks, WORDS), np.uint64)
        for b in batches:
            block, bits = positions(b["hash"].to_numpy().view(np.uint64), blocks)
            np.bitwise_or.at(mine, block.astype(np.int64), bits)
        used = np.flatnonzero(mine.any(axis=1))
        yield pd.DataFrame({"block": used} | {f"w{i}": mine[used, i].view(np.int64) for i in range(WORDS)})

    schema = "block long, " + ", ".join(f"w{i} long" for i in range(WORDS))
    parts = listed.select(F.xxhash64("canonical").alias("hash")).mapInPandas(each, schema)
    rows = parts.groupBy("block").agg(*(F.bit_or(f"w{i}").alias(f"w{i}") for i in range(WORDS))).toPandas()
    out = np.zeros((blocks, WORDS), np.uint64)
    out[rows["block"].to_numpy(np.int64)] = rows.drop(columns="block").to_numpy(np.int64).view(np.uint64)
    return out


def may_be_listed(bloom: np.ndarray, key: Column, spark) -> Column:
    """False only for URLs that are certainly not in the list."""
    shared = spark.sparkContext.broadcast(bloom)

    @F.pandas_udf("boolean")
    def tested(hashes: pd.Series) -> pd.Series:
        block, bits = positions(hashes.to_numpy().view(np.uint64), len(shared.value))
        return pd.Series((shared.value[block.astype(np.int64)] & bits == bits).all(axis=1))

    return tested(F.xxhash64(key))


def judge(pages: DataFrame, rules: dict[str, str], listed: DataFrame, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """(page_id, host, path, rule, verdict) for each row; ``listed`` holds blocked URLs in a column ``url``.

    ``rules`` maps "host/path" to "allow" or "block".
    """
    spark = pages.sparkSession
    parts = listed.select(host("url").alias("host"), path("url").alias("path"))
    blocked = parts.select(canonical("host", "path").alias("canonical"))
    blocked = written(blocked.where("canonical <> ''").distinct(), "listed-urls")
    rows = pages.select(F.col(id_col).alias("page_id"), host(url_col).alias("host"), path(url_col).alias("path"))
    rows = rows.withColumn("rule", fitting_rule(rules, "host", "path")).withColumn("canonical", canonical("host", "path"))
    maybe = may_be_listed(bloom_filter(blocked, blocked.count()), F.col("canonical"), spark)
    rows = written(rows.withColumn("maybe", F.col("rule").isNull() & maybe), "urls")
    hits = rows.where("maybe").join(blocked.withColumn("listed", F.lit(True)), "canonical", "left")
    judged = hits.unionByName(rows.where("not maybe"), allowMissingColumns=True)
    by_rule = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair))[F.col("rule")] if rules else F.lit(None)
    verdict = F.coalesce(by_rule, F.when(F.col("listed"), "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"))
