"""SimHash near-duplicates, found by covering locality-sensitive hashing.

A document's fingerprint holds, for each of 64 bits, the majority vote of the hashes
of its word shingles.  Two fingerprints are linked when at most ``radius`` bits differ.

Candidates come from 2^(radius+1) - 1 tables.  Bit i of a fingerprint gets a nonzero
code of radius+1 bits, and table v keeps the bits whose code has an odd overlap with v.
Up to ``radius`` differing bits put that many linear conditions on v, so a nonzero v
meets them all: in its table the two fingerprints agree on every kept bit.  Every pair
within the radius therefore shares a bucket, with certainty.

Defined cases: a null text counts as empty; a text without words has fingerprint zero
and links like any other; a text with fewer words than a shingle is one shingle.  An
empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.components import connected_components
from orderstar.llm.tables import written

HASH_SEED = 42
BITS = 64
VOTES_AT_ONCE = 1 << 16
BLOCK_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The unsigned 64-bit fingerprint of one text; A-Z are lower-cased, words split at ASCII white space."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), dtype="<u8")
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), VOTES_AT_ONCE):
        part = hashes[i : i + VOTES_AT_ONCE].view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_key, fp) for each row; ``fp`` is the fingerprint as a signed long."""

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            fps = np.array([fingerprint(t, shingle_words) for t in b.pop("text")], np.uint64)
            yield b.assign(fp=fps.view(np.int64))

    rows = docs.select(F.col(id_col).alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    return rows.mapInPandas(each, f"doc_id {dict(rows.dtypes)['doc_id']}, text_key long, fp long")


def covering_masks(radius: int) -> list[int]:
    """One mask per table, as signed longs."""
    codes = (1 << (radius + 1)) - 1
    masks = [sum(1 << i for i in range(BITS) if ((i % codes + 1) & v).bit_count() % 2) for v in range(1, codes + 1)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def nearest_links(fps: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the members of each group within ``fps``: one per member, not one per pair."""
    fps = np.sort(fps.astype(np.int64))
    free, links = np.ones(len(fps), bool), []
    for i in range(len(fps)):
        if not free[i]:
            continue
        free[i], frontier = False, [i]
        while frontier:
            at = frontier.pop()
            near = np.flatnonzero(free & (np.bitwise_count((fps ^ fps[at]).view(np.uint64)) <= radius))
            free[near] = False
            frontier += near.tolist()
            links += [(int(fps[i]), int(fps[j])) for j in near]
    return links


def fingerprint_links(fps: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the distinct values of ``fp`` that keep every group within the radius connected.

    A bucket of more than BLOCK_ROWS values is cut into parts, and each pair of parts is
    compared in a task of its own, so no task holds a whole large bucket and no pair is missed.
    """
    masks = F.array(*(F.lit(m) for m in covering_masks(radius)))
    keyed = fps.select("fp").distinct().select("fp", F.posexplode(masks).alias("tab", "mask"))
    keyed = keyed.select("fp", "tab", F.col("fp").bitwiseAND(F.col("mask")).alias("bucket"))
    sizes = keyed.groupBy("tab", "bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / BLOCK_ROWS).cast("int")
    dealt = (
        keyed.join(sizes, ["tab", "bucket"])
        .withColumn("parts", parts)
        .withColumn("part", F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    )
    blocks = dealt.groupBy("tab", "bucket", F.least("part", "other").alias("p"), F.greatest("part", "other").alias("q"))

    def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame([link for fps in b["fps"] for link in nearest_links(fps, radius)], columns=["a", "b"], dtype="int64")

    return blocks.agg(F.collect_list("fp").alias("fps")).select("fps").mapInPandas(each, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, text_key, fp, component_id) for each row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included.
    Copies share a fingerprint and are compared once.  A repeated row keeps its repeats.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    roots = connected_components(fingerprint_links(prints, radius))
    first = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    rooted = first.join(roots, F.col("fp") == F.col("node"), "left").withColumn("root", F.coalesce("root", "fp"))
    lowest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = written(rooted.select("fp", "root").join(lowest, "root").select("fp", "component_id"), "groups")
    return prints.join(groups, "fp").select("doc_id", "text_key", "fp", "component_id")


def keep_one_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that of the smallest id, then of the smallest text hash."""
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    kept = found.groupBy("component_id").agg(F.min(F.struct("doc_id", "text_key")).alias("k")).select("k.*")
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("text_key").alias("_kept_key")).distinct()
    keyed = docs.withColumn("_text_key", F.xxhash64(text_col))
    same = F.col(id_col).eqNullSafe(F.col("_kept_id")) & (F.col("_text_key") == F.col("_kept_key"))
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, "_text_key"]).drop("_text_key")


def groups(docs: DataFrame) -> DataFrame:
    """Each document's fingerprint in hexadecimal and the smallest id of its group."""
    found = near_duplicates(docs)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
