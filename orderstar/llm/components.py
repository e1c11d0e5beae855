"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.llm.tables import written


def _smallest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(F.col("u").alias("node")).agg(F.least(F.min("v"), F.first("u")).alias("low"))


def _contract(pairs: DataFrame, moved) -> DataFrame:
    """Hang the neighbours of each node that ``moved`` selects on its smallest neighbour."""
    lows = _smallest_neighbour(pairs)
    kept = pairs.where(moved).join(lows, F.col("u") == F.col("node")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    own = lows.select(F.col("node").alias("u"), F.col("low").alias("v"))
    return kept.union(own).where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root): the smallest node reachable over ``links`` (columns a, b, of one type).

    Nodes without a link to another node are not returned.  Each pass first hangs
    larger neighbours, then smaller ones, on a node's smallest neighbour, until the
    links are stars; the number of passes grows with the logarithm of the longest
    chain.  Links are stored after each pass, and none is ever collected.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = written(edges, "links")
    seen = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _contract(both, F.col("v") > F.col("u"))
        edges = written(_contract(large, F.lit(True)), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        seen = now
