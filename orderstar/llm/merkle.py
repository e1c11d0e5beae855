"""A Merkle manifest of a dataset: one digest that depends on every row, and proofs for single rows.

Each row's fields are hashed into a leaf.  Within a source, leaves in order of their ids form a
tree: ``FANOUT`` neighbours are spread over as many slot columns of their parent, whose digest is
that of the slots put together.  A child's siblings are the other slots, without its own.  The
sources' top digests form a tree of the same kind.  Folding a row's leaf with its siblings, level
by level, gives the root again if, and only if, the row is as it was.

Levels are stored as tables, one row for each parent, so a hot source is spread like any other,
and the number of passes grows with the logarithm of its rows.

Defined cases: null fields are hashed as such and differ from empty ones; a null id or source comes
first; rows that repeat an id are ordered by their leaves; a table without rows has a manifest
without rows.  A copy is compared by id, so ids should be unique: each copy row is folded at the
place of every manifest row of its id.  Rows that either side lacks are not verified.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.llm.tables import written

FANOUT = 3
SLOTS = [f"slot{i}" for i in range(FANOUT)]
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<before:string,after:string>>"


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal sha256 of the parts put together; nulls add nothing."""
    return F.sha2(F.concat_ws("", *parts), 256)


def leaf(fields: tuple[str, ...] = FIELDS) -> Column:
    """The digest of a row: each field as its size in bytes, a colon and its text; "-" for null."""
    values = [F.col(f).cast("string") for f in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values))


def numbered(rows: DataFrame, order: list[str], label: str) -> DataFrame:
    """``rows`` with ``place``, their position from 0 within each ``tree`` in the given order, and ``size``, the tree's rows.

    Rows are dealt to tasks by ranges, counted there, and shifted by the counts of the ranges
    before, so no task holds a whole tree.
    """
    stored = written(rows.repartitionByRange("tree", *order).withColumn("_range", F.spark_partition_id()), label)
    ranges, whole = Window.partitionBy("tree").orderBy("_range"), Window.partitionBy("tree")
    counts = stored.groupBy("tree", "_range").agg(F.count("*").alias("n"))
    counts = counts.select("tree", "_range", (F.sum("n").over(ranges) - F.col("n")).alias("_before"), F.sum("n").over(whole).alias("size"))
    own = F.row_number().over(Window.partitionBy("tree", "_range").orderBy(*order)) - 1
    placed = stored.withColumn("_own", own).join(counts, ["tree", "_range"])
    return placed.withColumn("place", F.col("_before") + F.col("_own")).drop("_range", "_before", "_own")


def parents(nodes: DataFrame) -> DataFrame:
    """(tree, place, slot0, slot1, ..., lone, size, hash): each parent with its children in columns.

    A tree with a single node has reached its top: the node stays as it is and is marked ``lone``.
    """
    slot = F.pmod("place", F.lit(FANOUT))
    spread = [F.max(F.when(slot == i, F.col("hash"))).alias(c) for i, c in enumerate(SLOTS)]
    rows = nodes.groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(*spread, F.max("size").alias("size"))
    rows = rows.withColumn("lone", F.col("size") == 1).withColumn("size", F.ceil(F.col("size") / FANOUT))
    return rows.withColumn("hash", F.when(F.col("lone"), F.col(SLOTS[0])).otherwise(digest(*map(F.col, SLOTS))))


def grown(leaves: DataFrame, label: str) -> list[DataFrame]:
    """All levels above ``leaves`` (tree, place, size, hash); in the last, each tree has one node."""
    levels = [written(parents(leaves), label)]
    widest = levels[0].agg(F.max("size")).first()[0] or 1
    while widest > 1:
        levels.append(written(parents(levels[-1]), label))
        widest = -(-widest // FANOUT)
    return levels


def with_paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """``nodes`` with ``path`` and ``subroot``, from their parents, which have both.

    A path lists the siblings before and after a node on each level, from its own one up.
    """
    up = above.select(F.col("tree").alias("_tree"), F.col("place").alias("_place"), F.struct(*SLOTS, "lone", "path", "subroot").alias("_up"))
    here = (F.col("tree") == F.col("_tree")) & (F.floor(F.col("place") / FANOUT) == F.col("_place"))
    slots = [F.col(f"_up.{c}") for c in SLOTS]
    others = [F.struct(F.concat_ws("", *slots[:i]).alias("before"), F.concat_ws("", *slots[i + 1 :]).alias("after")) for i in range(FANOUT)]
    own = F.get(F.array(*others), F.pmod("place", F.lit(FANOUT)).cast("int"))
    step = F.when(F.col("_up.lone"), F.array().cast(PATH)).otherwise(F.array(own))
    return nodes.join(up, here, "left").select(*nodes.columns, F.concat(step, "_up.path").alias("path"), "_up.subroot")


def descended(top: DataFrame, levels: list[DataFrame], leaves: DataFrame) -> DataFrame:
    """``leaves`` with their paths; ``top`` is the last of ``levels`` with the paths of its nodes."""
    for level in reversed(levels[:-1]):
        top = with_paths(level, top)
    return with_paths(leaves, top)


def folded(start: Column, path: Column) -> Column:
    """The root that a leaf leads to over the siblings in ``path``."""
    return F.aggregate(path, start, lambda node, s: digest(s["before"], node, s["after"]))


@dataclass
class Manifest:
    root: str | None
    leaves: DataFrame  # (doc_id, leaf, tree, place, size)
    levels: list[DataFrame]
    top: DataFrame  # the last level with each source's path to the root

    def verify(self, copy: DataFrame, id_col: str = "doc_id", fields: tuple[str, ...] = FIELDS) -> DataFrame:
        """Compare a copy of the dataset with this manifest, row by row.

        Returns (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified); ``folded_root`` is
        recomputed from the copy's row, ``proof_sha256`` digests the row's siblings from its leaf up.
        """
        found = copy.select(F.col(id_col).alias("_id"), leaf(fields).alias("_found"))
        both = self.leaves.join(found, F.col("doc_id").eqNullSafe(F.col("_id")), "full_outer")
        # Rows that the manifest lacks get places of their own before the first, where no parent is.
        nowhere = -1 - F.shiftrightunsigned(F.xxhash64("_id"), 1)
        placed = both.withColumn("tree", F.coalesce("tree", F.lit(""))).withColumn("place", F.coalesce("place", nowhere))
        rows = descended(self.top, self.levels, placed)
        siblings = F.array_join(F.transform("path", lambda s: F.concat(s["before"], s["after"])), "")
        rows = rows.select(
            F.coalesce("doc_id", "_id").alias("doc_id"),
            "leaf",
            "subroot",
            F.lit(self.root).cast("string").alias("root"),
            F.sha2(siblings, 256).alias("proof_sha256"),
            F.when(F.col("_found").isNotNull(), folded(F.col("_found"), F.col("path"))).alias("folded_root"),
        )
        return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))


def manifest(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", fields: tuple[str, ...] = FIELDS) -> Manifest:
    """Hash all rows and build the trees of all sources and the one above them."""
    # A mark before each source's name keeps the order of names and sets null apart from an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), tree.alias("tree"), leaf(fields).alias("leaf"))
    leaves = written(numbered(rows, ["doc_id", "leaf"], "leaves"), "placed-leaves")
    levels = grown(leaves.withColumnRenamed("leaf", "hash"), "levels")
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "hash")
    sources = written(numbered(subroots, ["source"], "sources"), "placed-sources")
    above = grown(sources, "source-levels")
    root = above[-1].select("hash").first()
    start = above[-1].withColumn("path", F.array().cast(PATH)).withColumn("subroot", F.lit(None).cast("string"))
    paths = descended(start, above, sources).select(F.col("source").alias("tree"), "path")
    top = written(levels[-1].join(paths, "tree").withColumn("subroot", F.col("hash")), "subroots")
    return Manifest(root["hash"] if root else None, leaves, levels, top)
