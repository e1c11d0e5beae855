"""Erasure of names and e-mail addresses from stored customer tables.

A customer's name can sit in several tables: the raw feed with all its re-sends, snapshots,
staging, and dimensions with closed versions.  All are rewritten, and only when every new
version is in place do the old ones go.  A run that stops half-way therefore loses nothing
and can be repeated.  Since the raw copies are erased too, rebuilding the tables from them
doesn't bring a name back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderstar.concurrent import run_together
from orderstar.operators.star import tracked_hash
from orderstar.sources.layers import MART, Warehouse, hadoop_path

PERSONAL = ("customer_name", "email")
REPORT_SCHEMA = "table_name string, row_count bigint, erased_rows bigint, names_erased bigint, emails_erased bigint"


class CustomerErasure:
    """Customer tables of a warehouse from which single customers can be erased."""

    def __init__(self, wh: Warehouse, layer: str = MART):
        self.wh = wh
        self.layer = layer
        self._made: set[str] = set()

    def store(self, df: DataFrame, name: str) -> None:
        """Write a table that ``erase`` covers."""
        self._made.add(self.wh.save(df, name, self.layer))

    def erase(self, names: tuple[str, ...], customer_ids: DataFrame) -> DataFrame:
        """Empty the personal columns of these customers in every named table, and report what that removed.

        ``customer_ids`` holds each ``customer_id`` once.  Old versions of the tables are
        deleted if this object wrote them; ``left_over`` lists any others.
        """
        rows = run_together([lambda n=n: self._rewrite(n, customer_ids) for n in names])
        for path in self._made.intersection(self._outdated(names)):
            folder, fs = hadoop_path(self.wh.spark, path)
            fs.delete(folder, True)
            self._made.remove(path)
        return self.wh.spark.createDataFrame(rows, REPORT_SCHEMA)

    def left_over(self, names: tuple[str, ...]) -> list[str]:
        """Old versions that earlier runs wrote; they may hold erased values until someone deletes them."""
        return sorted(self._outdated(names))

    def _outdated(self, names: tuple[str, ...]) -> set[str]:
        made = {hadoop_path(self.wh.spark, p)[0].toUri().getPath(): p for p in self._made}
        old = [p for n in names for p in self.wh.versions(n, self.layer)[:-1]]
        return {made.get(hadoop_path(self.wh.spark, p)[0].toUri().getPath(), p) for p in old}

    def _rewrite(self, name: str, customer_ids: DataFrame) -> Row:
        table = self.wh.load(name, self.layer)
        asked = customer_ids.select(F.col("customer_id").alias("_asked"))
        marked = table.join(asked, F.col("customer_id") == F.col("_asked"), "left")
        gone = F.col("_asked").isNotNull()
        held = [F.count_if(gone & F.col(c).isNotNull()) if c in table.columns else F.lit(0).cast("long") for c in PERSONAL]
        erased_rows, names_erased, emails_erased = marked.agg(F.count_if(gone), *held).first()
        emptied = marked.withColumns({c: F.when(~gone, F.col(c)) for c in PERSONAL if c in table.columns})
        if "record_hash" in table.columns:
            kept = F.when(~gone, F.col("_kept_hash"))
            emptied = tracked_hash(emptied.withColumnRenamed("record_hash", "_kept_hash"))
            emptied = emptied.withColumn("record_hash", F.when(gone, F.col("record_hash")).otherwise(kept))
        self.store(emptied.select(*table.columns), name)
        return Row(name, self.wh.load(name, self.layer).count(), erased_rows, names_erased, emails_erased)
