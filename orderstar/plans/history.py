"""Customer history kept as table versions in a warehouse.

Each snapshot load reads the current history version and writes the merged
history as a new version, never over the one being read, so a failed load leaves
the previous history in place and lineage never grows across loads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators import history
from orderstar.sources.layers import MART, Warehouse

HISTORY_TABLE = "customer_history"


class CustomerHistory:
    """The type 2 customer history table of a warehouse."""

    def __init__(self, wh: Warehouse, name: str = HISTORY_TABLE):
        self.wh = wh
        self.name = name

    def current(self) -> DataFrame | None:
        return self.wh.load(self.name, MART) if self.wh.exists(self.name, MART) else None

    def rebuild(self, snapshots: DataFrame) -> DataFrame:
        """Write the history of every snapshot at once as a new version."""
        self.wh.save(history.snapshot_history(snapshots), self.name, MART)
        return self.wh.load(self.name, MART)

    def apply(self, snapshot: DataFrame) -> DataFrame:
        """Merge one snapshot date into the current history and write a new version."""
        base = self.current()
        if base is None:
            base = history.empty_history(snapshot)
        self.wh.save(history.apply_snapshot(base, snapshot), self.name, MART)
        return self.wh.load(self.name, MART)

    def replay_report(self, snapshots: DataFrame) -> DataFrame:
        """Apply every snapshot date in order, then each once more, and report the version counts.

        One row per date.  ``replay_changes`` counts versions that the second
        application added, removed or altered.
        """
        spark = self.wh.spark
        dates = [r[0] for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]
        first, again, before = [], [], 0
        for d in dates:
            after = self.apply(snapshots.filter(F.col("snapshot_date") == d))
            closed = F.count_if(~F.col("is_current") & (F.col("valid_to") == d))
            count, ended = after.agg(F.count(F.lit(1)), closed).first()
            first.append((d, before, count, ended))
            before = count
        for d in dates:
            old = self.current()
            new = self.apply(snapshots.filter(F.col("snapshot_date") == d))
            count = new.count()
            again.append((before, count, history.changed_versions(old, new).count()))
            before = count
        columns = ("versions_before", "versions_after", "versions_closed", "replay_before", "replay_after", "replay_changes")
        schema = "snapshot_date date, " + ", ".join(f"{c} bigint" for c in columns)
        return spark.createDataFrame([a + b for a, b in zip(first, again)], schema)
