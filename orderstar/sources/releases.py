"""Releases: sets of tables published together.

A release is a folder ``<root>/releases/<number>-<token>`` with one table in each subfolder.
Its ``_COMPLETE`` marker is written after all of them, so readers get every table from one
release or from the one before, never a mixture, and a publication that fails changes nothing
for them.  Each publication first claims its number by creating a file of that name, which only
one can do, so publications at the same time get different numbers.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

from orderstar.concurrent import run_together
from orderstar.sources.layers import Warehouse, created, hadoop_path

MARKER = "_COMPLETE"
KEPT_RELEASES = 2
CONTENTS_SCHEMA = T.StructType([
    T.StructField("release", T.IntegerType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("is_current", T.BooleanType()),
])


class Releases:
    """The releases of a warehouse.

    After each publication the ``keep`` newest ones stay.  Older ones are removed if this object
    published them; those of earlier runs are listed by ``expired`` for the storage's own
    retention rules.
    """

    def __init__(self, wh: Warehouse, keep: int = KEPT_RELEASES):
        if keep < 1:
            raise ValueError("keep at least one release")
        self.wh = wh
        self.keep = keep
        self.root = f"{wh.root}/releases"
        self.numbers = f"{wh.root}/release_numbers"
        self._made: set[str] = set()

    def _folders(self) -> list[str]:
        root, fs = hadoop_path(self.wh.spark, self.root)
        return sorted(s.getPath().getName() for s in fs.listStatus(root)) if fs.exists(root) else []

    def _claimed_number(self) -> int:
        """The next number that no other publication has."""
        claims, fs = hadoop_path(self.wh.spark, self.numbers)
        fs.mkdirs(claims)
        taken = [int(s.getPath().getName()) for s in fs.listStatus(claims)] + [release_number(r) for r in self._folders()]
        number = max(taken, default=0) + 1
        while not created(self.wh.spark, f"{self.numbers}/{number:08d}"):
            number += 1
        return number

    def _is_complete(self, release: str) -> bool:
        marker, fs = hadoop_path(self.wh.spark, f"{self.root}/{release}/{MARKER}")
        return fs.exists(marker)

    def complete(self) -> list[str]:
        """Complete releases, oldest first."""
        return [r for r in self._folders() if self._is_complete(r)]

    def expired(self) -> list[str]:
        """Complete releases beyond the number kept."""
        return self.complete()[: -self.keep]

    def publish(self, tables: Mapping[str, DataFrame], partition_by: Mapping[str, list[str]] | None = None) -> str:
        """Write ``tables`` as the newest release and return its name."""
        release = f"{self._claimed_number():08d}-{uuid.uuid4().hex[:8]}"
        self._made.add(release)

        def write(name: str) -> None:
            writer = self.wh.writer(tables[name])
            if partition_by and name in partition_by:
                writer = writer.partitionBy(*partition_by[name])
            writer.save(f"{self.root}/{release}/{name}")

        run_together([lambda n=n: write(n) for n in tables])
        marker, fs = hadoop_path(self.wh.spark, f"{self.root}/{release}/{MARKER}")
        fs.create(marker).close()
        for old in self._made.intersection(self.expired()):
            folder, fs = hadoop_path(self.wh.spark, f"{self.root}/{old}")
            fs.delete(folder, True)
            self._made.remove(old)
        return release

    def load(self, name: str, release: str | None = None) -> DataFrame:
        """A table of the named release, or of the newest complete one."""
        if release is None:
            complete = self.complete()
            if not complete:
                raise FileNotFoundError(self.root)
            release = complete[-1]
        return self.wh.spark.read.format(self.wh.fmt).load(f"{self.root}/{release}/{name}")

    def contents(self, names: tuple[str, ...]) -> DataFrame:
        """Row counts of the named tables in every release that can be read."""
        complete = self.complete()
        places = [(r, n) for r in complete for n in names]
        counts = run_together([lambda r=r, n=n: self.load(n, r).count() for r, n in places])
        rows = [
            Row(release=release_number(r), table_name=n, row_count=c, is_current=r == complete[-1])
            for (r, n), c in zip(places, counts, strict=True)
        ]
        return self.wh.spark.createDataFrame(rows, CONTENTS_SCHEMA)


def release_number(release: str) -> int:
    return int(release.split("-")[0])
