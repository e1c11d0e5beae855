"""Warehouse layers: named tables written by overwrite and read by layer and name.

Plain Parquet has no transaction log, and an in-place overwrite deletes the old
files before the new ones exist, so a reader (or a job stopped half-way) can see
a missing or partial table.  Each write therefore goes to a fresh version folder
``<root>/<layer>/<name>/v=<token>``; Spark's job commit writes ``_SUCCESS`` only
after every file is in place, and readers take the newest version that has it.
A stopped write leaves an unfinished version nobody reads, and a rerun simply
writes a newer one.  Where a table format with its own log (such as Delta) is
installed, ``fmt`` passes straight to Spark.
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROCESSED = "processed"
STAGING = "staging"
MART = "mart"
PUBLISHED = "published"
COMPRESSION = "zstd"  # order rows take about a third less space than with Spark's default


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system, whichever store it names."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def created(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False if it exists.  Of several callers at the same time one succeeds."""
    p, fs = hadoop_path(spark, path)
    if fs.getScheme() == "file":
        # Hadoop's local file system looks first and creates then, which two callers can do at once.
        try:
            open(p.toUri().getPath(), "x").close()
        except FileExistsError:
            return False
        return True
    try:
        fs.create(p, False).close()
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    return True


def new_token() -> str:
    """Version token that sorts by creation time and never repeats."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


@dataclass
class TableStats:
    table_name: str
    row_count: int
    column_count: int
    file_count: int


class Warehouse:
    """Tables under one root folder, grouped in layers."""

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def table_dir(self, name: str, layer: str = MART) -> str:
        return f"{self.root}/{layer}/{name}"

    def versions(self, name: str, layer: str = MART) -> list[str]:
        """Committed versions of a table, oldest first."""
        base, fs = hadoop_path(self.spark, self.table_dir(name, layer))
        if not fs.exists(base):
            return []
        done = []
        for st in fs.listStatus(base):
            p = st.getPath()
            if st.isDirectory() and p.getName().startswith("v="):
                if fs.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
                    done.append(p.toString())
        return sorted(done)

    def current_path(self, name: str, layer: str = MART) -> str | None:
        v = self.versions(name, layer)
        return v[-1] if v else None

    def exists(self, name: str, layer: str = MART) -> bool:
        return self.current_path(name, layer) is not None

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """A writer of files in the warehouse's format."""
        return df.write.format(self.fmt).option("compression", COMPRESSION)

    def save(
        self,
        df: DataFrame,
        name: str,
        layer: str = MART,
        partition_by: list[str] | None = None,
        timestamps_as_text: bool = False,
    ) -> str:
        """Overwrite table ``name``: write a new version; it becomes visible when committed.

        ``timestamps_as_text`` writes timestamp columns as text (see ``storage_cast``)
        for consumers that cannot read timestamps.
        """
        if timestamps_as_text:
            df = storage_cast(df)
        if partition_by:
            # Rows are sorted by partition to be written; after a shuffle of their own, in tasks of even size.
            df = df.hint("rebalance", *partition_by)
        path = f"{self.table_dir(name, layer)}/v={new_token()}"
        w = self.writer(df).mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(path)
        return path

    def load(self, name: str, layer: str = MART) -> DataFrame:
        """The newest committed version of a table; raises ``FileNotFoundError`` when none."""
        path = self.current_path(name, layer)
        if path is None:
            raise FileNotFoundError(self.table_dir(name, layer))
        return self.spark.read.format(self.fmt).load(path)

    def append(self, df: DataFrame, name: str, layer: str = MART, partition_by: list[str] | None = None) -> None:
        """Add rows to a table that only grows; see ``load_appended``."""
        w = self.writer(df).mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.save(f"{self.table_dir(name, layer)}/rows")

    def load_appended(self, name: str, schema: T.StructType, layer: str = MART) -> DataFrame:
        """All rows that ``append`` added to a table so far."""
        path, fs = hadoop_path(self.spark, f"{self.table_dir(name, layer)}/rows")
        if not fs.exists(path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).format(self.fmt).load(path.toString())

    def load_or_empty(self, name: str, schema: T.StructType, layer: str = MART) -> tuple[DataFrame, bool]:
        """The table, or an empty one with ``schema`` when it does not exist."""
        try:
            return self.load(name, layer), True
        except FileNotFoundError:
            return self.spark.createDataFrame([], schema), False

    def stats(self, name: str, layer: str = MART) -> TableStats:
        """Row, column and data-file counts of the current version."""
        df = self.load(name, layer)
        files = df.inputFiles()
        return TableStats(name, df.count(), len(df.columns), len(files))


def storage_cast(df: DataFrame) -> DataFrame:
    """Timestamp columns as ``yyyy-MM-dd HH:mm:ss`` text for consumers that cannot read timestamps.

    Column order is unchanged and NULL stays NULL (never text such as NaT).
    """
    out = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            # A plain cast keeps a timestamp without time zone out of the session's zone.
            out.append(F.substring(F.col(f.name).cast("string"), 1, 19).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when ``a`` and ``b`` have the same columns, types and order and hold the
    same rows as multisets (repeats included).

    One aggregation: rows of ``a`` count +1, rows of ``b`` -1, grouped by every
    column; the tables are equal when no group is left with a non-zero total.
    """
    if [(f.name, f.dataType) for f in a.schema.fields] != [(f.name, f.dataType) for f in b.schema.fields]:
        return False
    cols = a.columns
    tagged = a.withColumn("_w", F.lit(1)).unionByName(b.withColumn("_w", F.lit(-1)))
    return tagged.groupBy(*cols).agg(F.sum("_w").alias("_t")).filter(F.col("_t") != 0).isEmpty()
