"""Intermediate tables in the cluster's shared folder, and the memory that tasks need to make them."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from orderstar.session import shared_root


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_A_BATCH = 1000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside delete their shuffle files when they end, not when the driver next collects its garbage."""
    before = spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, True)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)


@contextmanager
def small_batches(spark: SparkSession, rows: int = TEXTS_A_BATCH) -> Iterator[None]:
    """Jobs run inside hand at most ``rows`` rows at once to Python.

    Spark's default of 10,000 suits numbers; as many whole texts take much of a worker's memory.
    """
    before = spark.conf.get(BATCH_ROWS)
    spark.conf.set(BATCH_ROWS, min(rows, int(before)) if int(before) > 0 else rows)
    try:
        yield
    finally:
        spark.conf.set(BATCH_ROWS, before)


def run_folder(df: DataFrame, label: str) -> str:
    """A new folder name under the shared root; nothing is created yet."""
    return f"{shared_root(df.sparkSession)}/llm/{label}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to the shared folder and read back.

    Later steps then start from the stored rows: a lost executor costs a reread
    instead of the whole computation, and steps that read the rows twice do not
    compute them twice.  What was shuffled to make them is no longer needed.
    """
    path = run_folder(df, label)
    with shuffles_dropped(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
