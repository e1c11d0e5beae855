"""The daily refresh: extract, transform, gate, load.

Each stage reads only what the previous one wrote, so any stage can be rerun on
its own and lineage is cut at every table boundary: a lost executor recomputes
from the last written table, not from the raw scans.  Stages are plain functions
taking a warehouse; any scheduler can call them.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.concurrent import run_together
from orderstar.operators import analytics, marts, quality, staging, star
from orderstar.plans.build import MART_TABLES, PUBLISHED_TABLES, STAGING_TABLES, STAR_TABLES
from orderstar.schemas import (
    CALENDAR_END,
    CALENDAR_START,
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    QUALITY_RULES,
    RAW_KEYS,
    RAW_TABLES,
    REQUIRED_COLUMNS,
)
from orderstar.sources.layers import MART, PROCESSED, PUBLISHED, STAGING, Warehouse
from orderstar.sources.raw import read_stored, read_table, table_path
from orderstar.sources.releases import Releases

log = logging.getLogger(__name__)

ROW_COUNTS_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])
PROGRESS = "refresh_progress"
LOAD_RECORDS = "load_records"
LOAD_RECORD_SCHEMA = T.StructType(
    [T.StructField("release", T.StringType()), T.StructField("loaded_at", T.TimestampType())]
    + [T.StructField(c, T.LongType()) for c in ("checks_passed", "checks_failed", "checks_warned", "checks_skipped")]
    + [T.StructField("verdict", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in ("total_orders", "completed_orders")]
    + [T.StructField(c, T.DoubleType()) for c in ("completed_revenue", "avg_order_value")]
    + [T.StructField(c, T.LongType()) for c in ("unique_customers", "unique_products")]
)
STAGES = ("extract", "transform", "quality_gate", "load")
RESUMABLE = STAGES[:2]  # their tables are what a stopped refresh goes on from


@dataclass
class ExtractResult:
    passed: bool
    report: DataFrame


def extract(spark: SparkSession, raw_folder: str, wh: Warehouse, strict: bool = True) -> ExtractResult:
    """Read the raw tables with declared schemas, validate required columns and
    emptiness, and write unchanged processed copies only when every table passes.

    With ``strict=False`` validation only reports: the copies are written and the
    stage passes whenever every table is non-empty, for feeds known to carry a
    few NULL keys that staging and the marts already handle.
    """
    tables = {name: read_stored(spark, raw_folder, name) for name in RAW_TABLES}
    parts = run_together([lambda n=n: quality.required_column_report(tables[n], n, REQUIRED_COLUMNS[n]) for n in RAW_TABLES])
    rows: list[Row] = [r for p in parts for r in p]
    passed = all(r["passed"] for r in rows) if strict else all(r["row_count"] > 0 for r in rows)
    if passed:
        run_together([lambda n=name, d=df: wh.save(d, n, PROCESSED) for name, df in tables.items()])
    return ExtractResult(passed, spark.createDataFrame(rows, quality.VALIDATION_SCHEMA))


def transform(spark: SparkSession, wh: Warehouse, calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END)) -> DataFrame:
    """Build and overwrite the staging tables, the three dimensions, the fact and the
    three marts from the processed copies; returns the written tables' row counts."""
    orders = wh.load(ORDERS, PROCESSED)
    customers = wh.load(CUSTOMERS, PROCESSED)
    products = wh.load(PRODUCTS, PROCESSED)
    run_together([
        lambda: wh.save(staging.stg_orders(orders), "stg_orders", STAGING),
        lambda: wh.save(staging.stg_customers(customers), "stg_customers", STAGING),
        lambda: wh.save(staging.stg_products(products), "stg_products", STAGING),
    ])
    so, sc, sp = (wh.load(n, STAGING) for n in STAGING_TABLES)
    run_together([
        lambda: wh.save(star.dim_customers(sc), "dim_customers", MART),
        lambda: wh.save(star.dim_products(sp), "dim_products", MART),
        lambda: wh.save(star.dim_date(spark, *calendar), "dim_date", MART),
        lambda: wh.save(star.fact_orders(so, sc, sp), "fact_orders", MART),
    ])
    fact = wh.load("fact_orders", MART)
    run_together([
        lambda: wh.save(marts.mart_monthly_revenue(fact), "mart_monthly_revenue", MART),
        lambda: wh.save(marts.mart_customer_segments(fact), "mart_customer_segments", MART),
        lambda: wh.save(marts.mart_product_performance(fact), "mart_product_performance", MART),
    ])
    return written_row_counts(spark, wh)


def table_layer(name: str) -> str:
    return STAGING if name in STAGING_TABLES else MART


def written_row_counts(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row count of every table the transform stage writes (from Parquet footers)."""
    names = STAGING_TABLES + STAR_TABLES + MART_TABLES
    counts = run_together([lambda n=n: wh.load(n, table_layer(n)).count() for n in names])
    rows = [Row(table_name=n, row_count=c) for n, c in zip(names, counts)]
    return spark.createDataFrame(rows, ROW_COUNTS_SCHEMA)


def table_stats(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Row, column and file counts of every table the transform stage wrote."""
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType()),
            T.StructField("row_count", T.LongType()),
            T.StructField("column_count", T.IntegerType()),
            T.StructField("file_count", T.LongType()),
        ]
    )
    names = STAGING_TABLES + STAR_TABLES + MART_TABLES
    stats = run_together([lambda n=n: wh.stats(n, table_layer(n)) for n in names])
    rows = [Row(table_name=s.table_name, row_count=s.row_count, column_count=s.column_count, file_count=s.file_count)
            for s in stats]
    return spark.createDataFrame(rows, schema)


def quality_gate(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """The refresh may publish only when the written fact exists and is not empty."""
    fact = wh.load("fact_orders", MART) if wh.exists("fact_orders", MART) else None
    return quality.gate(spark, fact)


def built_tables(wh: Warehouse) -> dict[str, DataFrame]:
    return {n: wh.load(n, MART) for n in PUBLISHED_TABLES if wh.exists(n, MART)}


def load(spark: SparkSession, wh: Warehouse, rules_df: DataFrame, fact_partition_by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Run the declared rules on the built tables and publish the seven star and mart
    tables whatever the checks say; returns the check report and the load's record.

    The report and its summary are part of the release.  The record, which
    outlives the release, is stored once the release is complete.
    """
    rules = quality.load_rules(rules_df)
    tables = built_tables(wh)
    suite = quality.evaluate_rules(spark, rules, tables)
    summary = quality.quality_summary(suite)
    releases = Releases(wh)
    release = releases.publish(
        {n: tables[n] for n in PUBLISHED_TABLES} | {"quality_report": suite, "quality_summary": summary},
        partition_by={"fact_orders": fact_partition_by} if fact_partition_by else None,
    )
    record = load_record(spark, release, summary, releases.load("fact_orders", release))
    wh.append(record, LOAD_RECORDS, PUBLISHED)
    return suite, record


def load_record(spark: SparkSession, release: str, summary: DataFrame, fact: DataFrame) -> DataFrame:
    """One row on a load: its check totals and verdict, and the business metrics of its fact."""
    checks = summary.filter(F.col("table_name") == "ALL").select("passed", "failed", "warned", "skipped", "verdict").first()
    metrics = analytics.run_metrics(fact).first()
    return spark.createDataFrame([(release, datetime.now(UTC), *checks, *metrics)], LOAD_RECORD_SCHEMA)


def load_records(wh: Warehouse) -> DataFrame:
    """The records of all loads so far."""
    return wh.load_appended(LOAD_RECORDS, LOAD_RECORD_SCHEMA, PUBLISHED)


def stage_report(spark: SparkSession, statuses: dict[str, str]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("stage", T.StringType()), T.StructField("position", T.IntegerType()), T.StructField("status", T.StringType())]
    )
    rows = [Row(stage=s, position=i + 1, status=statuses.get(s, "not_run")) for i, s in enumerate(STAGES)]
    return spark.createDataFrame(rows, schema)


def raw_state(spark: SparkSession, raw_folder: str) -> str | None:
    """A digest of the raw tables' files: their names, sizes and times of change.  None if a table is missing."""
    try:
        files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load([table_path(raw_folder, n) for n in RAW_TABLES])
    except AnalysisException:
        return None
    listed = F.sort_array(F.collect_list(F.struct("path", "length", "modificationTime")))
    return files.agg(F.sha2(F.to_json(F.struct(listed.alias("files"))), 256)).first()[0]


def save_progress(spark: SparkSession, wh: Warehouse, source: str, finished: int) -> None:
    """Note how many stages a refresh of ``source`` finished; 0 makes the next one start anew."""
    wh.save(spark.createDataFrame([(source, finished)], "source string, finished int"), PROGRESS, PROCESSED)


def finished_stages(wh: Warehouse, source: str) -> int:
    """How many stages a refresh of ``source`` finished before it was stopped."""
    last = wh.load(PROGRESS, PROCESSED).first() if wh.exists(PROGRESS, PROCESSED) else None
    return last["finished"] if last and last["source"] == source else 0


def full_refresh(
    spark: SparkSession, raw_folder: str, wh: Warehouse, stop_after: str | None = None, strict_extract: bool = True
) -> DataFrame:
    """Extract, transform, gate and load in order, stopping at the first failed stage.

    ``stop_after`` ends the run after the named stage, as an interrupted run would;
    running again completes it.  It goes on after the last of extract and transform that
    was finished, if the raw files are still the same ones; otherwise, and after a complete or
    failed run, it starts anew.  Returns one row per stage: succeeded, failed or
    not_run.  A failed stage leaves earlier published tables untouched; an error
    in a stage is logged and reported as that stage failing.
    ``strict_extract`` is passed to ``extract``.
    """
    statuses: dict[str, str] = {}

    def run(stage: str, fn) -> bool:
        try:
            ok = bool(fn())
        except Exception:
            log.exception("refresh stage %s failed", stage)
            ok = False
        statuses[stage] = "succeeded" if ok else "failed"
        return ok

    steps = [
        ("extract", lambda: extract(spark, raw_folder, wh, strict=strict_extract).passed),
        ("transform", lambda: transform(spark, wh) is not None),
        ("quality_gate", lambda: bool(quality_gate(spark, wh).first()["gate_passed"])),
        ("load", lambda: load(spark, wh, read_table(spark, raw_folder, QUALITY_RULES))[0] is not None),
    ]
    source = f"{raw_state(spark, raw_folder)}, strict: {strict_extract}"
    finished = finished_stages(wh, source)
    if not finished:
        save_progress(spark, wh, source, 0)
    for i, (stage, fn) in enumerate(steps):
        ok = run(stage, fn if i >= finished else lambda: True)
        if i >= finished and (not ok or stage in RESUMABLE or stage == STAGES[-1]):
            save_progress(spark, wh, source, i + 1 if ok and stage in RESUMABLE else 0)
        if not ok or stage == stop_after:
            break
    return stage_report(spark, statuses)


def published_row_counts(wh: Warehouse) -> DataFrame:
    """Row count of every table in the newest release."""
    current = Releases(wh).contents(PUBLISHED_TABLES).filter("is_current")
    return current.select("table_name", "row_count")


def publish_partitioned_fact(wh: Warehouse, fact: DataFrame) -> DataFrame:
    """Overwrite the published fact partitioned by order year (NULL years in their own
    partition) and return the row count per year read back from it."""
    wh.save(fact, "fact_orders", PUBLISHED, partition_by=["order_year"])
    back = read_published_fact(wh, fact.columns)
    return back.groupBy("order_year").agg(F.count(F.lit(1)).alias("row_count"))


def read_published_fact(wh: Warehouse, columns: list[str]) -> DataFrame:
    """The published fact in its own column order (partition columns come last on disk)."""
    return wh.load("fact_orders", PUBLISHED).select(*columns)


def dedup_audit(spark: SparkSession, raw_folder: str) -> DataFrame:
    tables = {name: read_table(spark, raw_folder, name) for name in RAW_TABLES}
    return quality.dedup_audit(tables, RAW_KEYS)
