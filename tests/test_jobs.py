import os

import pytest
from pyspark.sql import functions as F

from orderstar import queries as q
from orderstar.plans import jobs
from orderstar.plans.build import PUBLISHED_TABLES, StarBuild
from orderstar.plans.dashboard import load_dashboard_tables
from orderstar.schemas import RAW_TABLES, REQUIRED_COLUMNS
from orderstar.sources.layers import PROCESSED, PUBLISHED, Warehouse, same_rows
from orderstar.sources.raw import read_table, table_path
from orderstar.sources.releases import Releases
from tests.helpers import data_dir


@pytest.fixture()
def clean_raw(spark, scratch_dir):
    """The sf0.001 raw tables without rows that hold NULLs in required columns."""
    src = data_dir("sf0.001")
    out = os.path.join(scratch_dir, "raw")
    for name in RAW_TABLES + ("quality_rules",):
        df = read_table(spark, src, name)
        for c in REQUIRED_COLUMNS.get(name, ()):
            df = df.filter(F.col(c).isNotNull() & (~F.isnan(F.col(c)) if dict(df.dtypes)[c] == "double" else F.lit(True)))
        df.write.parquet(table_path(out, name))
    return out


def test_full_refresh_publishes_the_built_tables(spark, clean_raw, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    report = {r["stage"]: r["status"] for r in jobs.full_refresh(spark, clean_raw, wh).collect()}
    assert report == {"extract": "succeeded", "transform": "succeeded", "quality_gate": "succeeded", "load": "succeeded"}
    b = StarBuild.from_folder(spark, clean_raw)
    for name in PUBLISHED_TABLES:
        assert same_rows(Releases(wh).load(name), b.table(name)), name


def test_extract_failure_stops_the_refresh(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    report = [(r["stage"], r["status"]) for r in jobs.full_refresh(spark, data_dir("sf0.001"), wh).orderBy("position").collect()]
    assert report == [("extract", "failed"), ("transform", "not_run"), ("quality_gate", "not_run"), ("load", "not_run")]
    assert not wh.exists("shop_orders", PROCESSED) and not Releases(wh).complete()


def test_rerun_after_stop_and_after_a_crashed_write(spark, clean_raw, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    jobs.full_refresh(spark, clean_raw, wh, stop_after="transform")
    releases = Releases(wh)
    assert not releases.complete()
    # A write that died half-way: files but no commit marker.
    crashed = f"{wh.table_dir('fact_orders')}/v=99999999999999999999-dead"
    spark.range(5).write.parquet(crashed)
    os.remove(os.path.join(crashed, "_SUCCESS"))
    # So did a publication: one table, no marker of the release.
    spark.range(5).write.parquet(f"{releases.root}/00000007-dead/fact_orders")
    assert not releases.complete()
    jobs.full_refresh(spark, clean_raw, wh)
    jobs.full_refresh(spark, clean_raw, wh)
    b = StarBuild.from_folder(spark, clean_raw)
    for name in PUBLISHED_TABLES:
        assert same_rows(Releases(wh).load(name), b.table(name)), name


def test_rerun_goes_on_after_the_last_finished_stage(spark, clean_raw, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    jobs.full_refresh(spark, clean_raw, wh, stop_after="transform")
    report = jobs.full_refresh(spark, clean_raw, wh).collect()
    assert {r["status"] for r in report} == {"succeeded"} and Releases(wh).complete()
    assert len(wh.versions("fact_orders")) == 1
    jobs.full_refresh(spark, clean_raw, wh, stop_after="transform")  # the run before was complete
    assert len(wh.versions("fact_orders")) == 2
    orders = table_path(clean_raw, "shop_orders")
    spark.read.parquet(orders).limit(5).write.mode("append").parquet(orders)
    jobs.full_refresh(spark, clean_raw, wh, stop_after="transform")  # the raw orders are others now
    assert len(wh.versions("fact_orders")) == 3


def test_transform_overwrites_and_reports(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    for name in RAW_TABLES:
        wh.save(read_table(spark, data_dir("sf0.001"), name), name, PROCESSED)
    first = dict(jobs.transform(spark, wh).collect())
    second = dict(jobs.transform(spark, wh).collect())
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    assert first == second == {n: b.table(n).count() for n in first} and len(first) == 10
    # Two runs on the same input leave identical tables (two versions each).
    for name in first:
        layer = jobs.table_layer(name)
        older, newer = wh.versions(name, layer)[-2:]
        assert same_rows(spark.read.parquet(older), spark.read.parquet(newer)), name
    stats = {r["table_name"]: r for r in jobs.table_stats(spark, wh).collect()}
    assert stats["fact_orders"]["column_count"] == 24 and stats["fact_orders"]["file_count"] >= 1
    tables, report = load_dashboard_tables(wh)
    assert all(r["found"] for r in report.collect())


def test_missing_tables_load_empty(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "empty"))
    tables, report = load_dashboard_tables(wh)
    assert [tuple(r)[1:] for r in report.collect()] == [(False, 0)] * 6
    assert tables["fact_orders"].count() == 0 and len(tables["fact_orders"].columns) == 24


def test_layer_roundtrip_and_partitioned_fact(spark, scratch_dir):
    got = {r["table_name"]: tuple(r)[1:] for r in q.layer_roundtrip(spark, data_dir("odd")).collect()}
    for name in RAW_TABLES:
        assert got[name] == (read_table(spark, data_dir("odd"), name).count(), True)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    fact = StarBuild.from_folder(spark, data_dir("odd")).fact_orders
    counts = dict(jobs.publish_partitioned_fact(wh, fact).collect())
    assert counts == dict(fact.groupBy("order_year").count().collect())
    back = jobs.read_published_fact(wh, fact.columns)
    assert same_rows(back, fact)
    plan = back.filter(F.col("order_year") == 2023)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_year" in plan and "= 2023)" in plan


def test_save_with_timestamps_as_text_keeps_nulls(spark, scratch_dir):
    import datetime as dt

    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    df = spark.createDataFrame([(1, dt.datetime(2023, 1, 15)), (2, None)], "k int, t timestamp_ntz")
    wh.save(df, "t", PUBLISHED, timestamps_as_text=True)
    back = sorted(tuple(r) for r in wh.load("t", PUBLISHED).collect())
    assert back == [(1, "2023-01-15 00:00:00"), (2, None)]
    assert wh.stats("t", PUBLISHED).row_count == 2 and len(wh.versions("t", PUBLISHED)) == 1


def test_a_failing_stage_is_reported_not_raised(spark, clean_raw, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    # A folder without the rules table makes the load stage fail.
    broken = os.path.join(scratch_dir, "no_rules")
    for name in RAW_TABLES:
        read_table(spark, clean_raw, name).write.parquet(table_path(broken, name))
    report = [(r["stage"], r["status"]) for r in jobs.full_refresh(spark, broken, wh).orderBy("position").collect()]
    assert report == [("extract", "succeeded"), ("transform", "succeeded"), ("quality_gate", "succeeded"), ("load", "failed")]


def test_command_line_refresh(spark, clean_raw, scratch_dir, capsys):
    from orderstar.__main__ import main

    code = main(["refresh", "--raw", clean_raw, "--warehouse", os.path.join(scratch_dir, "wh")])
    out = capsys.readouterr().out
    assert code == 0 and "4. load: succeeded" in out
    code = main(["refresh", "--raw", data_dir("sf0.001"), "--warehouse", os.path.join(scratch_dir, "wh2")])
    assert code == 1 and "1. extract: failed" in capsys.readouterr().out
