import os

import pytest
from pyspark.sql import functions as F

from orderstar import queries as q
from orderstar.concurrent import run_together
from orderstar.plans import jobs
from orderstar.plans.build import PUBLISHED_TABLES, StarBuild, StarByLoadTime
from orderstar.schemas import QUALITY_RULES
from orderstar.sources.layers import MART, Warehouse, same_rows
from orderstar.sources.raw import read_table
from orderstar.sources.releases import Releases
from tests.helpers import data_dir


def numbers(df):
    return sorted(r[0] for r in df.collect())


def test_readers_see_whole_releases_and_old_ones_go(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    releases = Releases(wh, keep=2)
    names = [releases.publish({"a": spark.range(n), "b": spark.range(n + 1)}) for n in (1, 2, 3)]
    assert releases.complete() == names[1:] and os.listdir(releases.root) and len(os.listdir(releases.root)) == 2
    assert numbers(releases.load("a")) == [0, 1, 2] and numbers(releases.load("b", names[1])) == [0, 1, 2]
    got = [tuple(r) for r in releases.contents(("a", "b")).orderBy("release", "table_name").collect()]
    assert got == [(2, "a", 2, False), (2, "b", 3, False), (3, "a", 3, True), (3, "b", 4, True)]


def test_a_failed_publication_changes_nothing_for_readers(spark, scratch_dir):
    releases = Releases(Warehouse(spark, os.path.join(scratch_dir, "wh")), keep=1)
    with pytest.raises(FileNotFoundError):
        releases.load("a")
    first = releases.publish({"a": spark.range(1), "b": spark.range(1)})
    broken = spark.range(5).select(F.raise_error(F.lit("stopped")).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        releases.publish({"a": spark.range(9), "b": broken})
    assert releases.complete() == [first] and numbers(releases.load("a")) == [0]
    assert releases.publish({"a": spark.range(2), "b": spark.range(2)}).startswith("00000003-")


def test_releases_of_earlier_runs_are_listed_not_removed(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    first = Releases(wh, keep=1).publish({"a": spark.range(1)})
    later = Releases(wh, keep=1)
    later.publish({"a": spark.range(2)})
    assert later.expired() == [first] and numbers(later.load("a", first)) == [0]


def test_each_load_leaves_its_report_and_a_record(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    b = StarBuild.from_folder(spark, data_dir("odd"))
    for name in PUBLISHED_TABLES:
        wh.save(b.table(name), name, MART)
    rules = read_table(spark, data_dir("odd"), QUALITY_RULES)
    report, record = jobs.load(spark, wh, rules)
    jobs.load(spark, wh, rules)
    releases = Releases(wh)
    assert same_rows(releases.load("quality_report"), report)
    records = jobs.load_records(wh).orderBy("loaded_at").collect()
    assert [r["release"] for r in records] == releases.complete() and records[0] == record.first()
    assert records[0][2:] == records[1][2:]
    fact = releases.load("fact_orders")
    statuses = [r["status"] for r in report.collect()]
    assert records[0]["total_orders"] == fact.count()
    assert records[0]["completed_orders"] == fact.filter("status = 'completed'").count()
    assert records[0]["checks_failed"] == statuses.count("fail") and sum(records[0][2:6]) == len(statuses)


def test_release_retention_query(spark):
    rows = [tuple(r) for r in q.release_retention(spark, data_dir("sf0.001")).collect()]
    assert len(rows) == 14 and {(r[0], r[3]) for r in rows} == {(3, False), (4, True)}
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    assert {r[1]: r[2] for r in rows if r[0] == 4} == {n: b.table(n).count() for n in PUBLISHED_TABLES}


def test_publications_at_the_same_time_get_numbers_of_their_own(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    # Each publisher has an object of its own, as separate jobs would.
    names = run_together([lambda n=n: Releases(wh, keep=9).publish({"a": spark.range(n), "b": spark.range(n)}) for n in range(1, 7)])
    assert sorted(int(n.split("-")[0]) for n in names) == [1, 2, 3, 4, 5, 6]
    last = Releases(wh, keep=9)
    assert all(last.load("a", name).count() == last.load("b", name).count() == n for n, name in enumerate(names, 1))
    assert last.publish({"a": spark.range(0)}).startswith("00000007-")


def test_concurrent_releases_query(spark):
    rows = q.concurrent_releases(spark, data_dir("sf0.001")).collect()
    assert len(rows) == 21 and {r["release"] for r in rows} == {1, 2, 3}
    assert len({(r["cutoff"], r["release"]) for r in rows}) == 3
    assert all(r["is_current"] == (r["release"] == 3) for r in rows)
    facts = {r["cutoff"].year: r["row_count"] for r in rows if r["table_name"] == "fact_orders"}
    assert facts[2023] < facts[2024] < facts[2025]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_one_stored_fact_gives_the_star_of_every_load_time(spark, scratch_dir, folder):
    b = StarBuild.from_folder(spark, data_dir(folder))
    loaded = StarByLoadTime(b, Warehouse(spark, os.path.join(scratch_dir, "wh")))
    for time in (F.lit("2023-07-01 00:00:00").cast("timestamp"), None):
        early = F.lit(True) if time is None else F.col("created_at") < time
        expected = StarBuild(spark, *(df.where(early) for df in (b.orders, b.customers, b.products)))
        got = loaded.before(time)
        assert all(same_rows(got.table(n), expected.table(n)) for n in PUBLISHED_TABLES)
    assert "shop_orders" not in got.mart_monthly_revenue._jdf.queryExecution().executedPlan().toString()
