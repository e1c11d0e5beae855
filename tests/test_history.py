import datetime as dt

from pyspark.sql import functions as F

from orderstar.operators import history
from orderstar.schemas import RAW_SCHEMAS, SNAPSHOTS
from orderstar.sources.raw import read_table
from tests.helpers import data_dir


def snaps(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[SNAPSHOTS])


D1, D2, D3 = dt.date(2022, 1, 1), dt.date(2022, 7, 1), dt.date(2023, 1, 1)


def sample(spark):
    # Made-up customers for the test.
    return snaps(spark, [
        ("A", D1, "Ann", "X", "North", "New"),
        ("A", D1, "Ann", "X", "North", "New"),
        ("A", D2, "Ann B", "X", "South", "New"),
        ("A", D3, "Ann B", "Y", "South", "New"),
        ("B", D2, "Bo", None, "East", None),
        ("B", D3, "Bo", None, "East", "VIP"),
        ("C", D3, "Cy", "Z", "West", "Regular"),
    ])


def versions(df):
    return sorted((r["customer_id"], r["valid_from"], r["valid_to"], r["is_current"], r["city"], r["segment"]) for r in df.collect())


def test_closed_form_history(spark):
    got = versions(history.snapshot_history(sample(spark)))
    top = dt.date(9999, 12, 31)
    assert got == [
        ("A", D1, D3, False, "X", "New"), ("A", D3, top, True, "Y", "New"),
        ("B", D2, D3, False, None, None), ("B", D3, top, True, None, "VIP"),
        ("C", D3, top, True, "Z", "Regular"),
    ]


def test_incremental_fold_equals_closed_form_and_replay_is_noop(spark):
    s = sample(spark)
    h = history.empty_history(s)
    for d in (D1, D2, D3):
        h = spark.createDataFrame(history.apply_snapshot(h, s.filter(F.col("snapshot_date") == d)).collect(), h.schema)
    assert versions(h) == versions(history.snapshot_history(s))
    for d in (D1, D2, D3):
        again = history.apply_snapshot(h, s.filter(F.col("snapshot_date") == d))
        assert versions(again) == versions(h)


def test_fold_on_the_snapshot_table(spark):
    s = read_table(spark, data_dir("sf0.001"), "customer_snapshots")
    closed = history.snapshot_history(s)
    h = history.empty_history(s)
    for d in sorted(r[0] for r in s.select("snapshot_date").distinct().collect()):
        h = spark.createDataFrame(history.apply_snapshot(h, s.filter(F.col("snapshot_date") == d)).collect(), closed.schema)
    assert versions(h) == versions(closed)
    current = closed.filter("is_current")
    assert current.count() == current.select("customer_id").distinct().count() == s.select("customer_id").distinct().count()


def test_as_of_enrichment_and_migration(spark):
    h = history.snapshot_history(sample(spark))
    as_of = sorted((r["customer_id"], r["city"]) for r in history.history_as_of(h, "2022-12-31").collect())
    assert as_of == [("A", "X"), ("B", None)]
    fact = spark.createDataFrame(
        [("o1", "A", dt.datetime(2022, 3, 1, 10), "completed", 1.0), ("o2", "A", dt.datetime(2023, 1, 1, 0), "completed", 1.0),
         ("o3", "A", dt.datetime(2021, 1, 1), "completed", 1.0), ("o4", None, None, "completed", 1.0)],
        "order_id string, customer_id string, order_date timestamp_ntz, status string, net_revenue double",
    )
    got = {r["order_id"]: r["city_at_order"] for r in history.enrich_as_of(fact, h).collect()}
    assert got == {"o1": "X", "o2": "Y", "o3": None, "o4": None}
    mig = [tuple(r) for r in history.segment_migration(h).collect()]
    assert mig == [(None, "VIP", 1, 1)]


def test_history_versions_in_a_warehouse(spark, scratch_dir):
    import os

    from orderstar.plans.history import CustomerHistory
    from orderstar.sources.layers import MART, Warehouse

    s = read_table(spark, data_dir("sf0.001"), "customer_snapshots")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    store = CustomerHistory(wh)
    dates = sorted(r[0] for r in s.select("snapshot_date").distinct().collect())
    for d in dates:
        store.apply(s.filter(F.col("snapshot_date") == d))
    assert len(wh.versions("customer_history", MART)) == len(dates)
    assert versions(store.current()) == versions(history.snapshot_history(s))
    store.apply(s.filter(F.col("snapshot_date") == dates[2]))
    assert versions(store.current()) == versions(history.snapshot_history(s))
