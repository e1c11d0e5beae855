import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderstar import queries as q
from orderstar.operators import staging
from orderstar.plans.upsert import StagedOrders, load_date
from orderstar.sources.layers import Warehouse
from orderstar.sources.raw import read_table
from tests import fixtures as fx
from tests.helpers import assert_same_rows, data_dir, spark_frame


def test_daily_merges_absorb_resends_and_reruns(spark, scratch_dir):
    d1, d2, d3 = fx.ts("2023-01-01 08:00:00"), fx.ts("2023-01-02 08:00:00"), fx.ts("2023-01-03 08:00:00")
    raw = fx.orders(spark, [
        ("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, -1.0, "completed", "UPI", d1),
        ("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "completed", "UPI", d2),
        ("B", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "pending", "UPI", d2),
        ("B", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 12.0, "completed", "UPI", d3),
        ("C", "C1", "P1", "2023-01-03", 1, 10.0, 0.0, 10.0, "shipped", "UPI", d3),
    ])
    days = load_date(raw)
    target = StagedOrders(Warehouse(spark, os.path.join(scratch_dir, "wh")))
    for day in ("2023-01-01", "2023-01-02", "2023-01-02", "2023-01-03", "2023-01-01"):
        target.merge(days.filter(F.col("load_date") == F.lit(day).cast("date")).drop("load_date"))
    rows = {r["order_id"]: r for r in target.staged().collect()}
    assert sorted(rows) == ["B"] and rows["B"]["status"] == "pending" and rows["B"]["amount"] == 10.0
    assert_same_rows(target.staged(), spark_frame(staging.stg_orders(raw)), rel=0)


def test_merging_load_groups_in_order_equals_staging(spark, scratch_dir):
    raw = read_table(spark, data_dir("sf0.001"), "shop_orders")
    days = load_date(raw).withColumn("_g", F.ntile(6).over(Window.orderBy("load_date", "order_id")))
    target = StagedOrders(Warehouse(spark, os.path.join(scratch_dir, "wh")))
    for g in range(1, 7):
        target.merge(days.filter(F.col("_g") == g).drop("load_date", "_g"))
    target.merge(days.filter(F.col("_g") == 3).drop("load_date", "_g"))
    assert_same_rows(target.staged(), spark_frame(staging.stg_orders(raw)), rel=0)
    assert_same_rows(q.upsert_order_batches(spark, data_dir("sf0.001")), spark_frame(staging.stg_orders(raw)), rel=0)


def test_merging_a_day_again_touches_no_other_day(spark, scratch_dir):
    raw = load_date(read_table(spark, data_dir("odd"), "shop_orders"))
    target = StagedOrders(Warehouse(spark, os.path.join(scratch_dir, "wh")))
    target.merge(raw.drop("load_date"))
    files = set(target.state().inputFiles())
    day = raw.agg(F.min("load_date")).first()[0]
    target.merge(raw.filter(F.col("load_date") == F.lit(day)).drop("load_date"))
    assert set(target.state().inputFiles()) == files
    target.merge(raw.limit(0).drop("load_date"))
    assert target.state().groupBy("load_date", "order_id").count().filter("count > 1").isEmpty()


def test_first_merge_shuffles_rows_once(spark, scratch_dir):
    plans = []

    class Watched(Warehouse):
        def append(self, df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().append(df, *args, **kwargs)

    raw = read_table(spark, data_dir("sf0.001"), "shop_orders")
    target = StagedOrders(Watched(spark, os.path.join(scratch_dir, "wh")))
    target.merge(raw)
    assert plans[0].count("Exchange") == 1
    assert_same_rows(target.staged(), spark_frame(staging.stg_orders(raw)), rel=0)
