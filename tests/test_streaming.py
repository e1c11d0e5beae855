import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderstar.operators import analytics, staging
from orderstar.plans.build import StarBuild
from orderstar.sources.raw import read_table
from orderstar.streaming.orders import CHANGE_SCHEMA, OrderStream, copy_changes, first_copies, latest_copies
from tests import fixtures as fx
from tests.helpers import assert_same_rows, data_dir, spark_frame


def split_by_load_time(spark, raw, out, parts):
    """Write the raw rows as ``parts`` files, newest loads first, so re-sends arrive
    before the copies they lose to."""
    ranked = raw.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.col("created_at").desc(), "order_id")))
    paths = []
    for i in range(1, parts + 1):
        p = os.path.join(out, f"part-{i:03d}.parquet")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_stream_matches_batch_across_batches_and_restarts(spark, scratch_dir):
    folder = data_dir("sf0.001")
    raw = read_table(spark, folder, "shop_orders")
    b = StarBuild.from_folder(spark, folder)
    staged_files = os.path.join(scratch_dir, "stage")
    paths = split_by_load_time(spark, raw, staged_files, 4)
    source = os.path.join(scratch_dir, "source")
    os.makedirs(source)
    stream = OrderStream(spark, os.path.join(scratch_dir, "stream"), b.stg_customers, b.stg_products)
    # First run sees two files, then stops; two more files arrive and the stream resumes.
    for p in paths[:2]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    stream.run(source, max_files_per_trigger=1)
    # Compacting between runs must not change what readers see.
    stream.compact()
    for p in paths[2:]:
        os.rename(p, os.path.join(source, os.path.basename(p)))
    stream.run(source, max_files_per_trigger=1)
    stream.run(source, max_files_per_trigger=1)
    updates = stream.monthly_updates()
    added = updates.groupBy("order_year", "order_month", "region").agg(F.sum("added_orders").alias("n"), F.max("total_orders").alias("most"))
    totals = b.mart_monthly_revenue.select("order_year", "order_month", "region", "total_orders", F.col("total_orders").alias("most"))
    assert sorted(map(tuple, added.collect())) == sorted(map(tuple, totals.collect()))
    assert {r.is_late for r in updates.collect()} == {True, False}
    quarantine = staging.quarantine_orders(raw).groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    for _ in range(2):
        assert_same_rows(stream.staged_orders(), spark_frame(b.stg_orders), rel=0)
        assert_same_rows(stream.monthly_revenue(), spark_frame(b.mart_monthly_revenue), rel=0)
        assert sorted(stream.status_counts().collect()) == sorted(analytics.status_distribution(b.fact_orders).collect())
        assert sorted(tuple(r) for r in stream.rejection_counts().collect()) == sorted(tuple(r) for r in quarantine.collect())
        stream.compact()


def test_monthly_updates_do_not_join_products(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    loaded = fx.ts("2023-03-01 00:00:00")
    fx.orders(spark, [("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "completed", "UPI", loaded)]).write.parquet(source)
    b = StarBuild(spark, None, fx.sample_customers(spark), fx.sample_products(spark))
    stream = OrderStream(spark, os.path.join(scratch_dir, "stream"), b.stg_customers, b.stg_products)
    stream.run(source)
    files = stream.monthly_updates().inputFiles()
    assert any("/stg_customers/" in f for f in files)
    assert not any("/stg_products/" in f for f in files)


def test_a_batch_joins_its_orders_once(spark, scratch_dir):
    source = os.path.join(scratch_dir, "source")
    loaded = fx.ts("2023-03-01 00:00:00")
    rows = [(i, c, "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "completed", "UPI", loaded) for i, c in (("A", "C1"), ("B", "C1"), ("C", None))]
    fx.orders(spark, rows).write.parquet(source)
    b = StarBuild(spark, fx.orders(spark, rows), fx.sample_customers(spark), fx.sample_products(spark))
    stream = OrderStream(spark, os.path.join(scratch_dir, "stream"), b.stg_customers, b.stg_products)
    stream.run(source)
    assert_same_rows(stream.monthly_revenue(), spark_frame(b.mart_monthly_revenue), rel=0)
    parts = spark.read.parquet(f"{stream.root}/revenue")
    shares = spark.read.parquet(f"{stream.root}/revenue_customers")
    assert shares.agg(F.sum("d"), F.sum("d_net"), F.sum("d_profit")).first() == parts.agg(F.sum("d_orders"), F.sum("d_net"), F.sum("d_profit")).first()


def test_earlier_copy_arriving_later_replaces_the_first(spark, scratch_dir):
    early, late = fx.ts("2023-01-01 00:00:00"), fx.ts("2023-03-01 00:00:00")
    first_batch = fx.orders(spark, [("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "completed", "UPI", late)])
    second_batch = fx.orders(spark, [("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, -1.0, "completed", "UPI", early),
                                     ("B", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "pending", "UPI", early)])
    source = os.path.join(scratch_dir, "source")
    first_batch.coalesce(1).write.parquet(os.path.join(source, "a.parquet"))
    c = fx.sample_customers(spark)
    p = fx.sample_products(spark)
    stream = OrderStream(spark, os.path.join(scratch_dir, "stream"), staging.stg_customers(c), staging.stg_products(p))
    stream.run(source)
    assert [r["order_id"] for r in stream.staged_orders().collect()] == ["A"]
    second_batch.coalesce(1).write.parquet(os.path.join(source, "b.parquet"))
    stream.run(source)
    assert [r["order_id"] for r in stream.staged_orders().collect()] == ["B"]
    assert dict(stream.status_counts().collect()) == {"pending": 1}
    assert dict(stream.rejection_counts().collect()) == {"duplicate": 1, "negative_amount": 1}


def test_a_replayed_batch_writes_the_same_changes(spark, scratch_dir):
    early, late = fx.ts("2023-01-01 00:00:00"), fx.ts("2023-03-01 00:00:00")
    resent = [("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, status, "UPI", at) for status, at in (("completed", late), ("pending", early))]
    before = first_copies(fx.orders(spark, resent[:1]))
    after = first_copies(fx.orders(spark, resent))
    first = copy_changes(before, spark.createDataFrame([], CHANGE_SCHEMA))
    assert [(r.status, r.seen, r.sign) for r in first.collect()] == [("completed", 1, 1)]
    changes = copy_changes(after, first)
    assert sorted((r.status, r.seen, r.sign) for r in changes.collect()) == [("completed", 1, -1), ("pending", 2, 1)]
    assert [r.status for r in latest_copies(first.unionByName(changes)).collect()] == ["pending"]


def test_command_line_stream(spark, scratch_dir, capsys):
    from orderstar.__main__ import main
    from orderstar.sources.raw import table_path

    folder = data_dir("sf0.001")
    root = os.path.join(scratch_dir, "stream")
    assert main(["stream", "--source", table_path(folder, "shop_orders"), "--raw", folder, "--root", root, "--compact"]) == 0
    printed = dict(line.split(": ") for line in capsys.readouterr().out.strip().splitlines())
    expected = {r["status"]: str(r["order_count"]) for r in analytics.status_distribution(StarBuild.from_folder(spark, folder).fact_orders).collect()}
    assert printed == expected


def test_a_single_batch_is_read_without_looking_for_newer_copies(spark, scratch_dir):
    folder = data_dir("sf0.001")
    b = StarBuild.from_folder(spark, folder)
    stream = OrderStream(spark, os.path.join(scratch_dir, "stream"), b.stg_customers, b.stg_products)
    stream.run(os.path.join(folder, "shop_orders.parquet"))
    staged = stream.staged_orders()
    assert "Exchange" not in staged._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(staged, spark_frame(b.stg_orders))
