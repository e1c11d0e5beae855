"""Physical plan checks: work stays in the JVM, filters and projections reach the scan."""

import os

from orderstar import queries as q
from orderstar.operators import analytics
from orderstar.plans.build import StarBuild
from orderstar.sources.layers import MART, Warehouse
from tests.helpers import data_dir


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_evaluation(spark):
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    for df in (b.stg_orders, b.stg_customers, b.fact_orders, b.mart_monthly_revenue, b.mart_product_performance,
               analytics.kpi_all_slices(b.fact_orders), analytics.top_categories_per_region(b.fact_orders)):
        p = plan_of(df)
        assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_reports_without_dimensions_join_and_read_none(spark):
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    p = plan_of(analytics.payment_split(b.order_measures))
    assert "shop_customers" not in p and "shop_products" not in p and "Join" not in p


def test_deduplication_reads_only_the_columns_in_use(spark):
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    p = plan_of(analytics.status_distribution(b.order_measures))
    scan = next(line for line in p.split("\n") if "ReadSchema" in line)
    assert "created_at" in scan and "status" in scan and "payment_method" not in scan and "unit_price" not in scan


def test_published_fact_scan_reads_only_needed_columns(spark, scratch_dir):
    import os

    from orderstar.plans import jobs
    from orderstar.sources.layers import Warehouse

    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    jobs.publish_partitioned_fact(wh, b.fact_orders)
    fact = jobs.read_published_fact(wh, b.fact_orders.columns)
    p = plan_of(analytics.payment_split(fact))
    assert "ReadSchema: struct<net_revenue:double,status:string,payment_method:string>" in p


def test_global_rank_is_not_a_single_partition_window(spark):
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    p = plan_of(b.mart_product_performance)
    # The only unpartitioned window is over the bounded bucket table.
    assert p.count("SinglePartition") <= 1


def test_year_slicer_reaches_published_fact_scan(spark, scratch_dir):
    import os

    from orderstar.plans import jobs
    from orderstar.sources.layers import Warehouse

    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    jobs.publish_partitioned_fact(wh, b.fact_orders)
    fact = jobs.read_published_fact(wh, b.fact_orders.columns)
    p = plan_of(analytics.headline_kpis(fact, year=2023, region="South"))
    assert "PartitionFilters: [isnotnull(order_year" in p
    assert "PushedFilters: [IsNotNull(status), IsNotNull(region), EqualTo(status,completed), EqualTo(region,South)]" in p


def test_copies_are_dropped_before_the_shuffle_and_rows_shuffled_as_they_are(spark):
    p = plan_of(StarBuild.from_folder(spark, data_dir("sf0.001")).stg_orders)
    assert "Partial" in p and "WindowGroupLimit" in p and "SortAggregate" not in p


def test_spend_forecast_reads_stored_orders(spark):
    files = q.customer_spend_forecast(spark, data_dir("sf0.01")).inputFiles()
    assert files and all("completed_orders" in f for f in files)


def test_partitioned_tables_have_few_files(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.save(spark.range(0, 1000, 1, 8).selectExpr("id", "id % 2 AS half"), "numbers", MART, partition_by=["half"])
    files = wh.load("numbers").inputFiles()
    assert len(files) == 2 and all(f.endswith(".zstd.parquet") for f in files)


def test_joins_of_the_fact_shuffle_no_date_parts(spark, scratch_dir):
    b = StarBuild.from_folder(spark, data_dir("sf0.001")).stored(Warehouse(spark, scratch_dir), "stg_orders")
    plan = plan_of(b.fact_orders)
    assert "order_date:timestamp_ntz" in plan
    assert not any(f"{c}:" in plan for c in ("order_year", "order_month", "order_quarter", "is_weekend"))
