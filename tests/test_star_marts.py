import datetime as dt

from pyspark.sql import functions as F

from orderstar.operators import analytics, marts, staging, star
from orderstar.operators.ranking import average_rank_desc
from orderstar.plans.build import StarBuild
from orderstar.schemas import FACT_ORDERS_COLUMNS
from tests import fixtures as fx


def sample_build(spark):
    return StarBuild(spark, fx.sample_orders(spark), fx.sample_customers(spark), fx.sample_products(spark))


def test_fact_fixture_measures(spark):
    fact = sample_build(spark).fact_orders
    assert tuple(fact.columns) == FACT_ORDERS_COLUMNS
    got = {
        r["order_id"]: (r["date_id"], r["discount_amount"], r["gross_revenue"], r["net_revenue"], r["cogs"], r["gross_profit"])
        for r in fact.collect()
    }
    assert got == {
        "A-17": (20240309, 200.0, 800.0, 600.0, 300.0, 300.0),
        "A-18": (20240506, 0.0, 240.0, 240.0, 135.0, 105.0),
        "A-19": (20240711, 16.0, 48.0, 32.0, 30.0, 2.0),
    }


def test_fact_discount_once(spark):
    r = sample_build(spark).fact_orders_discount_once.filter("order_id = 'A-17'").first()
    assert (r["gross_revenue"], r["net_revenue"], r["gross_profit"]) == (1000.0, 800.0, 500.0)


def test_marts_fixture(spark):
    b = sample_build(spark)
    assert [tuple(r) for r in b.mart_monthly_revenue.collect()] == [(2024, 3, "East", 1, 600.0, 300.0, 600.0, 1)]
    assert [tuple(r) for r in b.mart_customer_segments.collect()] == [
        ("C1", "Regular", "East", 1, 600.0, 600.0, dt.datetime(2024, 3, 9), dt.datetime(2024, 3, 9), "Low")
    ]
    assert [tuple(r) for r in b.mart_product_performance.collect()] == [
        ("P1", "Furniture", "Lumo", 1, 4, 600.0, 300.0, 250.0, 0.2, 50.0, 1)
    ]


def test_run_metrics_and_cancellation_fixture(spark):
    b = sample_build(spark)
    c = analytics.cancellation_rate(b.fact_orders).first()
    assert (c["cancelled_orders"], c["total_orders"]) == (1, 3) and abs(c["cancellation_rate"] - 100 / 3) < 1e-12
    k = analytics.kpi_labels(b.fact_orders).first()
    assert tuple(k) == ("1", "₹0.0M", "₹600", "1", "33.3%")


def test_unknown_keys_stay_in_fact_but_leave_marts(spark):
    t = fx.ts("2023-01-01 00:00:00")
    o = fx.orders(
        spark,
        [
            ("A", "C9", "P1", "2023-01-15", 1, 500.0, 0.0, 500.0, "completed", "UPI", t),
            ("B", "C1", "P9", "2023-01-15", 1, 500.0, 0.0, 500.0, "completed", "UPI", t),
        ],
    )
    b = StarBuild(spark, o, fx.sample_customers(spark), fx.sample_products(spark))
    assert b.fact_orders.count() == 2
    assert [r["total_orders"] for r in b.mart_monthly_revenue.collect()] == [1]
    m = b.mart_monthly_revenue.first()
    assert m["total_profit"] == 0.0 and m["total_revenue"] == 500.0
    assert [r["product_id"] for r in b.mart_product_performance.collect()] == ["P1"]
    assert [r["customer_id"] for r in b.mart_customer_segments.collect()] == ["C1"]


def test_average_rank_ties(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([9.0, 5.0, 5.0, 5.0, 2.0, 2.0, None])], "k int, v double")
    got = sorted((r["k"], r["r"]) for r in average_rank_desc(df, "v", "r").collect())
    assert [r for _, r in got] == [1, 3, 3, 3, 5, 5, None]


def test_average_rank_matches_brute_force_across_buckets(spark):
    import random

    rnd = random.Random(7)
    vals = [round(rnd.choice([rnd.uniform(-1e6, 1e7), rnd.choice([0.0, 100.0, 5e5])]), 2) for _ in range(3000)]
    df = spark.createDataFrame(list(enumerate(vals)), "k int, v double")
    got = dict((r["k"], r["r"]) for r in average_rank_desc(df, "v", "r").collect())
    for k, v in list(enumerate(vals))[:400]:
        greater = sum(1 for x in vals if x > v)
        equal = sum(1 for x in vals if x == v)
        assert got[k] == 1 + greater + (equal - 1) // 2


def test_clv_bucket_edges(spark):
    df = spark.createDataFrame([(x,) for x in [0.0, 10000.0, 10000.01, 50000.0, 200000.0, 200000.01, -1.0]], "s double")
    got = [r[0] for r in df.select(marts.clv_bucket(F.col("s"))).collect()]
    assert got == [None, "Low", "Medium", "Medium", "High", "Platinum", None]


def test_dim_date_calendar(spark):
    d = star.dim_date(spark)
    agg = d.agg(
        F.count(F.lit(1)), F.count_if("is_weekend"), F.count_if("is_month_end"), F.count_if("is_quarter_end"),
        F.count_distinct("date_id"), F.min("full_date"), F.max("full_date"),
    ).first()
    assert tuple(agg) == (1096, 314, 36, 12, 1096, dt.date(2022, 1, 1), dt.date(2024, 12, 31))
    first = d.filter("date_id = 20220101").first()
    assert (first["week"], first["day_name"], first["month_name"]) == (52, "Saturday", "January")


def test_dim_customers_columns_and_hash(spark):
    d = star.dim_customers(staging.stg_customers(fx.sample_customers(spark)))
    rows = d.collect()
    assert {r["valid_from"] for r in rows} == {dt.date(2022, 1, 1)}
    assert {r["valid_to"] for r in rows} == {dt.date(9999, 12, 31)}
    assert all(r["is_current"] for r in rows) and len({r["record_hash"] for r in rows}) == 3


def test_top_k_breaks_ties_by_key(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 7.0), ("d", 1.0)], "category string, net_revenue double")
    fact = df.select("*", F.lit("completed").alias("status"), F.lit(2023).alias("order_year"),
                     F.lit("South").alias("region"))
    got = [(r["category"], r["position"]) for r in analytics.top_categories(fact, k=2).orderBy("position").collect()]
    assert got == [("c", 1), ("a", 2)]
