import datetime as dt
import os

from pyspark.sql import Row
from pyspark.sql import functions as F

from orderstar import queries as q
from orderstar.operators import quality, star
from orderstar.operators.marts import mart_monthly_revenue
from orderstar.plans.build import StarBuild
from orderstar.plans.load_checks import LoadChecks
from orderstar.plans.reported import ReportedRevenue
from orderstar.plans.upsert import load_date
from orderstar.schemas import QUALITY_RULES
from orderstar.sources.layers import Warehouse
from orderstar.sources.raw import read_table
from tests.helpers import assert_same_rows, data_dir, spark_frame


def dated_fact(spark, folder):
    b = StarBuild.from_folder(spark, data_dir(folder))
    return b, load_date(star.fact_orders(b.stg_orders, b.stg_customers, b.stg_products, extra=("created_at",)))


def rule(i, kind, column, allowed=None, most=None):
    return Row(rule_id=i, table_name="t", rule=kind, column_name=column, min_value=None, max_value=most, allowed_values=allowed)


def test_loads_checked_one_by_one_add_up(spark, scratch_dir):
    d = [dt.date(2024, 1, n) for n in range(1, 5)]
    rows = [("a", 1, d[0]), ("b", 9, d[0]), ("b", None, d[0]), ("b", 2, d[1]), ("c", 3, d[1]), (None, 4, d[2]), (None, 9, d[3])]
    df = spark.createDataFrame(rows, "k string, v int, load_date date")
    rules = [rule(1, "unique", "k"), rule(2, "range", "v", most=5.0), rule(3, "not_null", "v"), rule(4, "accepted_values", "k", ["a", "b"]), rule(5, "row_count", None), rule(6, "not_null", "gone")]
    whole, daily = (LoadChecks(Warehouse(spark, os.path.join(scratch_dir, n))) for n in ("whole", "daily"))
    whole.check({"t": df}, rules)
    for day in (*d, d[1]):
        daily.check({"t": df.where(F.col("load_date") <= F.lit(day))}, rules)
    got = {(r["rule_id"], r["load_date"].day): (r["new_violations"], r["total_violations"], r["status"]) for r in daily.report().collect()}
    assert len(got) == 24 == daily.results().count()
    assert [got[1, n][0] for n in range(1, 5)] == [1, 1, 0, 1] and got[1, 4] == (1, 3, "fail")
    assert [got[2, n] for n in range(1, 5)] == [(1, 1, "warn"), (0, 1, "warn"), (0, 1, "warn"), (1, 2, "warn")]
    assert got[3, 4] == (0, 1, "fail") and got[4, 4] == (1, 3, "fail") and got[5, 2] == (0, 0, "pass") and got[6, 1] == (None, None, "skipped")
    assert_same_rows(whole.report(), spark_frame(daily.report()), rel=0)


def test_last_loads_equal_the_whole_suite(spark):
    folder = data_dir("odd")
    got = q.quality_suite_by_load(spark, folder).toPandas().sort_values("load_date")
    last = got.groupby("rule_id").tail(1).set_index("rule_id")
    b = StarBuild.from_folder(spark, folder)
    tables = {n: b.table(n) for n in ("fact_orders", "dim_customers", "dim_products")}
    rules = [r for r in quality.load_rules(read_table(spark, folder, QUALITY_RULES)) if r["table_name"] in tables]
    suite = quality.evaluate_rules(spark, rules, tables).collect()
    assert len(last) == len(suite)
    for r in suite:
        total = last["total_violations"][r["rule_id"]]
        assert (None if total != total else total, last["status"][r["rule_id"]]) == (r["violations"], r["status"])
    for name, df in tables.items():
        first = got[got["table_name"] == name]["rule_id"].iloc[0]
        assert got[got["rule_id"] == first]["rows_loaded"].sum() == df.count()


def test_every_past_report_can_be_repeated(spark, scratch_dir):
    b, fact = dated_fact(spark, "odd")
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.save(fact, "fact", "staging")
    fact = wh.load("fact", "staging")
    reported = ReportedRevenue(wh)
    for day in ("2023-02-01", "2024-06-30", "2023-07-01", "9999-01-01"):
        reported.apply(fact.where(F.col("load_date") <= F.lit(day).cast("date")))
    for day in ("2023-01-05", "2023-02-02", "2024-07-15", "2030-01-01"):
        early = fact.where(F.col("load_date") <= F.lit(day).cast("date"))
        assert_same_rows(reported.as_of(day), spark_frame(mart_monthly_revenue(early)), rel=0)
    assert_same_rows(q.monthly_revenue_as_reported(spark, data_dir("odd")), spark_frame(reported.history()), rel=0)


def test_checks_do_not_gather_a_table_in_one_task(spark, scratch_dir):
    plans = []

    class Watched(Warehouse):
        def append(self, df, *args, **kwargs):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            super().append(df, *args, **kwargs)

    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables of any size
    try:
        LoadChecks(Watched(spark, os.path.join(scratch_dir, "wh"))).check({"t": dated_fact(spark, data_dir("sf0.001"))[1]}, [rule(1, "not_null", "customer_id")])
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    assert len(plans) == 1 and "Coalesce" not in plans[0]
    assert not [line for line in plans[0].split("\n") if "SortMergeJoin" in line and "load_date" in line]
