from pyspark.sql import Row

from orderstar import queries as q
from orderstar.operators import quality
from tests.helpers import data_dir


def rule(rule_id, table, kind, column=None, lo=None, hi=None, allowed=None):
    return Row(rule_id=rule_id, table_name=table, rule=kind, column_name=column, min_value=lo, max_value=hi,
               allowed_values=allowed)


def test_rules_on_a_column_of_nulls_and_an_empty_table(spark):
    nulls = spark.createDataFrame([(None,), (None,), (None,)], "c double")
    empty = nulls.limit(0)
    rules = [
        rule(1, "t", "not_null", "c"), rule(2, "t", "unique", "c"), rule(3, "t", "accepted_values", "c", allowed=["x"]),
        rule(4, "t", "range", "c", 0.0, 1.0), rule(5, "t", "row_count"),
        rule(6, "e", "not_null", "c"), rule(7, "e", "unique", "c"), rule(8, "e", "row_count"),
        rule(9, "e", "not_null", "absent"),
    ]
    got = {r["rule_id"]: (r["violations"], r["status"]) for r in quality.evaluate_rules(spark, rules, {"t": nulls, "e": empty}).collect()}
    assert got == {1: (3, "fail"), 2: (2, "fail"), 3: (3, "fail"), 4: (0, "pass"), 5: (0, "pass"),
                   6: (0, "pass"), 7: (0, "pass"), 8: (1, "fail"), 9: (None, "skipped")}


def test_range_violations_only_warn(spark):
    df = spark.createDataFrame([(0.5,), (2.0,), (-1.0,), (None,)], "c double")
    got = quality.evaluate_rules(spark, [rule(1, "t", "range", "c", 0.0, 1.0)], {"t": df}).first()
    assert (got["violations"], got["status"]) == (2, "warn")


def test_summary_counts_and_verdict(spark):
    suite = spark.createDataFrame(
        [(1, "a", "x", "c", 0, "pass"), (2, "a", "x", "c", 1, "fail"), (3, "b", "x", "c", 2, "warn"),
         (4, "b", "x", "c", None, "skipped")],
        quality.SUITE_SCHEMA,
    )
    got = {r["table_name"]: tuple(r)[1:] for r in quality.quality_summary(suite).collect()}
    assert got == {"a": (1, 1, 0, 0, "FAIL"), "b": (0, 0, 1, 1, "PASS"), "ALL": (1, 1, 1, 1, "FAIL")}


def test_declared_suite_on_the_tables(spark):
    suite = q.quality_suite(spark, data_dir("sf0.01"))
    rows = {r["rule_id"]: r for r in suite.collect()}
    assert len(rows) == 28
    assert rows[5]["status"] == "skipped" and rows[5]["violations"] is None
    # The feed carries orders without a customer or product id.
    assert rows[3]["status"] == "fail" and rows[3]["violations"] > 0
    assert rows[6]["violations"] == 0 and rows[21]["status"] == "pass"


def test_required_column_verdicts(spark):
    orders = spark.createDataFrame([("A", None, "P", 1.0, "2023-01-01"), ("B", "C", "P", float("nan"), None)],
                                   "order_id string, customer_id string, product_id string, amount double, order_date string")
    customers = spark.createDataFrame([], "customer_id string, customer_name string")
    products = spark.createDataFrame([("P", "n", "c", 1.0)], "product_id string, product_name string, category string, price double")
    report = quality.validate_raw(spark, {"shop_orders": orders, "shop_customers": customers, "shop_products": products})
    nulls = {(r["table_name"], r["column_name"]): (r["present"], r["null_count"]) for r in report.collect()}
    assert nulls[("shop_orders", "amount")] == (True, 1) and nulls[("shop_customers", "city")] == (False, None)
    v = {r["table_name"]: r for r in quality.required_column_verdicts(report).collect()}
    assert v["shop_orders"]["null_columns"] == ["amount", "customer_id", "order_date"] and not v["shop_orders"]["passed"]
    assert v["shop_customers"]["missing_columns"] == ["city", "region"] and v["shop_customers"]["is_empty"]
    assert v["shop_products"]["passed"]


def test_dedup_audit_counts_null_key_once(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,), ("b",)], "order_id string")
    got = quality.dedup_audit({"t": df}, {"t": "order_id"}).first()
    assert tuple(got) == ("t", 5, 3, 2)


def test_gate(spark):
    assert tuple(quality.gate(spark, None).first()) == (None, False)
    assert tuple(quality.gate(spark, spark.range(0)).first()) == (0, False)
    assert tuple(quality.gate(spark, spark.range(3)).first()) == (3, True)


def test_unmatched_order_keys(spark):
    fact = spark.createDataFrame(
        [("1", "C1", "P1", "completed"), ("2", None, "P9", "completed"), ("3", "C9", "P9", "pending"), ("4", "C9", None, "completed")],
        "order_id string, customer_id string, product_id string, status string",
    )
    cust = spark.createDataFrame([("C1",)], "customer_id string")
    prod = spark.createDataFrame([("P1",)], "product_id string")
    got = {r["dimension"]: tuple(r)[1:] for r in quality.unmatched_order_keys(fact, cust, prod).collect()}
    assert got == {"customer": (1, 2, 1, 1), "product": (1, 2, 1, 1)}
