import datetime as dt

import pytest

from orderstar import queries as q
from orderstar.operators import periods
from tests.helpers import assert_same_rows, data_dir, duckdb_frame


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_span_equals_counting_it_by_itself(spark, folder):
    path = data_dir(folder)
    assert_same_rows(q.customers_any_period(spark, path), duckdb_frame(path, periods.CUSTOMERS_ANY_PERIOD_SQL), rel=1e-12)


def test_customers_who_come_back_count_once(spark):
    d = dt.datetime
    rows = [  # customer, date, region, category, revenue, status
        ("a", d(2022, 1, 5), "South", "Toys", 1.0, "completed"),
        ("a", d(2022, 1, 9), "South", None, 1.0, "completed"),
        ("a", d(2022, 3, 1), "south", "Toys", 2.0, "completed"),
        ("b", d(2022, 3, 1), "South", "Toys", None, "completed"),
        (None, d(2022, 3, 2), None, "Toys", 4.0, "completed"),
        ("c", d(2022, 3, 2), "South", "Toys", 8.0, "pending"),
        ("d", None, "South", "Toys", 16.0, "completed"),
        ("e", d(2021, 12, 31), "South", "Toys", 32.0, "completed"),
    ]
    fact = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz, region string, category string, net_revenue double, status string")
    got = {(r[0].month, r[1].month, r[2], r[3]): tuple(r)[4:] for r in periods.customers_any_period(fact, "2022-01-01", "2022-04-30").collect()}
    assert got[1, 4, None, None] == (5, 8.0, 2)
    assert got[1, 2, None, None] == got[1, 1, "South", None] == (2, 2.0, 1)
    assert got[2, 3, None, "Toys"] == got[3, 4, None, None] == (3, 6.0, 2)
    assert got[1, 3, "South", "Toys"] == (2, 1.0, 2) and got[1, 3, "south", None] == (1, 2.0, 1)
    assert (2, 2, None, None) not in got and (4, 4, None, None) not in got


def test_calendars_may_have_any_number_of_months(spark):
    rows = [("a", dt.datetime(y, m, 1)) for y, m in ((2010, 1), (2015, 3), (2015, 4), (2020, 12))] + [("b", dt.datetime(2015, 3, 9))]
    fact = spark.createDataFrame(rows, "customer_id string, order_date timestamp_ntz").selectExpr(
        "*", "'South' AS region", "'Toys' AS category", "1.0D AS net_revenue", "'completed' AS status"
    )
    found = periods.customers_any_period(fact, "2010-01-01", "2020-12-31").where("region IS NULL AND category IS NULL")
    got = {(str(r[0])[:7], str(r[1])[:7]): (r["total_orders"], r["unique_customers"]) for r in found.collect()}
    assert got["2010-01", "2020-12"] == (5, 2) and got["2015-04", "2020-12"] == (2, 1) and got["2015-02", "2015-03"] == (2, 2)


def test_customers_are_shuffled_without_their_months(spark):
    fact = spark.createDataFrame([], "customer_id string, order_date timestamp_ntz, region string, category string, net_revenue double, status string")
    p = periods.customers_any_period(fact)._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in p.split("\n") if "Window" in line and "customer_id" in line]
