"""Forecasts and recommendations against plain recomputation (small tables are made up)."""

import datetime as dt
from collections import defaultdict

from orderstar import queries as q
from orderstar.operators import products
from orderstar.plans.build import StarBuild
from tests.helpers import data_dir

ORDER = "customer_id string, product_id string, order_date timestamp_ntz, quantity long, status string"


def fact(spark, rows):
    return spark.createDataFrame([(c, p, d and dt.datetime.fromisoformat(d), n, "completed") for c, p, d, n in rows], ORDER)


def catalogue(spark, ids):
    return spark.createDataFrame([(p, "Books") for p in ids], "product_id string, category string")


def popular_but_not_bought(rows, cutoff, k):
    past, later = defaultdict(set), defaultdict(set)
    for c, p, d in rows:
        (past if d < cutoff else later)[c].add(p)
    buyers = defaultdict(int)
    for ps in past.values():
        for p in ps:
            buyers[p] += 1
    ranked = sorted(buyers, key=lambda p: (-buyers[p], p))
    return {(c, i, p, p in later[c]) for c in past for i, p in enumerate([p for p in ranked if p not in past[c]][:k], 1)}


def test_recommendations_are_the_most_popular_products_left(spark):
    b = StarBuild.from_folder(spark, data_dir("sf0.001"))
    sales = b.order_measures.filter("status = 'completed' AND customer_id IS NOT NULL AND order_date < '2025-01-01'").join(b.dim_products, "product_id", "left_semi")
    rows = [(r[0], r[1], r[2].isoformat()) for r in sales.select("customer_id", "product_id", "order_date").collect() if r[2]]
    found = {tuple(r) for r in q.product_recommendations(spark, data_dir("sf0.001")).collect()}
    assert found == popular_but_not_bought(rows, "2024-07-01", 10)


def test_customers_who_bought_nearly_everything_get_the_rest(spark):
    rows = [("all", p, "2024-01-01", 1) for p in "PQRST"] + [("one", "P", "2024-01-01", 1), ("most", "P", "2024-02-01", 1), ("most", "Q", "2024-02-01", 1)]
    rows += [("one", "R", "2024-09-01", 1), ("one", "Z", "2024-01-01", 1), ("late", "P", "2024-08-01", 1), ("most", "R", "2025-01-01", 1)]
    found = {tuple(r) for r in products.recommendations(fact(spark, rows), catalogue(spark, "PQRST"), "2024-07-01", k=3).collect()}
    assert found == {("one", 1, "Q", False), ("one", 2, "R", True), ("one", 3, "S", False), ("most", 1, "R", False), ("most", 2, "S", False), ("most", 3, "T", False)}
    assert products.recommendations(fact(spark, []), catalogue(spark, "P"), "2024-07-01").count() == 0


def test_forecasts_follow_the_season_and_ignore_later_orders(spark):
    past = [("C", p, f"{y}-{m:02d}-10", n * (3 if m == 12 else 1)) for y in (2022, 2023) for m in range(1, 13) for p, n in (("P", 10), ("Q", 40))]
    later = [("C", "P", "2024-01-05", 7), ("C", "P", "2024-01-06", None), ("C", "P", "2024-07-01", 99), ("C", "new", "2024-02-01", 5)]
    known = catalogue(spark, ["P", "Q", "new"])
    got = {(r.product_id, r.month.month): (round(r.predicted_units, 6), r.actual_units) for r in products.demand_forecast(fact(spark, past + later), known, "2024-01-01").collect()}
    assert got == {(p, m): (n, 7 if (p, m) == ("P", 1) else 0) for p, n in (("P", 10.0), ("Q", 40.0)) for m in range(1, 7)}
    winter = products.demand_forecast(fact(spark, past), known, "2023-12-01").filter("month = DATE'2023-12-01'").collect()
    assert {r.product_id: (round(r.predicted_units), r.actual_units) for r in winter} == {"P": (30, 30), "Q": (120, 120)}
    assert products.demand_forecast(fact(spark, []), known, "2024-01-01").count() == 0


def test_forecasts_beat_last_year_and_rank_products(spark):
    folder = data_dir("sf0.01")
    b = StarBuild.from_folder(spark, folder)
    found = q.product_demand_forecast(spark, folder).toPandas()
    sales = b.order_measures.filter("status = 'completed' AND order_date >= '2023-07-01' AND order_date < '2024-01-01'")
    year_ago = sales.selectExpr("product_id", "CAST(add_months(trunc(order_date, 'month'), 12) AS date) AS month", "quantity").toPandas()
    joined = found.merge(year_ago.groupby(["product_id", "month"], as_index=False)["quantity"].sum(), how="left").fillna({"quantity": 0})
    by_category = joined.groupby(["category", "month"])[["predicted_units", "actual_units", "quantity"]].sum()
    error = (by_category["predicted_units"] - by_category["actual_units"]).abs().sum()
    assert error <= (by_category["quantity"] - by_category["actual_units"]).abs().sum()
    total = found.groupby("product_id")[["predicted_units", "actual_units"]].sum().to_numpy(float)
    better = total[:, None, 1] > total[None, :, 1]
    ahead = total[:, None, 0] - total[None, :, 0]
    assert (ahead[better] > 0).mean() + (ahead[better] == 0).mean() / 2 >= 0.65
