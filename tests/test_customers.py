"""Customer behaviour on small tables with results worked out by hand (all values made up)."""

import datetime as dt
import os

import numpy as np

from orderstar.operators import customers
from orderstar.plans.build import StarBuild
from orderstar.plans.history import CustomerHistory
from orderstar.sources.layers import Warehouse
from tests.helpers import data_dir

ORDER = "customer_id string, product_id string, order_date timestamp_ntz, net_revenue double, status string"


def fact(spark, rows):
    return spark.createDataFrame([(c, p, dt.datetime.fromisoformat(d), n, s) for c, p, d, n, s in rows], ORDER)


def test_retention_counts_each_customer_once_a_month(spark):
    rows = [
        ("A", "P", "2024-01-31", 10.0, "completed"),
        ("A", "P", "2024-03-01", 5.0, "completed"),
        ("A", "P", "2024-03-30", 2.5, "completed"),
        ("B", "P", "2024-01-02", None, "completed"),
        ("C", "P", "2024-01-02", 9.0, "cancelled"),
        ("C", "P", "2024-03-02", 4.0, "completed"),
        (None, "P", "2024-03-02", 4.0, "completed"),
    ]
    found = {tuple(r) for r in customers.cohort_retention(fact(spark, rows)).collect()}
    january, march = dt.date(2024, 1, 1), dt.date(2024, 3, 1)
    assert found == {(january, 0, 2, 2, 1.0, 10.0), (january, 2, 2, 1, 0.5, 7.5), (march, 0, 1, 1, 1.0, 4.0)}


def test_affinity_pairs_only_frequent_products(spark):
    baskets = {"A": "PQ", "B": "PQ", "C": "P", "D": "QR", "E": ""}
    rows = [(c, p, "2024-01-01", 1.0, "completed") for c, ps in baskets.items() for p in ps * 2]
    rows.append(("E", "P", "2024-01-01", 1.0, "refunded"))
    pairs = {tuple(r) for r in customers.product_affinity(fact(spark, rows), min_share="0.5").collect()}
    assert pairs == {("P", "Q", 3, 3, 2, 2 * 4 / 9)}
    assert customers.product_affinity(fact(spark, rows), min_share="0.25").count() == 2
    assert customers.product_affinity(fact(spark, rows[:0])).count() == 0


def test_forecast_ignores_later_orders(spark):
    past = [(f"C{i}", "P", f"2023-{m:02d}-05", 10.0 * i, "completed") for i in range(1, 9) for m in (2, 5, 9, 11)]
    later = [("C1", "P", "2024-02-01", 500.0, "completed"), ("C1", "P", "2024-07-01", 7.0, "completed"), ("new", "P", "2024-02-01", 1.0, "completed")]
    alone = {r[0]: r[1:] for r in customers.spend_forecast(fact(spark, past), "2024-01-01").collect()}
    both = {r[0]: r[1:] for r in customers.spend_forecast(fact(spark, past + later), "2024-01-01").collect()}
    assert {c: p for c, (p, _) in alone.items()} == {c: p for c, (p, _) in both.items()}
    assert both["C1"][1] == 500.0 and both["C2"][1] == 0.0
    assert both["C8"][0] > both["C1"][0]


def test_replayed_snapshots_change_nothing(spark, scratch_dir):
    rows = [("A", "x", "r", "s", dt.date(2024, 1, 1)), ("A", "y", "r", "s", dt.date(2024, 7, 1)), ("B", "x", "r", "s", dt.date(2024, 7, 1))]
    snapshots = spark.createDataFrame(rows, "customer_id string, city string, region string, segment string, snapshot_date date")
    history = CustomerHistory(Warehouse(spark, os.path.join(scratch_dir, "wh")))
    report = history.replay_report(snapshots.selectExpr("*", "'name' as customer_name"))
    assert [tuple(r)[1:] for r in report.collect()] == [(0, 1, 0, 3, 3, 0), (1, 3, 1, 3, 3, 0)]


def test_scores_are_shares_of_customers_with_less(spark):
    bought = {"A": [("2024-01-01", 5.0)], "B": [("2024-01-01", 900.0), ("2023-01-01", None)], "C": [("2024-03-01", 5.0)] * 3, "D": [("2022-01-01", -20.0)]}
    rows = [(c, "P", d, n, "completed") for c, orders in bought.items() for d, n in orders] + [("E", "P", "2024-01-01", 1.0, "pending")]
    scores = {r[0]: tuple(r)[2:] for r in customers.purchase_scores(fact(spark, rows)).collect()}
    assert scores == {"A": (1, 5.0, 0.25, 0.0, 0.25), "B": (2, 900.0, 0.25, 0.5, 0.75), "C": (3, 15.0, 0.75, 0.75, 0.5), "D": (1, -20.0, 0.0, 0.0, 0.0)}


def test_groups_hold_similar_customers(spark):
    rows = customers.purchase_scores(StarBuild.from_folder(spark, data_dir("sf0.001")).order_measures)
    found = customers.purchase_groups(rows).toPandas()
    points, group = found[list(customers.PURCHASE_SCORES)].to_numpy(), found["group_id"].to_numpy()
    assert set(group) == {1, 2, 3, 4, 5}
    centres = np.array([points[group == g].mean(axis=0) for g in range(1, 6)])
    away = np.linalg.norm(points[:, None] - centres, axis=2)
    own = away[np.arange(len(group)), group - 1]
    assert (own - away.min(axis=1)).max() <= 0.01
    assert (own**2).sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()


def test_few_different_customers_fill_every_group(spark):
    schema = "customer_id string, recency_score double, orders_score double, spend_score double"
    for different in (0, 1, 4, 5, 6, 8):
        rows = [(f"{i}-{j}", i / 10, (i * i % 7) / 10, 0.0) for i in range(different) for j in range(3)]
        found = customers.purchase_groups(spark.createDataFrame(rows, schema)).collect()
        assert {r.group_id for r in found} == set(range(1, min(different, 5) + 1))
        assert len({(r[1:4], r.group_id) for r in found}) == different
