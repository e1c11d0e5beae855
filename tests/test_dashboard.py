"""Dashboard reports on made-up orders, with every figure worked out by hand."""

import pytest

from orderstar import queries as q
from orderstar.operators import analytics
from orderstar.plans.build import StarBuild
from tests import fixtures as fx
from tests.helpers import data_dir


@pytest.fixture(scope="module")
def build(spark):
    """Regions spelled in two ways, one missing; a product without a category; an order without a date."""
    t = fx.ts("2022-01-01 00:00:00")
    customers = [("C1", "South", "VIP"), ("C2", "south", "New"), ("C3", None, "VIP"), ("C4", "South", "VIP")]
    products = [("P1", "Furniture", 50.0, 20.0), ("P2", "Books", 30.0, 10.0), ("P3", None, 20.0, 5.0)]
    orders = [
        ("O1", "C1", "P1", "2023-01-07", 2, "completed", "UPI"),  # a Saturday
        ("O2", "C1", "P2", "2023-01-09", 1, "completed", "COD"),
        ("O3", "C2", "P1", "2023-02-11", 1, "completed", "UPI"),  # a Saturday
        ("O4", "C3", "P2", "2024-02-12", 2, "completed", None),
        ("O5", "C4", "P3", "2024-02-13", 1, "completed", "UPI"),
        ("O6", "C1", "P1", "2023-01-10", 1, "cancelled", "UPI"),
        ("O7", "C2", "P2", "2024-03-01", 1, "refunded", "COD"),
        ("O8", "C2", "P2", None, 1, "completed", "COD"),
    ]
    price = {p: v for p, _, v, _ in products}
    return StarBuild(
        spark,
        fx.orders(spark, [(o, c, p, d, n, price[p], 0.0, n * price[p], s, m, t) for o, c, p, d, n, s, m in orders]),
        fx.customers(spark, [(c, "name", None, "Port Ana", r, s, None, True, t) for c, r, s in customers]),
        fx.products(spark, [(p, "name", c, v, cost, "Lumo", True, t) for p, c, v, cost in products]),
    )


def rows(df):
    return {tuple(r) for r in df.collect()}


def test_totals(build):
    assert rows(analytics.run_metrics(build.fact_orders)) == {(8, 6, 290.0, 48.33, 4, 3)}
    assert rows(analytics.cancellation_rate(build.fact_orders)) == {(1, 8, 12.5)}
    assert rows(analytics.status_distribution(build.fact_orders)) == {("completed", 6), ("cancelled", 1), ("refunded", 1)}


@pytest.mark.parametrize(
    ("slicers", "expected"),
    [
        ({}, (6, 290.0, 48.33, 4)),
        ({"year": 2023}, (3, 180.0, 60.0, 2)),
        ({"region": "South"}, (3, 150.0, 50.0, 2)),
        ({"region": "south"}, (2, 80.0, 40.0, 1)),
        ({"year": 2023, "region": "South", "category": "Books"}, (1, 30.0, 30.0, 1)),
        ({"region": "West"}, (0, 0.0, None, 0)),
    ],
)
def test_sliced_headline_figures(build, slicers, expected):
    assert rows(analytics.headline_kpis(build.fact_orders, **slicers)) == {expected}


def test_trend_and_shares(build):
    fact = build.fact_orders
    assert rows(analytics.monthly_trend(fact)) == {(2023, 1, "2023-01", 130.0, 2), (2023, 2, "2023-02", 50.0, 1), (2024, 2, "2024-02", 80.0, 2)}
    assert rows(analytics.monthly_trend(fact, region="south")) == {(2023, 2, "2023-02", 50.0, 1)}
    assert rows(analytics.revenue_by_region(fact)) == {("South", 150.0, 150 / 230), ("south", 80.0, 80 / 230)}
    assert rows(analytics.payment_split(fact)) == {("UPI", 170.0), ("COD", 60.0)}
    assert rows(analytics.weekend_revenue_split(fact.filter("order_date IS NOT NULL"))) == {(True, 2, 150.0, 75.0), (False, 3, 110.0, 36.67)}
    for panel in (analytics.monthly_trend, analytics.revenue_by_region, analytics.payment_split, analytics.top_categories):
        assert rows(panel(fact, region="West")) == set()


def test_segments_and_slicers(build):
    assert rows(analytics.segment_summary(build.mart_customer_segments)) == {("VIP", 2, 150.0, 75.0), ("New", 1, 80.0, 80.0)}
    assert rows(analytics.slicer_options(build.fact_orders)) == {
        ("year", "2024", 1), ("year", "2023", 2), ("region", "South", 1), ("region", "south", 2), ("category", "Books", 1), ("category", "Furniture", 2),
    }


def test_best_sellers(build):
    assert rows(analytics.top_categories(build.fact_orders)) == {("Furniture", 150.0, 1), ("Books", 120.0, 2)}
    # Books sold to the customer without a region count here, too.
    top = analytics.top_products(build.mart_product_performance)
    assert rows(top) == {("P1", "Furniture", "Lumo", 2, 150.0, 60.0, 1), ("P2", "Books", "Lumo", 3, 120.0, 66.67, 2)}
    assert rows(analytics.top_products_labels(top)) == {(1, "P1", "₹150", "60.0%"), (2, "P2", "₹120", "66.7%")}


def test_every_slice(build):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in analytics.kpi_all_slices(build.fact_orders).collect()}
    assert found[None, None, None] == (6, 290.0, 48.33, 4)
    assert found[None, "South", None] == (3, 150.0, 50.0, 2)
    assert found[2024, None, "Books"] == (1, 60.0, 60.0, 1)
    assert (2024, "south", None) not in found


def test_all_panels_read_one_stored_fact(spark):
    panels = q.dashboard_panels_refresh(spark, data_dir("sf0.001"))
    files = panels.inputFiles()
    assert files and all("/fact_orders/" in f for f in files)


def test_slicer_options_read_the_orders_once(spark):
    plan = q.slicer_options(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("shop_orders.parquet") == 1
