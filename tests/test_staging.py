import datetime as dt

from pyspark.sql import functions as F

from orderstar.operators import staging
from orderstar.schemas import STG_CUSTOMERS_COLUMNS, STG_ORDERS_COLUMNS, STG_PRODUCTS_COLUMNS
from tests import fixtures as fx


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_stg_orders_fixture(spark):
    out = staging.stg_orders(fx.sample_orders(spark))
    assert tuple(out.columns) == STG_ORDERS_COLUMNS
    rows = by_key(out, "order_id")
    assert sorted(rows) == ["A-17", "A-18", "A-19"]
    assert rows["A-17"]["order_date"] == dt.datetime(2024, 3, 9)
    assert (rows["A-17"]["order_year"], rows["A-17"]["order_month"], rows["A-17"]["order_quarter"]) == (2024, 3, 1)
    assert [rows[k]["order_dow"] for k in sorted(rows)] == ["Saturday", "Monday", "Thursday"]
    assert [rows[k]["is_weekend"] for k in sorted(rows)] == [True, False, False]
    assert [rows[k]["profit"] for k in sorted(rows)] == [280.0, 84.0, 48.0 * 0.35]
    assert all(r["status"] in staging.VALID_STATUSES for r in rows.values())
    assert all(r["amount"] >= 0 for r in rows.values())


def test_dedup_runs_before_filters(spark):
    t1, t2 = fx.ts("2023-01-01 00:00:00"), fx.ts("2023-01-02 00:00:00")
    raw = fx.orders(
        spark,
        [
            ("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, -1.0, "completed", "UPI", t1),
            ("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "completed", "UPI", t2),
            ("B", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "completed", "UPI", t2),
            ("B", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "Completed", "UPI", t1),
        ],
    )
    assert staging.stg_orders(raw).count() == 0


def test_status_domain_is_exact_and_fills(spark):
    t = fx.ts("2023-01-01 00:00:00")
    raw = fx.orders(
        spark,
        [
            ("A", None, None, "2023-01-01", 1, 10.0, None, None, "completed", None, t),
            ("B", None, None, "junk", 1, 10.0, float("nan"), float("nan"), "pending", None, t),
            ("C", None, None, "2023-02-30", 1, 10.0, 0.1, 9.0, "Completed", None, t),
            ("D", None, None, None, 1, 10.0, 0.1, 9.0, " completed", None, t),
            ("E", None, None, "2023-01-01", 1, 10.0, 0.1, 9.0, "shipped", None, t),
            ("F", None, None, "2023-01-01", 1, 10.0, 0.1, 9.0, None, None, t),
            ("G", None, None, "2023-01-01 10:11:12", 1, 10.0, 0.1, 9.0, "refunded", None, t),
        ],
    )
    rows = by_key(staging.stg_orders(raw), "order_id")
    assert sorted(rows) == ["A", "B", "G"]
    assert (rows["A"]["amount"], rows["A"]["discount"], rows["B"]["amount"], rows["B"]["discount"]) == (0.0, 0.0, 0.0, 0.0)
    assert rows["B"]["order_date"] is None and rows["B"]["is_weekend"] is False and rows["B"]["order_year"] is None
    assert rows["G"]["order_date"] == dt.datetime(2023, 1, 1, 10, 11, 12)


def test_quarantine_accounts_for_every_raw_row(spark):
    t1, t2 = fx.ts("2023-01-01 00:00:00"), fx.ts("2023-01-02 00:00:00")
    row = ("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 10.0, "completed", "UPI", t1)
    raw = fx.orders(
        spark,
        [
            row, row, row,
            ("A", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, -5.0, "completed", "UPI", t2),
            ("B", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, -5.0, "shipped", "UPI", t1),
            ("C", "C1", "P1", "2023-01-01", 1, 10.0, 0.0, 5.0, None, "UPI", t1),
            ("D", "C1", "P1", "junk", 1, 10.0, 0.0, 5.0, "pending", "UPI", t1),
        ],
    )
    q = staging.quarantine_orders(raw)
    reasons = sorted((r["order_id"], r["reason"]) for r in q.collect())
    assert reasons == [("A", "duplicate"), ("A", "duplicate"), ("A", "duplicate"),
                       ("B", "negative_amount"), ("C", "invalid_status")]
    assert q.count() + staging.stg_orders(raw).count() == raw.count()
    assert [c for c in q.columns if c != "reason"] == raw.columns


def test_stg_customers_fixture(spark):
    out = staging.stg_customers(fx.sample_customers(spark))
    assert tuple(out.columns) == STG_CUSTOMERS_COLUMNS
    rows = by_key(out, "customer_id")
    assert [rows[k]["customer_name"] for k in ("C1", "C2", "C3")] == ["Mira Okafor", "Levent Arslan", "Ines"]
    assert all(r["email"] == r["email"].lower() for r in rows.values())
    assert all(r["is_active"] is True for r in rows.values())
    assert rows["C2"]["signup_date"] == dt.date(2021, 11, 30)


def test_stg_customers_keeps_first_record(spark):
    t1, t2 = fx.ts("2023-01-01 00:00:00"), fx.ts("2024-01-01 00:00:00")
    raw = fx.customers(
        spark,
        [
            ("C1", "later name", None, "X", "South", "VIP", "not available", None, t2),
            ("C1", "first name", None, "Y", "south", "New", "2023-02-30", False, t1),
        ],
    )
    r = staging.stg_customers(raw).first()
    assert (r["customer_name"], r["city"], r["region"], r["segment"], r["signup_date"], r["is_active"]) == (
        "First Name", "Y", "south", "New", None, False)


def test_stg_products_fixture_and_edges(spark):
    out = staging.stg_products(fx.sample_products(spark))
    assert tuple(out.columns) == STG_PRODUCTS_COLUMNS
    rows = by_key(out, "product_id")
    assert rows["P2"]["cost"] == 45.0
    assert [rows[k]["margin"] for k in ("P1", "P2", "P3")] == [62.5, 50.0, 25.0]
    t = fx.ts("2022-01-01 00:00:00")
    edge = fx.products(
        spark,
        [
            ("N", "n", "Books", -5.0, None, "b", None, t),
            ("Z", "z", "Books", None, None, "b", True, t),
            ("Q", "q", "Books", float("nan"), float("nan"), "b", True, t),
            ("R", "r", "Books", 300.0, 100.125, "b", True, t),
        ],
    )
    rows = by_key(staging.stg_products(edge), "product_id")
    assert (rows["N"]["price"], rows["N"]["cost"], rows["N"]["margin"], rows["N"]["is_available"]) == (0.0, 0.0, None, True)
    assert (rows["Z"]["price"], rows["Z"]["cost"], rows["Z"]["margin"]) == (None, None, None)
    assert (rows["Q"]["price"], rows["Q"]["cost"]) == (None, None)
    assert rows["R"]["margin"] == 66.62


def test_results_do_not_depend_on_partitioning(spark):
    import os

    from orderstar.sources.raw import read_table

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    raw = read_table(spark, folder, "shop_orders")
    a = staging.stg_orders(raw)
    b = staging.stg_orders(raw.repartition(17, "status"))
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert a.select("order_id").distinct().count() == a.count()
    assert a.filter(F.col("amount") < 0).isEmpty()
