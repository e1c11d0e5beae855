"""Small raw tables built in the tests (all values made up)."""

from __future__ import annotations

import datetime as dt

from orderstar.schemas import CUSTOMERS, ORDERS, PRODUCTS, RAW_SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def orders(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[ORDERS])


def customers(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[CUSTOMERS])


def products(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS[PRODUCTS])


def sample_orders(spark):
    """Three orders; the first is sent again later with other values, which must not count."""
    t, later = ts("2024-08-01 06:00:00"), ts("2024-09-01 06:00:00")
    return orders(
        spark,
        [
            ("A-17", "C1", "P1", "2024-03-09", 4, 250.0, 0.2, 999.0, "cancelled", "COD", later),
            ("A-17", "C1", "P1", "2024-03-09", 4, 250.0, 0.2, 800.0, "completed", "COD", t),
            ("A-18", "C2", "P2", "2024-05-06", 3, 80.0, 0.0, 240.0, "refunded", "NetBanking", t),
            ("A-19", "C2", "P3", "2024-07-11", 1, 64.0, 0.25, 48.0, "cancelled", "UPI", t),
        ],
    )


def sample_customers(spark):
    t = ts("2021-12-01 00:00:00")
    return customers(
        spark,
        [
            ("C1", "mira OKAFOR", "Mira@Shop.Example", "Port Ana", "East", "Regular", "2020-02-29", True, t),
            ("C2", "LEVENT arslan", "levent@shop.example", "Nordhaven", "West", "New", "2021-11-30", None, t),
            ("C3", "ines", "INES@shop.example", "Port Ana", "Central", "VIP", "2019-07-04", True, t),
        ],
    )


def sample_products(spark):
    t = ts("2021-12-01 00:00:00")
    return products(
        spark,
        [
            ("P1", "Desk lamp", "Furniture", 200.0, 75.0, "Lumo", True, t),
            ("P2", "Green tea", "Grocery", 90.0, None, "Verd", True, t),
            ("P3", "Rubber ball", "Sports", 40.0, 30.0, "Orbi", False, t),
        ],
    )
