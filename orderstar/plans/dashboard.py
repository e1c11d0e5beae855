"""Dashboard loader: the tables the dashboard shows, tolerant of missing ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import types as T

from orderstar.sources.layers import MART, Warehouse

# Tables the dashboard reads, with the columns an absent one is given.
_S, _L, _I, _D, _B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
_TS, _DT = T.TimestampNTZType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


DASHBOARD_SCHEMAS: dict[str, T.StructType] = {
    "fact_orders": _schema(
        ("order_id", _S), ("customer_id", _S), ("product_id", _S), ("date_id", _I), ("order_date", _TS),
        ("order_year", _I), ("order_month", _I), ("order_quarter", _I), ("quantity", _L), ("unit_price", _D),
        ("discount", _D), ("discount_amount", _D), ("gross_revenue", _D), ("net_revenue", _D), ("cogs", _D),
        ("gross_profit", _D), ("status", _S), ("payment_method", _S), ("city", _S), ("region", _S),
        ("segment", _S), ("category", _S), ("brand", _S), ("is_weekend", _B),
    ),
    "mart_monthly_revenue": _schema(
        ("order_year", _I), ("order_month", _I), ("region", _S), ("total_orders", _L), ("total_revenue", _D),
        ("total_profit", _D), ("avg_order_value", _D), ("total_customers", _L),
    ),
    "mart_customer_segments": _schema(
        ("customer_id", _S), ("segment", _S), ("region", _S), ("total_orders", _L), ("total_spent", _D),
        ("avg_order_value", _D), ("first_order", _TS), ("last_order", _TS), ("clv_bucket", _S),
    ),
    "mart_product_performance": _schema(
        ("product_id", _S), ("category", _S), ("brand", _S), ("total_orders", _L), ("total_qty", _L),
        ("total_revenue", _D), ("total_profit", _D), ("avg_price", _D), ("avg_discount", _D),
        ("profit_margin_pct", _D), ("revenue_rank", _L),
    ),
    "dim_customers": _schema(
        ("customer_id", _S), ("customer_name", _S), ("email", _S), ("city", _S), ("region", _S),
        ("segment", _S), ("signup_date", _DT), ("is_active", _B), ("valid_from", _DT), ("valid_to", _DT),
        ("is_current", _B), ("record_hash", _S),
    ),
    "dim_products": _schema(
        ("product_id", _S), ("product_name", _S), ("category", _S), ("brand", _S), ("price", _D),
        ("cost", _D), ("margin", _D), ("is_available", _B),
    ),
}


def load_dashboard_tables(wh: Warehouse, layer: str = MART) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load the six dashboard tables; a missing one loads empty and the load goes on.

    Returns the tables by name and a report of (table_name, found, row_count).
    """
    tables: dict[str, DataFrame] = {}
    rows = []
    for name, schema in DASHBOARD_SCHEMAS.items():
        df, found = wh.load_or_empty(name, schema, layer)
        tables[name] = df
        rows.append(Row(table_name=name, found=found, row_count=df.count() if found else 0))
    report_schema = _schema(("table_name", _S), ("found", _B), ("row_count", _L))
    return tables, wh.spark.createDataFrame(rows, report_schema)
