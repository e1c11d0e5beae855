"""Each query against a DuckDB statement of what it returns, over the same tables."""

import pytest

from orderstar import queries as q
from orderstar.operators import analytics, corrections, history, marts, profiling, staging, star
from tests.helpers import assert_same_rows, data_dir, duckdb_frame

STATEMENTS = {
    "stg_orders": staging.STG_ORDERS_SQL,
    "stg_customers": staging.STG_CUSTOMERS_SQL,
    "stg_products": staging.STG_PRODUCTS_SQL,
    "quarantine_rejected_orders": staging.QUARANTINE_REJECTED_ORDERS_SQL,
    "dim_products": star.DIM_PRODUCTS_SQL,
    "fact_orders": star.FACT_ORDERS_SQL,
    "fact_orders_discount_once": star.FACT_ORDERS_DISCOUNT_ONCE_SQL,
    "mart_monthly_revenue": marts.MART_MONTHLY_REVENUE_SQL,
    "mart_customer_segments": marts.MART_CUSTOMER_SEGMENTS_SQL,
    "mart_product_performance": marts.MART_PRODUCT_PERFORMANCE_SQL,
    "customer_attribute_profile": profiling.CUSTOMER_ATTRIBUTE_PROFILE_SQL,
    "customer_history_scd2": history.CUSTOMER_HISTORY_SCD2_SQL,
    "segment_migration": history.SEGMENT_MIGRATION_SQL,
    "customer_history_as_of": history.history_as_of_sql(q.HISTORY_AS_OF),
    "customer_as_of_enrichment": history.CUSTOMER_AS_OF_ENRICHMENT_SQL,
    "order_correction_impact": corrections.ORDER_CORRECTION_IMPACT_SQL,
    **analytics.ANALYTICS_SQL,
}
CORE = ["stg_orders", "fact_orders", "mart_monthly_revenue", "mart_customer_segments", "mart_product_performance"]


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, name, folder):
    path = data_dir(folder)
    assert_same_rows(getattr(q, name)(spark, path), duckdb_frame(path, STATEMENTS[name]), rel=1e-12)


@pytest.mark.parametrize("name", CORE)
def test_core_queries_match_sql_at_sf001(spark, name):
    path = data_dir("sf0.01")
    assert_same_rows(getattr(q, name)(spark, path), duckdb_frame(path, STATEMENTS[name]), rel=0)
