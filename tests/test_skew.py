"""A hot customer (a third of all orders) must not land whole in one join task."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from orderstar.operators import history, staging, star
from orderstar.schemas import ORDERS, RAW_SCHEMAS
from orderstar.sources.layers import STAGING, Warehouse

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "16",
}


@pytest.fixture()
def skew_session(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield spark
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def skewed_tables(spark, n=30_000):
    t0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up orders: every third one belongs to the same wholesale customer.
    orders = spark.range(n).select(
        F.format_string("ORD-%011d", "id").alias("order_id"),
        F.when(F.col("id") % 3 == 0, F.lit("CUST-HOT")).otherwise(F.format_string("CUST-%d", F.col("id") % 5000)).alias("customer_id"),
        F.format_string("PROD-%d", F.col("id") % 300).alias("product_id"),
        F.lit("2023-01-15").alias("order_date"), F.lit(1).cast("long").alias("quantity"), F.lit(10.0).alias("unit_price"),
        F.lit(0.1).alias("discount"), F.lit(9.0).alias("amount"), F.lit("completed").alias("status"),
        F.lit("UPI").alias("payment_method"), F.lit(t0).cast("timestamp").alias("created_at"),
    )
    orders = spark.createDataFrame(orders.rdd, RAW_SCHEMAS[ORDERS])
    ids = spark.range(5000).select(F.format_string("CUST-%d", "id").alias("customer_id"))
    customers = ids.unionByName(spark.createDataFrame([("CUST-HOT",)], "customer_id string")).select(
        "customer_id", F.lit("n").alias("customer_name"), F.lit(None).cast("string").alias("email"),
        F.lit("c").alias("city"), F.lit("South").alias("region"), F.lit("VIP").alias("segment"),
        F.lit(None).cast("string").alias("signup_date"), F.lit(True).alias("is_active"),
        F.lit(t0).cast("timestamp").alias("created_at"),
    )
    products = spark.range(300).select(
        F.format_string("PROD-%d", "id").alias("product_id"), F.lit("p").alias("product_name"),
        F.lit("Books").alias("category"), F.lit(10.0).alias("price"), F.lit(5.0).alias("cost"),
        F.lit("b").alias("brand"), F.lit(True).alias("is_available"), F.lit(t0).cast("timestamp").alias("created_at"),
    )
    return orders, customers, products


def final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_read_back_lets_adaptive_execution_split_the_hot_customer(skew_session, scratch_dir):
    spark = skew_session
    orders, customers, products = skewed_tables(spark)
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.save(staging.stg_orders(orders), "stg_orders", STAGING)
    wh.save(staging.stg_customers(customers), "stg_customers", STAGING)
    wh.save(staging.stg_products(products), "stg_products", STAGING)
    fact = star.fact_orders(wh.load("stg_orders", STAGING), wh.load("stg_customers", STAGING), wh.load("stg_products", STAGING))
    plan = final_plan(fact.select("order_id", "customer_id", "city"))
    assert "SortMergeJoin(skew=true) [customer_id" in plan


def test_a_fact_built_from_raw_tables_splits_the_hot_customer(skew_session):
    orders, customers, products = skewed_tables(skew_session)
    fact = star.fact_orders(staging.stg_orders(orders), staging.stg_customers(customers), staging.stg_products(products))
    assert fact.count() == 30_000
    assert "SortMergeJoin(skew=true) [customer_id" in final_plan(fact.select("order_id", "customer_id", "city"))


def test_as_of_enrichment_splits_the_hot_customer(skew_session):
    orders, customers, products = skewed_tables(skew_session)
    fact = star.fact_orders(staging.stg_orders(orders), None, staging.stg_products(products))
    versions = staging.stg_customers(customers).select("customer_id", "city", "region", "segment")
    versions = versions.selectExpr("*", "DATE'2022-01-01' AS valid_from", "DATE'9999-12-31' AS valid_to")
    enriched = history.enrich_as_of(fact, versions)
    assert enriched.where("city_at_order = 'c'").count() == 30_000
    assert "SortMergeJoin(skew=true) [customer_id" in final_plan(enriched)
