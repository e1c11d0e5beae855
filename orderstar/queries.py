"""Runnable queries: each takes a SparkSession and the folder holding the raw
tables (``<name>.parquet``) and returns a DataFrame.

Queries that write (the refresh stages, publishing, round trips) write into a
fresh warehouse folder under the session's shared root (see
``orderstar.session.shared_root``) and return their report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.concurrent import run_together
from orderstar.operators import analytics, approx, corrections, customers, history, periods, products, profiling, quality, staging, star
from orderstar.operators.marts import completed
from orderstar.plans import jobs
from orderstar.plans.build import PUBLISHED_TABLES, StarBuild, StarByLoadTime
from orderstar.plans.upsert import load_date as with_load_date
from orderstar.schemas import (
    CUSTOMERS,
    ORDERS,
    PRODUCTS,
    QUALITY_RULES,
    RAW_TABLES,
    SNAPSHOTS,
)
from orderstar.session import run_warehouse
from orderstar.sources.layers import MART, PROCESSED, STAGING, same_rows, storage_cast as cast_for_storage
from orderstar.sources.raw import read_raw, read_stored, read_table
from orderstar.sources.releases import KEPT_RELEASES, Releases, release_number

# Default parameters of the point-in-time queries.
RESTATEMENT_CUTOFF = "2024-07-01 00:00:00"
HISTORY_AS_OF = "2023-07-01"
FORECAST_CUTOFF = "2024-07-01"
INCREMENT_CUTOFF = "2024-07-01 00:00:00"
RELEASE_CUTOFFS = ("2023-01-01 00:00:00", "2024-01-01 00:00:00", "2025-01-01 00:00:00")


def _build(spark: SparkSession, folder: str) -> StarBuild:
    return StarBuild.from_folder(spark, folder)


# Staging, star schema and marts.
def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders: first copy per order, money filled, negative amounts and unknown statuses dropped, dates parsed."""
    return _build(spark, folder).stg_orders


def stg_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Staged customers: first record per customer, tidy names and e-mails, parsed signup date, active by default."""
    return _build(spark, folder).stg_customers


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Staged products: first record per product, clipped prices, filled costs, margin, available by default."""
    return _build(spark, folder).stg_products


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with validity columns and the (name, city, segment) fingerprint."""
    return _build(spark, folder).dim_customers


def dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Product dimension: the cleaned product attributes."""
    return _build(spark, folder).dim_products


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact: every staged order with customer and product attributes, date key and money measures."""
    return _build(spark, folder).fact_orders


def fact_orders_discount_once(spark: SparkSession, folder: str) -> DataFrame:
    """Order fact variant whose net revenue is the charged amount (discount taken once)."""
    return _build(spark, folder).fact_orders_discount_once


def mart_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders per year, month and region: orders, revenue, profit, mean value, customers."""
    return _build(spark, folder).mart_monthly_revenue


def mart_customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order spend per customer with first and last order and lifetime-value bucket."""
    return _build(spark, folder).mart_customer_segments


def mart_product_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Completed-order volume, revenue, profit and margin per product, with a global revenue rank."""
    return _build(spark, folder).mart_product_performance


def quarantine_rejected_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw order row staging drops, unchanged, with the reason it was dropped; written as a table."""
    wh = run_warehouse(spark, "quarantine")
    wh.save(staging.quarantine_orders(read_table(spark, folder, ORDERS)), "quarantine_orders", STAGING)
    return wh.load("quarantine_orders", STAGING)


# Dashboard.
def run_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Business totals of the load: orders of any status, completed orders and revenue, distinct ids."""
    return analytics.run_metrics(_build(spark, folder).fact_orders)


def headline_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard headline figures of completed orders (no slicer set)."""
    return analytics.headline_kpis(_build(spark, folder).order_measures)


def headline_kpis_sliced(spark: SparkSession, folder: str, year: int = 2023, region: str = "south", category: str = "Furniture") -> DataFrame:
    """The headline figures of one year, region and category, each compared exactly as spelled."""
    return analytics.headline_kpis(_build(spark, folder).fact_orders, year, region, category)


def cancellation_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of all orders that were cancelled."""
    return analytics.cancellation_rate(_build(spark, folder).order_measures)


def monthly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly completed revenue and order count (no slicer set)."""
    return analytics.monthly_trend(_build(spark, folder).fact_orders)


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per region and its share of the total."""
    return analytics.revenue_by_region(_build(spark, folder).fact_orders)


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Order count per status over the whole fact."""
    return analytics.status_distribution(_build(spark, folder).order_measures)


def payment_split(spark: SparkSession, folder: str) -> DataFrame:
    """Completed revenue per payment method."""
    return analytics.payment_split(_build(spark, folder).order_measures)


def segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Customers, total and mean spend per segment of the customer value mart."""
    return analytics.segment_summary(_build(spark, folder).mart_customer_segments)


def slicer_options(spark: SparkSession, folder: str) -> DataFrame:
    """Values and display order of the year, region and category slicers."""
    return analytics.slicer_options(_build(spark, folder).fact_orders)


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The eight categories with the most completed revenue."""
    return analytics.top_categories(_build(spark, folder).fact_orders)


def top_products(spark: SparkSession, folder: str) -> DataFrame:
    """The ten products with the most completed revenue, from the product mart."""
    return analytics.top_products(_build(spark, folder).mart_product_performance)


def top_products_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of the top-products table."""
    return analytics.top_products_labels(top_products(spark, folder))


def kpi_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Display labels of the five headline tiles."""
    return analytics.kpi_labels(_build(spark, folder).fact_orders)


def kpi_all_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures for every year, region and category slicer combination, in one pass."""
    return analytics.kpi_all_slices(_build(spark, folder).fact_orders)


def customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, revenue and exact distinct customers for every span of months, region and category."""
    return periods.customers_any_period(_build(spark, folder).fact_orders)


def monthly_trend_all_slices(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly trend for every region and category slicer combination, in one pass."""
    return analytics.monthly_trend_all_slices(_build(spark, folder).fact_orders)


def top_categories_per_region(spark: SparkSession, folder: str) -> DataFrame:
    """Top eight categories by completed revenue within each region and overall."""
    return analytics.top_categories_per_region(_build(spark, folder).fact_orders)


def status_mix_by_region_category(spark: SparkSession, folder: str) -> DataFrame:
    """Order counts and shares by status within each region and category."""
    return analytics.status_mix_by_region_category(_build(spark, folder).fact_orders)


def clv_bucket_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Customers and spend per region and lifetime-value bucket."""
    return analytics.clv_bucket_distribution(_build(spark, folder).mart_customer_segments)


def weekend_revenue_split(spark: SparkSession, folder: str) -> DataFrame:
    """Completed orders, revenue and mean value on weekends against weekdays."""
    return analytics.weekend_revenue_split(_build(spark, folder).order_measures)


def dashboard_panels_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Every dashboard panel for the unsliced page, as one long table over a fact that is built once."""
    b = _build(spark, folder).stored(run_warehouse(spark, "dashboard_panels"), "fact_orders")
    return analytics.dashboard_panels(b.fact_orders, b.mart_customer_segments, b.mart_product_performance)


# Quality.
def validate_required_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: missing and NULL-holding required columns, emptiness and verdict."""
    tables = {name: read_stored(spark, folder, name) for name in RAW_TABLES}
    return quality.required_column_verdicts(quality.validate_raw(spark, tables))


def quality_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Every declared quality rule evaluated on the built tables, with violations and status."""
    b = _build(spark, folder)
    tables = {n: b.table(n) for n in PUBLISHED_TABLES}
    rules = quality.load_rules(read_table(spark, folder, QUALITY_RULES))
    return quality.evaluate_rules(spark, rules, tables)


def quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Pass, fail, warning and skip counts of the quality suite per table and overall."""
    return quality.quality_summary(quality_suite(spark, folder))


def quality_suite_by_load(spark: SparkSession, folder: str) -> DataFrame:
    """The declared rules checked per daily load: what each load brought, and the state after it."""
    from orderstar.plans.load_checks import LoadChecks

    wh, b, loaded = run_warehouse(spark, "quality_suite_by_load"), _build(spark, folder), ("created_at",)
    tables = {
        "fact_orders": star.fact_orders(b.stg_orders, b.stg_customers, b.stg_products, extra=loaded),
        "dim_customers": star.dim_customers(b.stg_customers, extra=loaded),
        "dim_products": star.dim_products(b.stg_products, extra=loaded),
    }
    dated = {}
    for name, df in tables.items():
        wh.save(with_load_date(df).drop("created_at"), name, STAGING)
        dated[name] = wh.load(name, STAGING)
    checks, rules = LoadChecks(wh), quality.load_rules(read_table(spark, folder, QUALITY_RULES))
    checks.check(dated, rules)
    checks.check(dated, rules)  # checked loads add nothing
    return checks.report()


def dedup_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table: rows, distinct keys and rows the keep-first deduplication removes."""
    return jobs.dedup_audit(spark, folder)


def unmatched_order_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders whose customer or product id is missing or unknown."""
    b = _build(spark, folder)
    return quality.unmatched_order_keys(b.fact_orders, b.stg_customers, b.stg_products)


def orders_outside_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Fact orders whose date key is missing or outside the calendar dimension."""
    return profiling.orders_outside_calendar(_build(spark, folder).order_measures)


def customer_attribute_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct stored spellings of region, segment and city with canonical forms and counts."""
    return profiling.customer_attribute_profile(_build(spark, folder).stg_customers)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: how many orders reached the raw table late, and how late."""
    return profiling.late_arrival_profile(_build(spark, folder).stg_orders)


def monthly_revenue_restatement(spark: SparkSession, folder: str, cutoff: str = RESTATEMENT_CUTOFF) -> DataFrame:
    """Monthly revenue as reported from rows loaded by ``cutoff`` (UTC) against the full data."""
    raw = read_raw(spark, folder)
    full = StarBuild(spark, raw[ORDERS], raw[CUSTOMERS], raw[PRODUCTS])
    # An order's earliest copy was loaded by the cutoff exactly when any copy was,
    # so the cutoff view is the full first copies filtered by load time, and both
    # sides share one deduplication.
    loaded = full.first_orders.filter(F.col("created_at") <= utc_instant(cutoff))
    early = StarBuild(spark, raw[ORDERS], raw[CUSTOMERS], raw[PRODUCTS], first_orders=loaded)
    return profiling.revenue_restatement(early.mart_monthly_revenue, full.mart_monthly_revenue)


def monthly_revenue_as_reported(spark: SparkSession, folder: str) -> DataFrame:
    """Every state of the monthly revenue mart after each daily load, with the days on which it was the current one."""
    from orderstar.plans.reported import ReportedRevenue

    wh, b = run_warehouse(spark, "monthly_revenue_as_reported"), _build(spark, folder)
    fact = star.fact_orders(b.stg_orders, b.stg_customers, b.stg_products, extra=("created_at",))
    wh.save(with_load_date(fact), "fact_orders", STAGING)
    reported = ReportedRevenue(wh)
    reported.apply(wh.load("fact_orders", STAGING))
    reported.apply(wh.load("fact_orders", STAGING))  # applied loads change nothing
    return reported.history()


def utc_instant(text: str):
    """``yyyy-MM-dd HH:mm:ss`` UTC wall-clock text as an instant, whatever the session time zone."""
    return F.lit(text.strip().replace(" ", "T") + "Z").cast("timestamp")


# Approximate panels.
def approx_distinct_customers_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mart groups with an HLL estimate of distinct customers."""
    return approx.approx_distinct_customers_monthly(_build(spark, folder).fact_orders)


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 90th percentile of completed order value per month."""
    return approx.approx_order_value_quantiles(_build(spark, folder).order_measures)


def approx_top_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products holding at least about 1% of completed orders, from one-pass counters."""
    # Staged orders hold exactly the fact's rows, without the dimension joins.
    return approx.approx_top_products(_build(spark, folder).stg_orders)


# Customer history.
def _history(spark: SparkSession, folder: str) -> DataFrame:
    return history.snapshot_history(read_table(spark, folder, SNAPSHOTS))


def customer_history_scd2(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 customer history from every snapshot, written as a new table version."""
    from orderstar.plans.history import CustomerHistory

    store = CustomerHistory(run_warehouse(spark, "customer_history"))
    return store.rebuild(read_table(spark, folder, SNAPSHOTS))


def dim_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Customer dimension with one row per history version and contact fields."""
    b = _build(spark, folder)
    wh = run_warehouse(spark, "dim_customers_history")
    wh.save(history.dim_customers_history(_history(spark, folder), b.stg_customers), "dim_customers_history", MART)
    return wh.load("dim_customers_history", MART)


def customer_history_as_of(spark: SparkSession, folder: str, as_of: str = HISTORY_AS_OF) -> DataFrame:
    """The version of each customer valid on ``as_of``."""
    return history.history_as_of(_history(spark, folder), as_of)


def customer_as_of_enrichment(spark: SparkSession, folder: str) -> DataFrame:
    """Each order with the customer's city, region and segment on the order date."""
    return history.enrich_as_of(_build(spark, folder).order_measures, _history(spark, folder))


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of customers moving between segments across history versions."""
    return history.segment_migration(_history(spark, folder))


# Storage and refresh jobs.
def ingest_validate_raw(spark: SparkSession, folder: str) -> DataFrame:
    """Extract stage: validate the raw tables and write processed copies only if all pass."""
    return jobs.extract(spark, folder, run_warehouse(spark, "ingest")).report


def transform_star_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Transform stage: write staging, dimensions, fact and marts; report row counts."""
    wh = run_warehouse(spark, "transform")
    _copy_raw(spark, folder, wh)
    return jobs.transform(spark, wh)


def _copy_raw(spark: SparkSession, folder: str, wh) -> None:
    """Processed copies written regardless of validation, so the transform can run."""
    for name in RAW_TABLES:
        wh.save(read_stored(spark, folder, name), name, PROCESSED)


def _transformed(spark: SparkSession, folder: str, job: str):
    wh = run_warehouse(spark, job)
    _copy_raw(spark, folder, wh)
    jobs.transform(spark, wh)
    return wh


def table_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Row, column and file counts of every table the transform stage writes."""
    return jobs.table_stats(spark, _transformed(spark, folder, "table_stats"))


def quality_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the written fact exists and is not empty, so the refresh may publish."""
    return jobs.quality_gate(spark, _transformed(spark, folder, "quality_gate"))


def quality_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Load stage: run the declared rules and publish the seven tables whatever they say."""
    wh = _transformed(spark, folder, "quality_publish")
    return jobs.load(spark, wh, read_table(spark, folder, QUALITY_RULES))[0]


def load_record(spark: SparkSession, folder: str) -> DataFrame:
    """The lasting record of one load: check totals, verdict and business metrics."""
    wh = _transformed(spark, folder, "load_record")
    return jobs.load(spark, wh, read_table(spark, folder, QUALITY_RULES))[1].drop("release", "loaded_at")


def release_retention(
    spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = RELEASE_CUTOFFS, keep: int = KEPT_RELEASES
) -> DataFrame:
    """One release of the rows loaded before each cutoff and one of all rows; tables of the releases still kept."""
    wh = run_warehouse(spark, "release_retention")
    releases, loaded = Releases(wh, keep), StarByLoadTime(_build(spark, folder), wh)
    for cutoff in (*cutoffs, None):
        b = loaded.before(None if cutoff is None else utc_instant(cutoff))
        releases.publish({n: b.table(n) for n in PUBLISHED_TABLES})
    return releases.contents(PUBLISHED_TABLES)


def concurrent_releases(spark: SparkSession, folder: str, cutoffs: tuple[str, ...] = RELEASE_CUTOFFS) -> DataFrame:
    """One release of the rows loaded before each cutoff, all published at the same time; their tables as read back."""
    wh = run_warehouse(spark, "concurrent_releases")
    releases, loaded = Releases(wh, keep=len(cutoffs)), StarByLoadTime(_build(spark, folder), wh)

    def publish(cutoff: str) -> tuple[str, str]:
        b = loaded.before(utc_instant(cutoff))
        return cutoff, releases.publish({n: b.table(n) for n in PUBLISHED_TABLES})

    made = run_together([lambda c=c: publish(c) for c in cutoffs])
    numbers = spark.createDataFrame([(c, release_number(r)) for c, r in made], "cutoff string, release int")
    found = releases.contents(PUBLISHED_TABLES).join(numbers, "release")
    return found.select(F.to_date("cutoff").alias("cutoff"), "table_name", "release", "row_count", "is_current")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The daily refresh, stage by stage, stopping at the first failed stage."""
    return jobs.full_refresh(spark, folder, run_warehouse(spark, "full_refresh"))


def refresh_rerun_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """A refresh stopped after the transform stage, run again to completion; published row counts."""
    # The feed carries a few NULL keys, which strict validation rejects; the
    # restartable run validates in report-only mode so it reaches publishing.
    wh = run_warehouse(spark, "refresh_rerun")
    jobs.full_refresh(spark, folder, wh, stop_after="transform", strict_extract=False)
    jobs.full_refresh(spark, folder, wh, strict_extract=False)
    return jobs.published_row_counts(wh)


def publish_partitioned_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the fact partitioned by order year; rows per year read back."""
    wh = run_warehouse(spark, "publish_partitioned_fact")
    return jobs.publish_partitioned_fact(wh, _build(spark, folder).fact_orders)


def storage_cast(spark: SparkSession, folder: str) -> DataFrame:
    """The fact with its order date written as text, NULLs kept."""
    return cast_for_storage(_build(spark, folder).fact_orders)


def missing_table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Dashboard loader report: which of its six tables exist and their row counts."""
    from orderstar.plans.dashboard import load_dashboard_tables

    wh = _transformed(spark, folder, "missing_table_scan")
    _tables, report = load_dashboard_tables(wh)
    return report


def layer_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write each raw table twice into the processed layer and read it back unchanged."""
    wh = run_warehouse(spark, "layer_roundtrip")
    schema = T.StructType(
        [T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType()),
         T.StructField("same_rows", T.BooleanType())]
    )
    rows = []
    for name in RAW_TABLES:
        raw = read_stored(spark, folder, name)
        wh.save(raw, name, PROCESSED)
        wh.save(raw, name, PROCESSED)
        back = wh.load(name, PROCESSED)
        rows.append(Row(table_name=name, row_count=back.count(), same_rows=same_rows(raw, back)))
    return spark.createDataFrame(rows, schema)


# Customer behaviour.
def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who keep buying in the months after their first order, and their spend, per month of first order."""
    return customers.cohort_retention(_build(spark, folder).order_measures)


def product_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that the same customers buy, and how much more often than by chance."""
    return customers.product_affinity(_build(spark, folder).order_measures)


def customer_spend_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and actual spend of every earlier customer in the half-year from the cutoff."""
    # The regression reads the orders several times, so they are built once.
    wh = run_warehouse(spark, "customer_spend_forecast")
    orders = _build(spark, folder).order_measures.select("customer_id", "order_date", "net_revenue", "status")
    wh.save(completed(orders), "completed_orders", STAGING)
    return customers.spend_forecast(wh.load("completed_orders", STAGING), FORECAST_CUTOFF)


def customer_purchase_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Customers grouped by how recently, how often and for how much they buy."""
    wh = run_warehouse(spark, "customer_purchase_groups")
    wh.save(customers.purchase_scores(_build(spark, folder).order_measures), "purchase_scores", MART)
    return customers.purchase_groups(wh.load("purchase_scores", MART))


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten popular products each earlier customer hadn't bought by the cutoff, and whether they bought them in the half-year after."""
    b = _build(spark, folder)
    return products.recommendations(b.order_measures, b.dim_products, FORECAST_CUTOFF)


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted and actual units of each product in the six months from the cutoff."""
    b = _build(spark, folder)
    return products.demand_forecast(b.order_measures, b.dim_products, FORECAST_CUTOFF)


def order_correction_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How re-sent orders change status, and the revenue published against that of their last copies."""
    return corrections.correction_impact(read_table(spark, folder, ORDERS))


def erase_customer_data(spark: SparkSession, folder: str) -> DataFrame:
    """Names and e-mail addresses of inactive customers erased from five stored tables, old versions included."""
    from orderstar.plans.erasure import CustomerErasure

    b, erasure = _build(spark, folder), CustomerErasure(run_warehouse(spark, "erase_customer_data"))
    tables = {
        CUSTOMERS: read_stored(spark, folder, CUSTOMERS),
        SNAPSHOTS: read_stored(spark, folder, SNAPSHOTS),
        "stg_customers": b.stg_customers,
        "dim_customers": b.dim_customers,
        "dim_customers_history": history.dim_customers_history(_history(spark, folder), b.stg_customers),
    }
    run_together([lambda n=n, df=df: erasure.store(df, n) for n, df in tables.items()])
    asked = erasure.wh.load("stg_customers").where("NOT is_active AND customer_id IS NOT NULL")
    return erasure.erase(tuple(tables), asked.select("customer_id"))


def scd2_snapshot_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Versions before and after applying each customer snapshot, and after applying it once more."""
    from orderstar.plans.history import CustomerHistory

    return CustomerHistory(run_warehouse(spark, "scd2_snapshot_replay")).replay_report(read_table(spark, folder, SNAPSHOTS))


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar dimension, one row per day from the first order date to the last."""
    day = F.col("order_date").cast("date").cast("string")
    first, last = _build(spark, folder).stg_orders.agg(F.min(day), F.max(day)).first()
    return star.dim_date(spark, first, last) if first else _build(spark, folder).dim_date.limit(0)


# Streaming.
def _order_stream(spark: SparkSession, folder: str, job: str):
    from orderstar.sources.raw import table_path
    from orderstar.streaming.orders import OrderStream

    b = _build(spark, folder)
    wh = run_warehouse(spark, job)
    stream = OrderStream(spark, f"{wh.root}/order_stream", b.stg_customers, b.stg_products)
    stream.run(table_path(folder, ORDERS))
    return wh, stream


def stream_order_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders maintained from the raw order stream, written as a table."""
    wh, stream = _order_stream(spark, folder, "stream_order_ingest")
    wh.save(stream.staged_orders(), "stg_orders", MART)
    return wh.load("stg_orders", MART)


def stream_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Staged order count per status maintained from the raw order stream."""
    return _order_stream(spark, folder, "stream_status_counts")[1].status_counts()


def stream_rejection_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw order rows per reason maintained from the raw order stream."""
    return _order_stream(spark, folder, "stream_rejection_counts")[1].rejection_counts()


def stream_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly revenue mart maintained from the raw order stream, late rows included."""
    return _order_stream(spark, folder, "stream_monthly_revenue")[1].monthly_revenue()


def stream_late_month_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of the monthly revenue mart that each daily load of the order stream changes."""
    return _order_stream(spark, folder, "stream_late_month_updates")[1].monthly_updates()


def upsert_order_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders kept by merging daily loads keyed by order id."""
    from orderstar.plans.upsert import StagedOrders, load_date

    raw = read_table(spark, folder, ORDERS)
    target = StagedOrders(run_warehouse(spark, "upsert_order_batches"))
    # Backfill: merging every daily load in one job gives the state of merging
    # them one day at a time, since the merge is a keep-first union.
    target.merge(raw)
    # Re-merging an already merged load (the latest day) changes nothing.
    loads = load_date(raw)
    latest = loads.agg(F.max("load_date")).first()[0]
    target.merge(loads.filter(F.col("load_date") == F.lit(latest)).drop("load_date"))
    return target.staged()
