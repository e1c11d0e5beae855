"""Dashboard queries over the order fact and the marts.

Each panel is a function from a table and optional slicers (year, region,
category; ``None`` means All) to a small DataFrame.  Slicers are equality
filters on the fact, so they reach the Parquet scan of a published fact.
Precomputed variants (every slicer combination in one pass) use grouping sets
instead of one query per combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions import labels
from orderstar.functions.money import (
    UNIT_TYPE,
    exact_decimal_mean,
    exact_decimal_sum,
    mean_from_units,
    money_mean,
    money_sum,
    total_from_units,
    units,
)
from orderstar.operators.marts import completed, non_null
from orderstar.operators.ranking import top_k, top_k_per_group
from orderstar.schemas import COMPLETED

TOP_CATEGORIES = 8
TOP_PRODUCTS = 10
CANCELLED = "cancelled"


def slicer_condition(year: int | None = None, region: str | None = None, category: str | None = None) -> Column:
    """Equality on every given slicer; a NULL attribute never matches a given slicer."""
    cond = F.lit(True)
    if year is not None:
        cond = cond & (F.col("order_year") == F.lit(int(year)))
    if region is not None:
        cond = cond & (F.col("region") == F.lit(region))
    if category is not None:
        cond = cond & (F.col("category") == F.lit(category))
    return cond


def sliced(fact: DataFrame, year=None, region=None, category=None) -> DataFrame:
    """Completed orders matching the slicers."""
    return completed(fact).filter(slicer_condition(year, region, category))


def _period(year: Column, month: Column) -> Column:
    return F.concat(year.cast("string"), F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def _zero_units() -> Column:
    return F.lit(0).cast(UNIT_TYPE)


def run_metrics(fact: DataFrame) -> DataFrame:
    """Orders of any status, completed orders and their revenue and mean, distinct customers and products."""
    done = F.col("status") == COMPLETED
    return fact.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.count_if(done).alias("completed_orders"),
        money_sum(F.when(done, F.col("net_revenue"))).alias("completed_revenue"),
        money_mean(F.when(done, F.col("net_revenue"))).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products"),
    )


def headline_kpis(fact: DataFrame, year=None, region=None, category=None) -> DataFrame:
    """Orders, revenue, mean order value and distinct customers of the sliced orders."""
    return sliced(fact, year, region, category).agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(F.col("net_revenue")).alias("total_revenue"),
        money_mean(F.col("net_revenue")).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
    )


def cancellation_rate(fact: DataFrame) -> DataFrame:
    """Percent of all orders, any status, that were cancelled; ignores slicers."""
    agg = fact.agg(
        F.count_if(F.col("status") == CANCELLED).alias("cancelled_orders"),
        F.count(F.lit(1)).alias("total_orders"),
    )
    rate = F.try_divide(F.col("cancelled_orders").cast("double"), F.col("total_orders").cast("double")) * 100
    return agg.withColumn("cancellation_rate", rate)


def monthly_trend(fact: DataFrame, year=None, region=None, category=None) -> DataFrame:
    """Revenue and order count per month of the sliced orders."""
    rows = non_null(sliced(fact, year, region, category), "order_year", "order_month")
    agg = rows.groupBy("order_year", "order_month").agg(
        money_sum(F.col("net_revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )
    return agg.select(
        "order_year", "order_month", _period(F.col("order_year"), F.col("order_month")).alias("period"),
        "revenue", "orders",
    )


def revenue_by_region(fact: DataFrame, year=None, region=None, category=None) -> DataFrame:
    """Revenue per region and its share of the sliced total."""
    rows = non_null(sliced(fact, year, region, category), "region")
    agg = rows.groupBy("region").agg(F.coalesce(F.sum(units(F.col("net_revenue"))), _zero_units()).alias("_u"))
    # One row per region: the window over all of them is small by construction.
    total = F.sum("_u").over(Window.partitionBy())
    return agg.select(
        "region",
        total_from_units(F.col("_u")).alias("revenue"),
        F.when(total != 0, F.col("_u").cast("double") / total.cast("double")).alias("share"),
    )


def status_distribution(fact: DataFrame) -> DataFrame:
    """Order count per status over the whole fact; ignores slicers."""
    return fact.groupBy("status").agg(F.count("order_id").alias("order_count"))


def payment_split(fact: DataFrame, year=None, region=None, category=None) -> DataFrame:
    """Revenue (not a count) per payment method of the sliced orders."""
    rows = non_null(sliced(fact, year, region, category), "payment_method")
    return rows.groupBy("payment_method").agg(money_sum(F.col("net_revenue")).alias("revenue"))


def segment_summary(mart_customer_segments: DataFrame) -> DataFrame:
    """Customers, total and mean spend per segment of the customer value mart."""
    return mart_customer_segments.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_decimal_sum(F.col("total_spent")).alias("total_revenue"),
        exact_decimal_mean(F.col("total_spent")).alias("avg_spent"),
    )


def clv_bucket_distribution(mart_customer_segments: DataFrame) -> DataFrame:
    """Customers and spend per region and lifetime-value bucket (NULL bucket included)."""
    return mart_customer_segments.groupBy("region", "clv_bucket").agg(
        F.count(F.lit(1)).alias("customers"),
        exact_decimal_sum(F.col("total_spent")).alias("total_spent"),
    )


def slicer_options(fact: DataFrame) -> DataFrame:
    """Values offered by the year, region and category slicers, with display position."""
    # The combinations are few, so the fact is read once and only they are taken apart.
    combinations = fact.select("order_year", "region", "category").distinct()
    found = F.array(
        F.struct(F.lit("year").alias("kind"), F.col("order_year").cast("string").alias("value"), (-F.col("order_year")).alias("_num")),
        *(F.struct(F.lit(c).alias("kind"), F.col(c).alias("value"), F.lit(None).cast("int").alias("_num")) for c in ("region", "category")),
    )
    options = combinations.select(F.inline(found)).filter(F.col("value").isNotNull()).distinct()
    w = Window.partitionBy("kind").orderBy(F.col("_num").asc_nulls_last(), F.col("value"))
    return options.select("kind", "value", F.row_number().over(w).cast("int").alias("position"))


def top_categories(fact: DataFrame, year=None, region=None, category=None, k: int = TOP_CATEGORIES) -> DataFrame:
    """The ``k`` categories with the most sliced revenue; ties by category."""
    rows = non_null(sliced(fact, year, region, category), "category")
    agg = rows.groupBy("category").agg(F.coalesce(F.sum(units(F.col("net_revenue"))), _zero_units()).alias("_u"))
    best = top_k(agg, k, [F.col("_u").desc(), F.col("category").asc()])
    return best.select("category", total_from_units(F.col("_u")).alias("revenue"), "position")


def top_categories_per_region(fact: DataFrame, k: int = TOP_CATEGORIES) -> DataFrame:
    """Top ``k`` categories by completed revenue within each region and over all regions
    (region NULL)."""
    rows = non_null(completed(fact), "category")
    per = rows.groupingSets([["region", "category"], ["category"]], "region", "category").agg(
        F.coalesce(F.sum(units(F.col("net_revenue"))), _zero_units()).alias("_u"),
        F.grouping("region").alias("_all"),
    )
    # A real NULL region only counts under All.
    per = per.filter((F.col("_all") == 1) | F.col("region").isNotNull())
    best = top_k_per_group(per, ["region", "_all"], k, [F.col("_u").desc(), F.col("category").asc()])
    return best.select("region", "category", total_from_units(F.col("_u")).alias("revenue"), "position")


def status_mix_by_region_category(fact: DataFrame) -> DataFrame:
    """Order counts per status within each region and category, with their share."""
    rows = non_null(fact, "region", "category")
    agg = rows.groupBy("region", "category", "status").agg(F.count(F.lit(1)).alias("order_count"))
    total = F.sum("order_count").over(Window.partitionBy("region", "category"))
    return agg.withColumn("share", F.col("order_count") / total)


def weekend_revenue_split(fact: DataFrame, year=None, region=None, category=None) -> DataFrame:
    """Sliced orders, revenue and mean order value on weekends against weekdays."""
    return sliced(fact, year, region, category).groupBy("is_weekend").agg(
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("net_revenue")).alias("revenue"),
        money_mean(F.col("net_revenue")).alias("avg_order_value"),
    )


def top_products(mart_product_performance: DataFrame, k: int = TOP_PRODUCTS) -> DataFrame:
    """The ``k`` products with the highest revenue in the product mart; ignores slicers."""
    order = [F.col("total_revenue").desc(), F.col("product_id"), F.col("category"), F.col("brand")]
    best = top_k(mart_product_performance, k, order)
    return best.select(
        "product_id", "category", "brand", "total_orders", "total_revenue", "profit_margin_pct", "position"
    )


def top_products_labels(top: DataFrame) -> DataFrame:
    """Display labels of the top-products table."""
    return top.select(
        "position",
        "product_id",
        labels.rupees(F.col("total_revenue")).alias("revenue_label"),
        labels.percent(F.col("profit_margin_pct")).alias("margin_label"),
    )


def kpi_labels(fact: DataFrame, year=None, region=None, category=None) -> DataFrame:
    """Labels of the five headline tiles, from one pass over the fact: the sliced
    figures and the unsliced cancellation rate."""
    match = (F.col("status") == COMPLETED) & slicer_condition(year, region, category)
    net = F.when(match, F.col("net_revenue"))
    agg = fact.agg(
        F.count_if(match).alias("orders"),
        F.coalesce(F.sum(units(net)), _zero_units()).alias("_u"),
        F.count(units(net)).alias("_n"),
        F.count_distinct(F.when(match, F.col("customer_id"))).alias("customers"),
        F.count_if(F.col("status") == CANCELLED).alias("cancelled"),
        F.count(F.lit(1)).alias("all_orders"),
    )
    rate = F.try_divide(F.col("cancelled").cast("double"), F.col("all_orders").cast("double")) * 100
    return agg.select(
        labels.count_label(F.col("orders")).alias("orders_label"),
        labels.rupees_millions(total_from_units(F.col("_u"))).alias("revenue_label"),
        labels.rupees(mean_from_units(F.col("_u"), F.col("_n"))).alias("aov_label"),
        labels.count_label(F.col("customers")).alias("customers_label"),
        labels.percent(rate).alias("cancellation_label"),
    )


def kpi_all_slices(fact: DataFrame) -> DataFrame:
    """Headline figures for every (year, region, category) slicer setting, All included,
    in one grouping-sets pass.  A NULL attribute counts only under All."""
    rows = completed(fact)
    agg = rows.cube("order_year", "region", "category").agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum(F.col("net_revenue")).alias("total_revenue"),
        money_mean(F.col("net_revenue")).alias("avg_order_value"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.grouping("order_year").alias("_gy"),
        F.grouping("region").alias("_gr"),
        F.grouping("category").alias("_gc"),
    )
    real = (
        ((F.col("_gy") == 1) | F.col("order_year").isNotNull())
        & ((F.col("_gr") == 1) | F.col("region").isNotNull())
        & ((F.col("_gc") == 1) | F.col("category").isNotNull())
    )
    return agg.filter(real).select(
        F.col("order_year").alias("year"), "region", "category", "total_orders", "total_revenue",
        "avg_order_value", "unique_customers",
    )


def monthly_trend_all_slices(fact: DataFrame) -> DataFrame:
    """Monthly trend for every (region, category) slicer setting, All included."""
    rows = non_null(completed(fact), "order_year", "order_month")
    ym = ["order_year", "order_month"]
    sets = [ym + ["region", "category"], ym + ["region"], ym + ["category"], ym]
    agg = rows.groupingSets(sets, "order_year", "order_month", "region", "category").agg(
        money_sum(F.col("net_revenue")).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
        F.grouping("region").alias("_gr"),
        F.grouping("category").alias("_gc"),
    )
    real = ((F.col("_gr") == 1) | F.col("region").isNotNull()) & ((F.col("_gc") == 1) | F.col("category").isNotNull())
    return agg.filter(real).select(
        "region", "category", "order_year", "order_month",
        _period(F.col("order_year"), F.col("order_month")).alias("period"), "revenue", "orders",
    )


def dashboard_panels(
    fact: DataFrame,
    mart_customer_segments: DataFrame,
    mart_product_performance: DataFrame,
    year=None,
    region=None,
    category=None,
) -> DataFrame:
    """Every dashboard panel for one slicer setting as one long table.

    Columns: panel, item (the row's label within the panel: a period, region,
    category, status, payment method, product or segment), position (display
    order), metric and value.  The panels are one union, so a single job computes
    them and exchanges over the same fact plan are reused.
    """

    def long(df: DataFrame, panel: str, item: Column, position: Column, metrics: list[str]) -> DataFrame:
        stacked = F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
        )
        return df.select(
            F.lit(panel).alias("panel"), item.cast("string").alias("item"), position.cast("int").alias("position"),
            stacked.alias("_m"),
        ).select("panel", "item", "position", "_m.metric", "_m.value")

    s = dict(year=year, region=region, category=category)
    kpis = headline_kpis(fact, **s)
    cancel = cancellation_rate(fact)
    trend = monthly_trend(fact, **s)
    regions = revenue_by_region(fact, **s)
    cats = top_categories(fact, **s)
    status = status_distribution(fact)
    pay = payment_split(fact, **s)
    prods = top_products(mart_product_performance)
    segs = segment_summary(mart_customer_segments)
    one = F.lit(1)
    parts = [
        long(kpis, "headline", F.lit(None), one, ["total_orders", "total_revenue", "avg_order_value", "unique_customers"]),
        long(cancel, "cancellation", F.lit(None), one, ["cancelled_orders", "total_orders", "cancellation_rate"]),
        long(trend, "monthly_trend", F.col("period"),
             F.row_number().over(Window.orderBy("order_year", "order_month")), ["revenue", "orders"]),
        long(regions, "revenue_by_region", F.col("region"),
             F.row_number().over(Window.orderBy("region")), ["revenue", "share"]),
        long(cats, "top_categories", F.col("category"), F.col("position"), ["revenue"]),
        long(status, "status_distribution", F.col("status"),
             F.row_number().over(Window.orderBy("status")), ["order_count"]),
        long(pay, "payment_split", F.col("payment_method"),
             F.row_number().over(Window.orderBy("payment_method")), ["revenue"]),
        long(prods, "top_products", F.col("product_id"), F.col("position"),
             ["total_orders", "total_revenue", "profit_margin_pct"]),
        long(segs, "segment_summary", F.col("segment"),
             F.row_number().over(Window.orderBy("segment")), ["customers", "total_revenue", "avg_spent"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _analytics_sql() -> dict[str, str]:
    from orderstar.functions.money import sql_money_mean as mean
    from orderstar.functions.money import sql_money_sum as total
    from orderstar.functions.money import sql_units
    from orderstar.operators.marts import MARTS_CTES_SQL as W

    done = "status = 'completed'"
    u = sql_units("net_revenue")
    cents = "(CAST({x} AS DOUBLE) / 100.0)"
    from orderstar.functions.money import sql_half_even_div

    def rounded(units_expr: str) -> str:
        return cents.format(x=sql_half_even_div(units_expr, "100"))

    return {
        "run_metrics": W + f"""
SELECT count(*) AS total_orders, count(*) FILTER (WHERE {done}) AS completed_orders,
  {total(f"CASE WHEN {done} THEN net_revenue END")} AS completed_revenue,
  {mean(f"CASE WHEN {done} THEN net_revenue END")} AS avg_order_value,
  count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
FROM fact_orders""",
        "headline_kpis": W + f"""
SELECT count(*) AS total_orders, {total('net_revenue')} AS total_revenue, {mean('net_revenue')} AS avg_order_value,
  count(DISTINCT customer_id) AS unique_customers
FROM fact_orders WHERE {done}""",
        "cancellation_rate": W + """
SELECT count(*) FILTER (WHERE status = 'cancelled') AS cancelled_orders, count(*) AS total_orders,
  CAST(count(*) FILTER (WHERE status = 'cancelled') AS DOUBLE) / nullif(count(*), 0) * 100 AS cancellation_rate
FROM fact_orders""",
        "monthly_trend": W + f"""
SELECT order_year, order_month, CAST(order_year AS VARCHAR) || '-' || lpad(CAST(order_month AS VARCHAR), 2, '0')
  AS period, {total('net_revenue')} AS revenue, count(*) AS orders
FROM fact_orders WHERE {done} AND order_year IS NOT NULL AND order_month IS NOT NULL
GROUP BY order_year, order_month""",
        "revenue_by_region": W + f""",
r AS (SELECT region, coalesce(sum({u}), 0) AS u FROM fact_orders WHERE {done} AND region IS NOT NULL GROUP BY region)
SELECT region, {rounded('u')} AS revenue,
  CASE WHEN sum(u) OVER () != 0 THEN CAST(u AS DOUBLE) / CAST(sum(u) OVER () AS DOUBLE) END AS share FROM r""",
        "status_distribution": W + """
SELECT status, count(order_id) AS order_count FROM fact_orders GROUP BY status""",
        "payment_split": W + f"""
SELECT payment_method, {total('net_revenue')} AS revenue FROM fact_orders
WHERE {done} AND payment_method IS NOT NULL GROUP BY payment_method""",
        "segment_summary": W + """
SELECT segment, count(*) AS customers, CAST(sum(CAST(total_spent AS DECIMAL(18,2))) AS DOUBLE) AS total_revenue,
  CAST(sum(CAST(total_spent AS DECIMAL(18,2))) AS DOUBLE) / count(*) AS avg_spent
FROM mart_customer_segments GROUP BY segment""",
        "clv_bucket_distribution": W + """
SELECT region, clv_bucket, count(*) AS customers, CAST(sum(CAST(total_spent AS DECIMAL(18,2))) AS DOUBLE) AS total_spent
FROM mart_customer_segments GROUP BY region, clv_bucket""",
        "slicer_options": W + """,
o AS (
  SELECT DISTINCT 'year' AS kind, CAST(order_year AS VARCHAR) AS value, -order_year AS num FROM fact_orders
    WHERE order_year IS NOT NULL
  UNION SELECT DISTINCT 'region', region, NULL FROM fact_orders WHERE region IS NOT NULL
  UNION SELECT DISTINCT 'category', category, NULL FROM fact_orders WHERE category IS NOT NULL)
SELECT kind, value, CAST(row_number() OVER (PARTITION BY kind ORDER BY num NULLS LAST, value COLLATE "C")
  AS INTEGER) AS position FROM o""",
        "top_categories": W + f""",
c AS (SELECT category, coalesce(sum({u}), 0) AS u FROM fact_orders WHERE {done} AND category IS NOT NULL
      GROUP BY category)
SELECT category, {rounded('u')} AS revenue,
  CAST(row_number() OVER (ORDER BY u DESC, category COLLATE "C") AS INTEGER) AS position
FROM c ORDER BY u DESC, category COLLATE "C" LIMIT 8""",
        "top_products": W + """
SELECT product_id, category, brand, total_orders, total_revenue, profit_margin_pct,
  CAST(row_number() OVER (ORDER BY total_revenue DESC, product_id COLLATE "C", category COLLATE "C",
    brand COLLATE "C") AS INTEGER) AS position
FROM mart_product_performance
ORDER BY total_revenue DESC, product_id COLLATE "C", category COLLATE "C", brand COLLATE "C" LIMIT 10""",
        "kpi_all_slices": W + f""",
g AS (
  SELECT order_year AS year, region, category, count(*) AS total_orders, {total('net_revenue')} AS total_revenue,
    {mean('net_revenue')} AS avg_order_value, count(DISTINCT customer_id) AS unique_customers,
    GROUPING(order_year) AS gy, GROUPING(region) AS gr, GROUPING(category) AS gc
  FROM fact_orders WHERE {done} GROUP BY CUBE (order_year, region, category))
SELECT year, region, category, total_orders, total_revenue, avg_order_value, unique_customers FROM g
WHERE (gy = 1 OR year IS NOT NULL) AND (gr = 1 OR region IS NOT NULL) AND (gc = 1 OR category IS NOT NULL)""",
        "monthly_trend_all_slices": W + f""",
g AS (
  SELECT region, category, order_year, order_month, {total('net_revenue')} AS revenue, count(*) AS orders,
    GROUPING(region) AS gr, GROUPING(category) AS gc
  FROM fact_orders WHERE {done} AND order_year IS NOT NULL AND order_month IS NOT NULL
  GROUP BY GROUPING SETS ((order_year, order_month, region, category), (order_year, order_month, region),
                          (order_year, order_month, category), (order_year, order_month)))
SELECT region, category, order_year, order_month,
  CAST(order_year AS VARCHAR) || '-' || lpad(CAST(order_month AS VARCHAR), 2, '0') AS period, revenue, orders
FROM g WHERE (gr = 1 OR region IS NOT NULL) AND (gc = 1 OR category IS NOT NULL)""",
        "top_categories_per_region": W + f""",
g AS (
  SELECT region, category, coalesce(sum({u}), 0) AS u, GROUPING(region) AS ga FROM fact_orders
  WHERE {done} AND category IS NOT NULL GROUP BY GROUPING SETS ((region, category), (category))),
r AS (SELECT *, row_number() OVER (PARTITION BY region, ga ORDER BY u DESC, category COLLATE "C") AS position
      FROM g WHERE ga = 1 OR region IS NOT NULL)
SELECT region, category, {rounded('u')} AS revenue, CAST(position AS INTEGER) AS position FROM r
WHERE position <= 8""",
        "status_mix_by_region_category": W + """
SELECT region, category, status, count(*) AS order_count,
  count(*) / sum(count(*)) OVER (PARTITION BY region, category) AS share
FROM fact_orders WHERE region IS NOT NULL AND category IS NOT NULL GROUP BY region, category, status""",
        "weekend_revenue_split": W + f"""
SELECT is_weekend, count(*) AS orders, {total('net_revenue')} AS revenue, {mean('net_revenue')} AS avg_order_value
FROM fact_orders WHERE {done} GROUP BY is_weekend""",
        "unmatched_order_keys": W + """,
uc AS (SELECT f.customer_id AS id, f.status, c.customer_id IS NULL AND f.customer_id IS NOT NULL AS unknown
       FROM fact_orders f LEFT JOIN (SELECT DISTINCT customer_id FROM stg_customers) c
       ON f.customer_id = c.customer_id),
up AS (SELECT f.product_id AS id, f.status, p.product_id IS NULL AND f.product_id IS NOT NULL AS unknown
       FROM fact_orders f LEFT JOIN (SELECT DISTINCT product_id FROM stg_products) p
       ON f.product_id = p.product_id)
SELECT 'customer' AS dimension, count(*) FILTER (WHERE id IS NULL) AS null_key_orders,
  count(*) FILTER (WHERE unknown) AS unknown_key_orders, count(DISTINCT CASE WHEN unknown THEN id END) AS unknown_keys,
  count(*) FILTER (WHERE unknown AND status = 'completed') AS completed_unknown_orders FROM uc
UNION ALL
SELECT 'product', count(*) FILTER (WHERE id IS NULL), count(*) FILTER (WHERE unknown),
  count(DISTINCT CASE WHEN unknown THEN id END), count(*) FILTER (WHERE unknown AND status = 'completed') FROM up""",
        "orders_outside_calendar": W + """,
r AS (SELECT CASE WHEN date_id IS NULL THEN 'null_date' WHEN date_id < 20220101 THEN 'before_calendar'
                  WHEN date_id > 20241231 THEN 'after_calendar' END AS reason, status FROM fact_orders),
k AS (SELECT * FROM (VALUES ('null_date'), ('before_calendar'), ('after_calendar')) t(reason))
SELECT k.reason, count(r.reason) AS order_count, count(r.reason) FILTER (WHERE r.status = 'completed')
  AS completed_count
FROM k LEFT JOIN r ON k.reason = r.reason GROUP BY k.reason""",
        "late_arrival_profile": W + """,
l AS (SELECT order_year, order_month,
        CAST(CAST(created_at AT TIME ZONE 'UTC' AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS lag
      FROM stg_orders WHERE order_date IS NOT NULL)
SELECT order_year, order_month, count(*) AS orders, count(*) FILTER (WHERE lag > 30) AS late_orders,
  CAST(max(lag) AS INTEGER) AS max_lag_days, count(*) FILTER (WHERE lag > 30) / count(*) AS late_share
FROM l GROUP BY order_year, order_month""",
        "dedup_audit": """
SELECT 'shop_orders' AS table_name, count(*) AS row_count,
  count(DISTINCT order_id) + max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS distinct_keys,
  count(*) - count(DISTINCT order_id) - max(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END) AS duplicates_removed
FROM shop_orders
UNION ALL
SELECT 'shop_customers', count(*),
  count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END),
  count(*) - count(DISTINCT customer_id) - max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
FROM shop_customers
UNION ALL
SELECT 'shop_products', count(*),
  count(DISTINCT product_id) + max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END),
  count(*) - count(DISTINCT product_id) - max(CASE WHEN product_id IS NULL THEN 1 ELSE 0 END)
FROM shop_products""",
    }


# What the dashboard queries return without slicers, as DuckDB SQL over the raw tables.
ANALYTICS_SQL = _analytics_sql()
