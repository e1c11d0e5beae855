"""Customer behaviour over completed orders: retention, products bought together, spend forecast, groups of buyers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.money import money_sum, sum_units, total_from_units
from orderstar.operators.marts import completed, non_null
from orderstar.operators.ranking import share_below

AFFINITY_MIN_SHARE = "0.01"
HORIZON_MONTHS = 6
PURCHASE_GROUPS = 5
SEEDS = 20
PURCHASE_SCORES = ("recency_score", "orders_score", "spend_score")
FORECAST_FEATURES = ("spend", "recent_spend", "orders", "recent_orders", "mean_order")


def cohort_retention(fact: DataFrame) -> DataFrame:
    """Per month of first order and month since: customers who ordered again, and their spend.

    Orders are first summed per customer and month, so a customer with many orders is
    a few rows.  Everyone in a cohort is active in its first month, which gives its size.
    """
    rows = non_null(completed(fact), "customer_id", "order_date")
    month = F.trunc(F.col("order_date").cast("date"), "month").alias("month")
    monthly = rows.groupBy("customer_id", month).agg(sum_units(F.col("net_revenue")).alias("units"))
    cohort = F.min("month").over(Window.partitionBy("customer_id")).alias("cohort_month")
    active = monthly.select("month", "units", cohort).groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("active_customers"), F.sum("units").alias("units")
    )
    size = F.max(F.when(F.col("month") == F.col("cohort_month"), F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return active.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        size.alias("cohort_customers"),
        "active_customers",
        (F.col("active_customers") / size).alias("retention"),
        total_from_units(F.coalesce("units", F.lit(0)).cast("decimal(38,0)")).alias("revenue"),
    )


def product_affinity(fact: DataFrame, min_share: str = AFFINITY_MIN_SHARE) -> DataFrame:
    """Pairs of products bought by the same customers, each product by at least ``min_share`` of all customers.

    ``lift`` is how many times more customers bought both than if purchases were
    independent.  Only frequent products are paired, which bounds a customer's pairs
    however much they order.
    """
    bought = non_null(completed(fact), "customer_id", "product_id").select("customer_id", "product_id").distinct()
    total = bought.agg(F.count_distinct("customer_id").alias("n"))
    counted = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    # An exact decimal, so that a product at precisely the share counts.
    frequent = counted.filter(F.col("customers") >= F.lit(min_share).cast("decimal(10,9)") * total.scalar())
    sides = [
        bought.join(frequent, "product_id").select("customer_id", F.col("product_id").alias(f"product_{s}"), F.col("customers").alias(f"customers_{s}"))
        for s in "ab"
    ]
    pairs = sides[0].join(sides[1], "customer_id").filter("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b", "customers_a", "customers_b").agg(F.count(F.lit(1)).alias("customers_both"))
    chance = F.col("customers_a").cast("double") * F.col("customers_b")
    return both.withColumn("lift", F.col("customers_both") * total.scalar() / chance)


def _before(cutoff: Column, months: int) -> Column:
    return F.add_months(cutoff, -months)


def spend_history(orders: DataFrame, cutoff: Column) -> DataFrame:
    """Per customer with an order before ``cutoff``: what they ordered before it, and ``actual_spend`` in the half-year from it."""
    day, net = F.col("order_date").cast("date"), F.coalesce(F.nanvl("net_revenue", F.lit(0.0)), F.lit(0.0))
    past, recent = day < cutoff, (day < cutoff) & (day >= _before(cutoff, HORIZON_MONTHS))
    coming = (day >= cutoff) & (day < F.add_months(cutoff, HORIZON_MONTHS))
    count = F.count_if(past).cast("double")
    return orders.groupBy("customer_id").agg(
        F.sum(F.when(past, net).otherwise(0.0)).alias("spend"),
        F.sum(F.when(recent, net).otherwise(0.0)).alias("recent_spend"),
        count.alias("orders"),
        F.count_if(recent).cast("double").alias("recent_orders"),
        (F.sum(F.when(past, net).otherwise(0.0)) / F.greatest(count, F.lit(1.0))).alias("mean_order"),
        money_sum(F.when(coming, F.col("net_revenue"))).alias("actual_spend"),
    ).filter("orders > 0")


def spend_forecast(fact: DataFrame, cutoff: str) -> DataFrame:
    """Each earlier customer's predicted spend in the half-year from ``cutoff``, beside what they did spend.

    A ridge regression learns from the half-year before the cutoff how spend follows
    from the orders before that, so no later order touches a prediction.  Without
    customers old enough to learn from, the last half-year's spend is the forecast.
    """
    orders = non_null(completed(fact), "customer_id", "order_date").select("customer_id", "order_date", "net_revenue")
    day = F.lit(cutoff).cast("date")
    vector = VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features")
    known = vector.transform(spend_history(orders.filter(F.col("order_date").cast("date") < day), _before(day, HORIZON_MONTHS)))
    now = vector.transform(spend_history(orders, day))
    if known.isEmpty():
        return now.select("customer_id", F.col("recent_spend").alias("predicted_spend"), "actual_spend")
    model = LinearRegression(labelCol="actual_spend", predictionCol="predicted_spend", regParam=0.1, solver="normal").fit(known)
    return model.transform(now).select("customer_id", "predicted_spend", "actual_spend")


def purchase_scores(fact: DataFrame) -> DataFrame:
    """Each customer's last order, orders and spend, and the share of customers with less of each."""
    rows = non_null(completed(fact), "customer_id", "order_date")
    bought = rows.groupBy("customer_id").agg(
        F.max(F.col("order_date").cast("date")).alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        money_sum(F.col("net_revenue")).alias("spend"),
    )
    out = bought.withColumn("_day", F.unix_date("last_order"))
    for value, score in zip(("_day", "orders", "spend"), PURCHASE_SCORES, strict=True):
        out = share_below(out, value, score)
    return out.drop("_day")


def purchase_groups(scores: DataFrame, k: int = PURCHASE_GROUPS) -> DataFrame:
    """``scores`` with ``group_id``, 1 to ``k``: customers alike in recency, orders and spend, by k-means.

    ``scores`` is read once per iteration, so it should be a stored table.  Customers are
    grouped by their different triples of scores, weighted by how many share them.  With no
    more than ``k`` different triples, each is a group.
    """
    triples = scores.groupBy(*PURCHASE_SCORES).agg(F.count(F.lit(1)).alias("customers"))
    few = triples.limit(k + 1).collect()
    if len(few) <= k:
        number = F.lit(None).cast("int")
        for i, t in enumerate(sorted(few), 1):
            same = [F.col(c) == t[c] for c in PURCHASE_SCORES]
            number = F.when(same[0] & same[1] & same[2], i).otherwise(number)
        return scores.withColumn("group_id", number)
    vector = VectorAssembler(inputCols=list(PURCHASE_SCORES), outputCol="_scores")
    means = KMeans(k=k, featuresCol="_scores", predictionCol="_group", weightCol="customers", initSteps=5, maxIter=200, tol=1e-5)
    points = vector.transform(triples)
    for seed in range(SEEDS):  # with hardly more triples than groups, a start may miss some groups
        model = means.setSeed(seed).fit(points)
        if len(model.clusterCenters()) == k and min(model.summary.clusterSizes) > 0:
            break
    return model.transform(vector.transform(scores)).withColumn("group_id", F.col("_group") + 1).drop("_scores", "_group")
