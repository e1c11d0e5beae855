"""Forecasts of product demand, and products to recommend to each customer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.operators.marts import completed, non_null

HORIZON_MONTHS = 6
RECOMMENDED = 10


def _month(day: Column) -> Column:
    return F.trunc(day.cast("date"), "month")


def demand_forecast(fact: DataFrame, dim_products: DataFrame, cutoff: str) -> DataFrame:
    """Units of each product predicted for the six months from ``cutoff``, beside those sold.

    A product keeps its mean monthly sales, moved by the season: the share of a calendar
    month in the sales of all products before the cutoff.  Single products sell too few
    units for a season of their own.  Months that history doesn't cover count as average.
    Products without a sale before the cutoff get no forecast.
    """
    day = F.lit(cutoff).cast("date")
    sales = non_null(completed(fact), "order_date", "product_id").select(
        "product_id", F.col("order_date").cast("date").alias("day"), _month(F.col("order_date")).alias("month"), "quantity"
    )
    # One row per product and month, from which everything below follows.
    monthly = sales.groupBy("product_id", "month", (F.col("day") < day).alias("past")).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    monthly = monthly.join(dim_products.select("product_id", F.col("category")), "product_id")
    totals = monthly.filter("past").groupBy("month").agg(F.sum("units").alias("units"))
    seasons = totals.groupBy(F.month("month").alias("of_year")).agg(F.avg("units").alias("level"), F.count(F.lit(1)).alias("months"))
    # One row: at most twelve levels, and what they add up to over the months of history.
    season = seasons.agg(
        F.map_from_entries(F.collect_list(F.struct("of_year", "level"))).alias("levels"),
        F.sum(F.col("level") * F.col("months")).alias("total"),
        (F.sum(F.col("level") * F.col("months")) / F.sum("months")).alias("mean"),
    )
    levels, total, mean = (season.select(c).scalar() for c in ("levels", "total", "mean"))

    ahead = F.array(*(F.add_months(_month(day), i) for i in range(HORIZON_MONTHS)))
    sold = F.map_from_entries(F.collect_list(F.when(~F.col("past") & F.array_contains(ahead, F.col("month")), F.struct("month", "units"))))
    history = F.sum(F.when(F.col("past"), F.col("units"))).alias("history")
    known = monthly.groupBy("product_id", "category").agg(history, sold.alias("sold")).filter("history IS NOT NULL")
    rows = known.select("product_id", "category", "history", "sold", levels.alias("levels"), F.explode(ahead).alias("month"))
    level = F.coalesce(F.try_element_at("levels", F.month("month")), mean)
    predicted = F.greatest(F.coalesce(F.try_divide(F.col("history") * level, total), F.lit(0.0)), F.lit(0.0))
    actual = F.coalesce(F.try_element_at("sold", F.col("month")), F.lit(0)).cast("long")
    return rows.select("product_id", "month", "category", predicted.alias("predicted_units"), actual.alias("actual_units"))


def popularity_ranks(bought: DataFrame) -> DataFrame:
    """(product_id, place): products from 1 on by falling number of customers, then by id.

    ``bought`` holds each customer's products once.  Offsets are summed over the different
    numbers of customers, which are few; products are only ordered among equals.
    """
    counted = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("customers"))
    sizes = counted.groupBy("customers").agg(F.count(F.lit(1)).alias("products"))
    before = F.sum("products").over(Window.orderBy(F.col("customers").desc())) - F.col("products")
    place = F.row_number().over(Window.partitionBy("customers").orderBy("product_id")) + F.col("before")
    return counted.join(sizes.select("customers", before.alias("before")), "customers").select("product_id", place.cast("long").alias("place"))


def recommendations(fact: DataFrame, dim_products: DataFrame, cutoff: str, k: int = RECOMMENDED) -> DataFrame:
    """The ``k`` most popular products that each customer hadn't bought before ``cutoff``, and whether they did in the half-year after.

    Products are numbered by popularity.  A customer's purchases, in that order, leave gaps,
    and the first ``k`` numbers in the gaps are the products to recommend.  So customers meet
    no product but those, whatever the size of the catalogue, and a customer who bought
    nearly everything is sorted on disk if need be.
    """
    day, on = F.lit(cutoff).cast("date"), F.col("order_date").cast("date")
    sales = non_null(completed(fact), "customer_id", "order_date", "product_id").join(dim_products.select("product_id"), "product_id", "left_semi")
    bought = sales.filter(on < day).select("customer_id", "product_id").distinct()
    places = popularity_ranks(bought)
    n_products = places.agg(F.count(F.lit(1))).scalar()

    taken = bought.join(places, "product_id").select("customer_id", "place")
    start = taken.select("customer_id", F.lit(0).cast("long").alias("place")).distinct()
    w = Window.partitionBy("customer_id").orderBy("place")
    gaps = taken.unionByName(start).select(
        "customer_id", "place", (F.row_number().over(w) - 1).alias("bought"), F.lead("place").over(w).alias("next")
    )
    gaps = gaps.withColumn("until", F.least(F.coalesce(F.col("next") - 1, n_products), F.col("bought") + k))
    free = gaps.filter("place < until").select("customer_id", "bought", F.explode(F.sequence(F.col("place") + 1, F.col("until"))).alias("place"))
    offered = free.join(places, "place").select("customer_id", (F.col("place") - F.col("bought")).cast("int").alias("position"), "product_id")
    later = sales.filter((on >= day) & (on < F.add_months(day, HORIZON_MONTHS))).select("customer_id", "product_id").distinct()
    found = offered.join(later.withColumn("later", F.lit(True)), ["customer_id", "product_id"], "left")
    return found.select("customer_id", "position", "product_id", F.coalesce("later", F.lit(False)).alias("bought_later"))
