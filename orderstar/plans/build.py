"""Lazy composition of the whole star build from the raw tables.

But for ``stored``, nothing here runs a Spark job: each property is a DataFrame plan, shared by the
marts and reports that need it, so Catalyst sees the chain from the raw scans to
the final aggregate and prunes columns and pushes filters all the way down.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.operators import marts, staging, star
from orderstar.schemas import CALENDAR_END, CALENDAR_START, CUSTOMERS, FACT_ORDERS_COLUMNS, LOAD_TIME, ORDERS, PRODUCTS
from orderstar.sources.layers import STAGING, Warehouse
from orderstar.sources.raw import read_raw


class StarBuild:
    """Staging, dimension, fact and mart plans over three raw tables."""

    def __init__(
        self,
        spark: SparkSession,
        orders: DataFrame,
        customers: DataFrame,
        products: DataFrame,
        calendar: tuple[str, str] = (CALENDAR_START, CALENDAR_END),
        first_orders: DataFrame | None = None,
    ):
        """``first_orders``, when given, are the already deduplicated raw orders
        (see ``staging.first_order_copies``) and replace deduplicating ``orders``."""
        self.spark = spark
        self.orders = orders
        self._first_orders = first_orders
        self.customers = customers
        self.products = products
        self.calendar = calendar

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "StarBuild":
        raw = read_raw(spark, folder)
        return cls(spark, raw[ORDERS], raw[CUSTOMERS], raw[PRODUCTS])

    @cached_property
    def first_orders(self) -> DataFrame:
        if self._first_orders is not None:
            return self._first_orders
        return staging.first_order_copies(self.orders)

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.clean_orders(self.first_orders)

    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.customers)

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.products)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return star.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return star.dim_products(self.stg_products)

    @cached_property
    def dim_date(self) -> DataFrame:
        return star.dim_date(self.spark, *self.calendar)

    @cached_property
    def fact_orders(self) -> DataFrame:
        return star.fact_orders(self.stg_orders, self.stg_customers, self.stg_products)

    @cached_property
    def fact_orders_discount_once(self) -> DataFrame:
        return star.fact_orders(self.stg_orders, self.stg_customers, self.stg_products, discount_once=True)

    @cached_property
    def order_measures(self) -> DataFrame:
        """The fact without dimension columns and costs, for reports that use none."""
        return star.fact_orders(self.stg_orders, None, None)

    @cached_property
    def mart_monthly_revenue(self) -> DataFrame:
        return marts.mart_monthly_revenue(self.fact_orders)

    @cached_property
    def mart_customer_segments(self) -> DataFrame:
        return marts.mart_customer_segments(self.fact_orders)

    @cached_property
    def mart_product_performance(self) -> DataFrame:
        return marts.mart_product_performance(self.fact_orders)

    def stored(self, warehouse: Warehouse, *names: str) -> "StarBuild":
        """This build with the named tables written once and read back.

        For reports that use a table in several branches, each of which would
        otherwise deduplicate and join the raw tables again.
        """
        for name in names:
            warehouse.save(self.table(name), name, STAGING)
            setattr(self, name, warehouse.load(name, STAGING))
        return self

    def table(self, name: str) -> DataFrame:
        """A built table by name."""
        if name not in BUILT_TABLES:
            raise KeyError(name)
        return getattr(self, name)


class StarByLoadTime:
    """The star schema of the rows loaded before any given time, from one stored fact.

    Staging keeps the earliest record of each order, customer and product, so rows loaded later add
    keys and change none.  The fact over all rows, stored with the load times of each order, its
    customer and its product, is therefore the fact of any earlier time once what came later is
    left out.
    """

    CUSTOMER_COLUMNS = ("city", "region", "segment")
    PRODUCT_COLUMNS = ("category", "brand", "cogs", "gross_profit")

    def __init__(self, build: StarBuild, warehouse: Warehouse):
        self.build = build
        customers = build.stg_customers.withColumnRenamed(LOAD_TIME, "customer_loaded_at")
        products = build.stg_products.withColumnRenamed(LOAD_TIME, "product_loaded_at")
        fact = star.fact_orders(build.stg_orders, customers, products, extra=(LOAD_TIME, "customer_loaded_at", "product_loaded_at"))
        warehouse.save(fact, "fact_orders", STAGING)
        self.fact = warehouse.load("fact_orders", STAGING)

    def before(self, time: Column | None) -> StarBuild:
        """The build over the rows loaded before ``time``, or over all rows."""
        b = self.build
        if time is None:
            early, fact = StarBuild(b.spark, b.orders, b.customers, b.products, b.calendar), self.fact
        else:
            loaded = F.col(LOAD_TIME) < time
            early = StarBuild(b.spark, *(df.where(loaded) for df in (b.orders, b.customers, b.products)), b.calendar)
            known = {c: F.col("customer_loaded_at") < time for c in self.CUSTOMER_COLUMNS}
            known |= {c: F.col("product_loaded_at") < time for c in self.PRODUCT_COLUMNS}
            fact = self.fact.where(loaded).withColumns({c: F.when(k, F.col(c)) for c, k in known.items()})
        early.fact_orders = fact.select(*FACT_ORDERS_COLUMNS)
        return early


# Tables the transform stage writes, in build order.
STAGING_TABLES = ("stg_orders", "stg_customers", "stg_products")
STAR_TABLES = ("dim_customers", "dim_products", "dim_date", "fact_orders")
MART_TABLES = ("mart_monthly_revenue", "mart_customer_segments", "mart_product_performance")
BUILT_TABLES = STAGING_TABLES + STAR_TABLES + MART_TABLES
# Tables published after the quality checks.
PUBLISHED_TABLES = STAR_TABLES + MART_TABLES
