"""Order stream: the first copy of every order across micro-batches, and the tables it feeds.

Raw order rows arrive as a file stream in any split into micro-batches.  The
copy of an order that counts is the one with the earliest ``created_at``, even
when a later-loaded copy arrived in an earlier batch.  A running aggregation keeps
each order's earliest copy and its number of raw rows (use the RocksDB state store
provider at scale) and passes on the orders that a batch touched.

``foreachBatch`` joins these to what earlier batches stored about the same orders
and writes signed change records to ``changes/batch=n``: +1 for an order's present
state, -1 for the state it replaces.  From that written copy it derives the additive
deltas of each table (``status``, ``rejections``, ``revenue``, ``revenue_customers``).
A replayed batch looks only at batches before it and overwrites its own folder, so
restarts from the checkpoint neither lose nor repeat rows, and readers take only
batch folders whose write committed.  Late rows need no special case: a delta lands
in the month of its order date whenever it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from orderstar.concurrent import run_together
from orderstar.functions.money import mean_from_units, total_from_units, units
from orderstar.operators import staging, star
from orderstar.operators.marts import completed, non_null
from orderstar.plans.upsert import load_date
from orderstar.schemas import MART_MONTHLY_REVENUE_COLUMNS, ORDERS, RAW_SCHEMAS, STG_ORDERS_COLUMNS
from orderstar.sources.layers import COMPRESSION, Warehouse

RAW = RAW_SCHEMAS[ORDERS]
# A first copy with ``seen``, the raw rows of its order so far.
COPY_COLUMNS = [*RAW.fieldNames(), "seen"]
CHANGE_SCHEMA = T.StructType([*RAW.fields, T.StructField("seen", T.LongType()), T.StructField("sign", T.IntegerType())])

# Type of the money deltas, in 1/10000 units.
DELTA_TYPE = "decimal(38,0)"

CHANGES, STATUS, REJECTIONS, REVENUE, REVENUE_CUSTOMERS = (
    "changes", "status", "rejections", "revenue", "revenue_customers",
)


def first_copies(raw_orders: DataFrame) -> DataFrame:
    """Each order's earliest copy and its number of raw rows (streaming or static input)."""
    rest = [c for c in RAW.fieldNames() if c not in ("order_id", "created_at")]
    earliest = F.min(F.struct("created_at", *rest)).alias("copy")
    counted = raw_orders.groupBy("order_id").agg(earliest, F.count(F.lit(1)).alias("seen"))
    return counted.select("order_id", "copy.*", "seen").select(*COPY_COLUMNS)


def latest_copies(changes: DataFrame) -> DataFrame:
    """The present first copy of every order: ``seen`` grows each time a batch touches the order."""
    stored = changes.filter(F.col("sign") == 1).groupBy("order_id")
    return stored.agg(F.max_by(F.struct(*COPY_COLUMNS), "seen").alias("copy")).select("copy.*")


def copy_changes(touched: DataFrame, earlier: DataFrame) -> DataFrame:
    """Signed changes that a batch's ``touched`` orders make to the ``earlier`` change records.

    The batch is read once, and earlier records are cut down to its orders before
    the latest of each is chosen.
    """
    copy = F.struct(*COPY_COLUMNS)
    now = touched.select("order_id", copy.alias("now"))
    stored = earlier.filter(F.col("sign") == 1).select(F.col("order_id").alias("stored_id"), copy.alias("before"))
    both = now.join(stored, F.col("order_id").eqNullSafe(F.col("stored_id")), "left").groupBy("order_id")
    both = both.agg(F.first("now").alias("now"), F.max_by("before", "before.seen").alias("before"))
    signed = F.array(
        F.struct(F.col("now").alias("copy"), F.lit(1).alias("sign")),
        F.struct(F.col("before").alias("copy"), F.lit(-1).alias("sign")),
    )
    return both.select(F.inline(signed)).filter(F.col("copy").isNotNull()).select("copy.*", "sign")


def status_deltas(changes: DataFrame) -> DataFrame:
    """Change in staged order count per status."""
    staged = staging.clean_orders(changes, extra=("sign",))
    return staged.groupBy("status").agg(F.sum("sign").cast("long").alias("d"))


def rejection_deltas(changes: DataFrame) -> DataFrame:
    """Change in rejected raw rows per reason: duplicates are every raw row that is
    not its order's first copy; a first copy may be rejected for its amount or status."""
    sign = F.col("sign")
    dup = changes.agg(F.sum(sign * (F.col("seen") - 1)).cast("long").alias("d")).select(F.lit(staging.DUPLICATE).alias("reason"), "d")
    copies = changes.withColumn("reason", staging.order_rejection(F.col("amount"), F.col("status")))
    first = copies.filter(F.col("reason").isNotNull()).groupBy("reason").agg(F.sum(sign).cast("long").alias("d"))
    return dup.unionByName(first)


def customer_revenue_deltas(changes: DataFrame, stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Change in each (month, region, customer)'s order count ``d``, for the distinct-customer
    count, and in its share of the monthly revenue mart's additive parts."""
    staged = staging.clean_orders(changes, extra=("sign",))
    fact = star.fact_orders(staged, stg_customers, stg_products, extra=("sign",))
    keys = ["order_year", "order_month", "region"]
    rows = fact.filter(
        (F.col("status") == "completed")
        & F.col("order_year").isNotNull() & F.col("order_month").isNotNull() & F.col("region").isNotNull()
    )
    s = F.col("sign")
    net, profit = units(F.col("net_revenue")), units(F.col("gross_profit"))
    return rows.groupBy(*keys, "customer_id").agg(
        F.sum(s).cast("long").alias("d"),
        F.coalesce(F.sum(net * s), F.lit(0)).cast(DELTA_TYPE).alias("d_net"),
        F.sum(F.when(net.isNotNull(), s).otherwise(0)).cast("long").alias("d_net_n"),
        F.coalesce(F.sum(profit * s), F.lit(0)).cast(DELTA_TYPE).alias("d_profit"),
    )


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders and globs as they are, a single
    file as a glob matching exactly that file (the source needs a folder or a glob)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if any(ch in path for ch in "*?[{") or not fs.exists(p) or fs.getFileStatus(p).isDirectory():
        return path
    parent, name = path.rstrip("/").rsplit("/", 1)
    return f"{parent}/[{name[0]}]{name[1:]}"


def _batch_dir(root: str, table: str, batch_id: int) -> str:
    return f"{root}/{table}/batch={batch_id:012d}"


def _committed(spark: SparkSession, root: str, table: str, prefix: str) -> list[tuple[int, str]]:
    """(id, folder) of the ``prefix=<id>`` folders of ``table`` whose write committed."""
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(f"{root}/{table}")
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for st in fs.listStatus(base):
        p = st.getPath()
        name = p.getName()
        if st.isDirectory() and name.startswith(prefix + "=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            out.append((int(name.split("=", 1)[1]), p.toString()))
    return sorted(out)


def committed(spark: SparkSession, root: str, table: str, before: float = float("inf")) -> list[str]:
    """Folders holding the content of ``table``: the newest compacted base, if any,
    and the committed batches after it.  Only batches below ``before`` count."""
    bases = [b for b in _committed(spark, root, table, "base") if b[0] < before]
    upto = bases[-1][0] if bases else -1
    batches = [p for i, p in _committed(spark, root, table, "batch") if upto < i < before]
    return ([bases[-1][1]] if bases else []) + batches


def _read(spark: SparkSession, root: str, table: str, schema: T.StructType, before: float = float("inf")) -> DataFrame:
    dirs = committed(spark, root, table, before)
    if not dirs:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*dirs)


_KEY_FIELDS = [
    T.StructField("order_year", T.IntegerType()), T.StructField("order_month", T.IntegerType()),
    T.StructField("region", T.StringType()),
]
_U = T.DecimalType(38, 0)
DELTA_SCHEMAS = {
    STATUS: T.StructType([T.StructField("status", T.StringType()), T.StructField("d", T.LongType())]),
    REJECTIONS: T.StructType([T.StructField("reason", T.StringType()), T.StructField("d", T.LongType())]),
    REVENUE: T.StructType(
        _KEY_FIELDS + [T.StructField("d_orders", T.LongType()), T.StructField("d_net", _U),
                       T.StructField("d_net_n", T.LongType()), T.StructField("d_profit", _U)]
    ),
    REVENUE_CUSTOMERS: T.StructType(
        _KEY_FIELDS + [T.StructField("customer_id", T.StringType()), T.StructField("d", T.LongType())]
    ),
}

# What a batch writes for ``revenue_customers``; readers of customers take the columns above.
SHARES_SCHEMA = T.StructType(
    [*DELTA_SCHEMAS[REVENUE_CUSTOMERS].fields, *(f for f in DELTA_SCHEMAS[REVENUE].fields if f.name in ("d_net", "d_net_n", "d_profit"))]
)

_DELTA_COLUMNS = {"d", "d_orders", "d_net", "d_net_n", "d_profit"}


def _fold(deltas: DataFrame, schema: T.StructType) -> DataFrame:
    """Sum additive deltas per key (every column that is not a delta)."""
    keys = [f.name for f in schema.fields if f.name not in _DELTA_COLUMNS]
    return deltas.groupBy(*keys).agg(
        *[F.sum(f.name).cast(f.dataType).alias(f.name) for f in schema.fields if f.name in _DELTA_COLUMNS]
    )


class OrderStream:
    """The order stream's outputs under one root folder."""

    def __init__(self, spark: SparkSession, root: str, stg_customers: DataFrame, stg_products: DataFrame):
        self.spark = spark
        self.root = root.rstrip("/")
        self._dims = Warehouse(spark, f"{self.root}/_dimensions")
        self._given = {"stg_customers": stg_customers, "stg_products": stg_products}

    def _dimension(self, name: str) -> DataFrame:
        """The staged dimension the stream joins, written once when the stream first
        starts: every batch, and every restart, reads the same table instead of
        deduplicating the raw dimension again."""
        if not self._dims.exists(name):
            self._dims.save(self._given[name], name)
        return self._dims.load(name)

    @property
    def stg_customers(self) -> DataFrame:
        return self._dimension("stg_customers")

    @property
    def stg_products(self) -> DataFrame:
        return self._dimension("stg_products")

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write the change records of one micro-batch, then the deltas derived from them."""
        path = _batch_dir(self.root, CHANGES, batch_id)
        if committed(self.spark, self.root, CHANGES, before=batch_id):
            made = copy_changes(batch, _read(self.spark, self.root, CHANGES, CHANGE_SCHEMA, before=batch_id))
        else:  # nothing that these copies could replace
            made = batch.select(*COPY_COLUMNS, F.lit(1).alias("sign"))
        made.write.mode("overwrite").option("compression", COMPRESSION).parquet(path)
        changes = self.spark.read.schema(CHANGE_SCHEMA).parquet(path)

        def write(table: str, deltas: DataFrame) -> str:
            out = _batch_dir(self.root, table, batch_id)
            deltas.write.mode("overwrite").parquet(out)
            return out

        def write_revenue() -> None:
            """The mart's parts are summed from the written customers' shares, so orders are joined once for both."""
            shares = write(REVENUE_CUSTOMERS, customer_revenue_deltas(changes, self._customers, self._products))
            parts = self.spark.read.schema(SHARES_SCHEMA).parquet(shares).withColumnRenamed("d", "d_orders")
            write(REVENUE, _fold(parts.drop("customer_id"), DELTA_SCHEMAS[REVENUE]))

        run_together([
            lambda: write(STATUS, status_deltas(changes)),
            lambda: write(REJECTIONS, rejection_deltas(changes)),
            write_revenue,
        ])

    def start(
        self, source: str, max_files_per_trigger: int | None = None, every: str | None = None
    ) -> StreamingQuery:
        """Stream the raw order files under ``source``.

        ``source`` is a folder of Parquet files, a glob, or one Parquet file.  By
        default the query processes what is there and stops (available-now); with
        ``every`` (such as ``"5 minutes"``) it keeps running on that interval.
        """
        # Files in nested folders count too (a table written by Spark is a folder).
        reader = self.spark.readStream.schema(RAW).option("recursiveFileLookup", "true")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        self._customers, self._products = self.stg_customers, self.stg_products
        copies = first_copies(reader.parquet(stream_source(self.spark, source)))
        writer = copies.writeStream.outputMode("update").foreachBatch(self.write_batch).option("checkpointLocation", self.checkpoint)
        writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
        return writer.start()

    def run(self, source: str, max_files_per_trigger: int | None = None) -> None:
        q = self.start(source, max_files_per_trigger)
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()

    # Readers of the current state.
    def changes(self) -> DataFrame:
        return _read(self.spark, self.root, CHANGES, CHANGE_SCHEMA)

    def staged_orders(self) -> DataFrame:
        """The staged orders table: staging rules on the first copy of every order."""
        copies = self.changes()
        if len(committed(self.spark, self.root, CHANGES)) > 1:  # a single batch or base has each order once
            copies = latest_copies(copies)
        return staging.clean_orders(copies).select(*STG_ORDERS_COLUMNS)

    def compact(self) -> None:
        """Fold every committed batch into a base version per table.

        Readers then read one folder per table plus the batches after it, instead of
        every batch since the stream started.  Earlier folders stay in place and are
        no longer read.  Safe while the stream runs: each table is folded up to its
        own newest committed batch, and later batches are read on top.
        """
        for table in (*DELTA_SCHEMAS, CHANGES):
            self._compact(table)

    def _compact(self, table: str) -> None:
        batches = _committed(self.spark, self.root, table, "batch")
        bases = _committed(self.spark, self.root, table, "base")
        base_id = bases[-1][0] if bases else -1
        if not batches or batches[-1][0] <= base_id:
            return
        upto = batches[-1][0]
        dirs = ([bases[-1][1]] if bases else []) + [p for i, p in batches if i > base_id]
        schema = CHANGE_SCHEMA if table == CHANGES else DELTA_SCHEMAS[table]
        src = self.spark.read.schema(schema).parquet(*dirs)
        out = latest_copies(src).withColumn("sign", F.lit(1)) if table == CHANGES else _fold(src, schema)
        out.write.mode("overwrite").parquet(f"{self.root}/{table}/base={upto:012d}")

    def status_counts(self) -> DataFrame:
        d = _read(self.spark, self.root, STATUS, DELTA_SCHEMAS[STATUS])
        return d.groupBy("status").agg(F.sum("d").alias("order_count")).filter(F.col("order_count") > 0)

    def rejection_counts(self) -> DataFrame:
        d = _read(self.spark, self.root, REJECTIONS, DELTA_SCHEMAS[REJECTIONS])
        return d.groupBy("reason").agg(F.sum("d").alias("rejected_rows")).filter(F.col("rejected_rows") > 0)

    def monthly_revenue(self) -> DataFrame:
        keys = ["order_year", "order_month", "region"]
        parts = _read(self.spark, self.root, REVENUE, DELTA_SCHEMAS[REVENUE]).groupBy(*keys).agg(
            F.sum("d_orders").alias("total_orders"), F.sum("d_net").alias("_net"),
            F.sum("d_net_n").alias("_n"), F.sum("d_profit").alias("_profit"),
        ).filter(F.col("total_orders") > 0)
        cust = (
            _read(self.spark, self.root, REVENUE_CUSTOMERS, DELTA_SCHEMAS[REVENUE_CUSTOMERS])
            .filter(F.col("customer_id").isNotNull())
            .groupBy(*keys, "customer_id").agg(F.sum("d").alias("_c"))
            .filter(F.col("_c") > 0)
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("total_customers"))
        )
        j = parts.join(cust, keys, "left")
        return j.select(
            *keys, "total_orders",
            total_from_units(F.col("_net")).alias("total_revenue"),
            total_from_units(F.col("_profit")).alias("total_profit"),
            mean_from_units(F.col("_net"), F.col("_n")).alias("avg_order_value"),
            F.coalesce(F.col("total_customers"), F.lit(0)).cast("long").alias("total_customers"),
        ).select(*MART_MONTHLY_REVENUE_COLUMNS)

    def monthly_updates(self) -> DataFrame:
        """Per daily load, the groups of the monthly revenue mart that it changes.

        An order counts in the load of its first copy, so a load changes exactly the
        groups it adds orders to.  ``total_orders`` is the group's size after the load;
        ``is_late`` marks loads from a later calendar month than the group's.
        """
        keys = ["order_year", "order_month", "region"]
        staged = load_date(self.staged_orders())
        # Products add no column that is used here, and a join to them would shuffle every order.
        fact = star.fact_orders(staged, self.stg_customers, None, extra=("load_date",))
        added = non_null(completed(fact), *keys).groupBy("load_date", *keys).agg(F.count(F.lit(1)).alias("added_orders"))
        so_far = Window.partitionBy(*keys).orderBy("load_date")
        months = F.year("load_date") * 12 + F.month("load_date")
        return added.select(
            "load_date", *keys, "added_orders",
            F.sum("added_orders").over(so_far).alias("total_orders"),
            (months > F.col("order_year") * 12 + F.col("order_month")).alias("is_late"),
        )
