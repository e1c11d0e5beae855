"""Type 2 customer history from half-yearly snapshots.

Tracked columns are city and segment, compared exactly with NULL equal to
NULL.  Two equivalent ways to build the history:

* ``snapshot_history`` folds every snapshot at once.  A customer's version
  changes exactly where its tracked values differ from its previous snapshot
  row, so one window per customer (a handful of rows each, after dropping
  repeated rows) finds every version; no snapshot-by-snapshot loop.
* ``apply_snapshot`` merges one snapshot into an existing history, for routine
  loads.  Applying a snapshot again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderstar.functions.hashing import record_hash
from orderstar.schemas import DIM_CUSTOMERS_COLUMNS, HISTORY_COLUMNS, OPEN_VALID_TO

TRACKED = ("city", "segment")
_ATTRS = ("customer_name", "city", "region", "segment")


def _open_to() -> Column:
    return F.lit(OPEN_VALID_TO).cast("date")


def _differs(a: list[Column], b: list[Column]) -> Column:
    cond = F.lit(False)
    for x, y in zip(a, b):
        cond = cond | ~x.eqNullSafe(y)
    return cond


def snapshot_rows(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows with repeated identical rows counted once."""
    return snapshots.select("customer_id", "snapshot_date", *_ATTRS).distinct()


def snapshot_history(snapshots: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """The history that folding every snapshot date in ascending order produces."""
    rows = snapshot_rows(snapshots)
    w = Window.partitionBy("customer_id").orderBy("snapshot_date")
    prev = [F.lag(c).over(w) for c in tracked]
    opens = F.lag("snapshot_date").over(w).isNull() | _differs(prev, [F.col(c) for c in tracked])
    versions = rows.withColumn("_opens", opens).filter("_opens")
    nxt = F.lead("snapshot_date").over(w)
    return versions.select(
        "customer_id", *_ATTRS,
        F.col("snapshot_date").alias("valid_from"),
        F.coalesce(nxt, _open_to()).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    ).select(*HISTORY_COLUMNS)


def apply_snapshot(history: DataFrame, snapshot: DataFrame, tracked: tuple[str, ...] = TRACKED) -> DataFrame:
    """Merge one snapshot (rows of a single ``snapshot_date``) into a history.

    New keys open a version from the snapshot date; a key whose current version
    differs in a tracked column has it closed at that date and a new one opened;
    keys absent from the snapshot, and snapshots not newer than the current
    version, change nothing, so replaying a snapshot is a no-op.
    """
    snap = snapshot_rows(snapshot).select(
        "customer_id", F.col("snapshot_date").alias("_d"), *[F.col(c).alias(f"_s_{c}") for c in _ATTRS]
    )
    current = history.filter("is_current")
    closed = history.filter(~F.col("is_current"))
    j = current.join(snap, "customer_id", "full")
    has_cur = F.col("valid_from").isNotNull()
    has_snap = F.col("_d").isNotNull()
    newer = has_snap & (~has_cur | (F.col("_d") > F.col("valid_from")))
    change = newer & (~has_cur | _differs([F.col(c) for c in tracked], [F.col(f"_s_{c}") for c in tracked]))
    j = j.withColumn("_change", change)
    kept = j.filter(has_cur & ~F.col("_change")).select(*HISTORY_COLUMNS)
    ended = j.filter(has_cur & F.col("_change")).select(
        "customer_id", *_ATTRS, "valid_from", F.col("_d").alias("valid_to"), F.lit(False).alias("is_current")
    )
    opened = j.filter(F.col("_change")).select(
        "customer_id", *[F.col(f"_s_{c}").alias(c) for c in _ATTRS],
        F.col("_d").alias("valid_from"), _open_to().alias("valid_to"), F.lit(True).alias("is_current"),
    )
    return closed.unionByName(kept).unionByName(ended).unionByName(opened)


def changed_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Keys of the versions that only one of two histories holds, or that differ in any column."""
    rows = before.withColumn("_n", F.lit(1)).unionByName(after.withColumn("_n", F.lit(-1)))
    uneven = rows.groupBy(*HISTORY_COLUMNS).agg(F.sum("_n").alias("_n")).filter("_n <> 0")
    return uneven.select("customer_id", "valid_from").distinct()


def empty_history(snapshots: DataFrame) -> DataFrame:
    """A history with no versions, typed like the snapshots."""
    return snapshot_history(snapshots.limit(0))


def dim_customers_history(history: DataFrame, stg_customers: DataFrame) -> DataFrame:
    """Customer dimension with one row per version: contact fields from staging and
    the fingerprint of the version's (customer_name, city, segment)."""
    contact = stg_customers.select("customer_id", "email", "signup_date", "is_active")
    j = history.join(contact, "customer_id", "left")
    return j.withColumn(
        "record_hash", record_hash(F.col("customer_name"), F.col("city"), F.col("segment"))
    ).select(*DIM_CUSTOMERS_COLUMNS)


def history_as_of(history: DataFrame, as_of: str) -> DataFrame:
    """The version of each customer valid on ``as_of`` (``valid_from <= as_of < valid_to``)."""
    d = F.lit(as_of).cast("date")
    return history.filter((F.col("valid_from") <= d) & (d < F.col("valid_to"))).select(
        "customer_id", "customer_name", "city", "region", "segment", "valid_from", "valid_to"
    )


def enrich_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each order with the customer's city, region and segment on the order date.

    An equi-join on customer_id with the validity range as a join condition; each
    customer has at most one version per snapshot, so an order meets a handful of
    candidate rows and exactly one qualifies.
    """
    orders = fact.select("order_id", "customer_id", "order_date", "status", "net_revenue").withColumn(
        "_day", F.to_date("order_date")
    )
    h = history.select(
        # An expression of the key, so that adaptive execution may split a hot customer's partition.
        F.concat("customer_id", F.lit("")).alias("_cid"), "valid_from", "valid_to",
        F.col("city").alias("city_at_order"), F.col("region").alias("region_at_order"),
        F.col("segment").alias("segment_at_order"),
    )
    cond = (
        (orders["customer_id"] == h["_cid"])
        & (h["valid_from"] <= orders["_day"])
        & (orders["_day"] < h["valid_to"])
    )
    return orders.join(h, cond, "left").select(
        "order_id", "customer_id", "order_date", "status", "net_revenue",
        "city_at_order", "region_at_order", "segment_at_order",
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Counts of consecutive versions whose segment differs, per (from, to) segment."""
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    steps = history.select(
        "customer_id",
        F.lag("segment").over(w).alias("from_segment"),
        F.col("segment").alias("to_segment"),
        F.lag("valid_from").over(w).isNotNull().alias("_has_prev"),
    )
    moves = steps.filter(F.col("_has_prev") & ~F.col("from_segment").eqNullSafe(F.col("to_segment")))
    return moves.groupBy("from_segment", "to_segment").agg(
        F.count(F.lit(1)).alias("transitions"),
        F.count_distinct("customer_id").alias("customers"),
    )


# What the history queries return, as DuckDB SQL over the snapshot table.
HISTORY_CTES_SQL = """
WITH snap AS (
  SELECT DISTINCT customer_id, snapshot_date, customer_name, city, region, segment FROM customer_snapshots),
ordered AS (
  SELECT *, lag(snapshot_date) OVER w AS prev_date, lag(city) OVER w AS prev_city, lag(segment) OVER w AS prev_segment
  FROM snap WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date)),
opening AS (
  SELECT * FROM ordered
  WHERE prev_date IS NULL OR prev_city IS DISTINCT FROM city OR prev_segment IS DISTINCT FROM segment),
customer_history AS (
  SELECT customer_id, customer_name, city, region, segment, snapshot_date AS valid_from,
    coalesce(lead(snapshot_date) OVER w, DATE '9999-12-31') AS valid_to, lead(snapshot_date) OVER w IS NULL AS is_current
  FROM opening WINDOW w AS (PARTITION BY customer_id ORDER BY snapshot_date))"""
CUSTOMER_HISTORY_SCD2_SQL = HISTORY_CTES_SQL + "\nSELECT * FROM customer_history"
SEGMENT_MIGRATION_SQL = HISTORY_CTES_SQL + """,
steps AS (
  SELECT customer_id, lag(segment) OVER w AS from_segment, segment AS to_segment,
    lag(valid_from) OVER w IS NOT NULL AS has_prev
  FROM customer_history WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from))
SELECT from_segment, to_segment, count(*) AS transitions, count(DISTINCT customer_id) AS customers FROM steps
WHERE has_prev AND from_segment IS DISTINCT FROM to_segment GROUP BY from_segment, to_segment"""


def history_as_of_sql(as_of: str) -> str:
    return HISTORY_CTES_SQL + f"""
SELECT customer_id, customer_name, city, region, segment, valid_from, valid_to FROM customer_history
WHERE valid_from <= DATE '{as_of}' AND DATE '{as_of}' < valid_to"""


def _enrichment_sql() -> str:
    from orderstar.operators.star import FACT_CTES_SQL

    body = HISTORY_CTES_SQL.replace("WITH snap AS", ",\nsnap AS", 1)
    return FACT_CTES_SQL + body + """
SELECT f.order_id, f.customer_id, f.order_date, f.status, f.net_revenue, h.city AS city_at_order,
  h.region AS region_at_order, h.segment AS segment_at_order
FROM fact_orders f LEFT JOIN customer_history h
  ON f.customer_id = h.customer_id AND h.valid_from <= CAST(f.order_date AS DATE)
  AND CAST(f.order_date AS DATE) < h.valid_to"""


CUSTOMER_AS_OF_ENRICHMENT_SQL = _enrichment_sql()
