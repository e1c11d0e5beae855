"""Data quality: ingest validation and declared rules on the built tables.

Rules are data (the ``quality_rules`` table: a few dozen rows of
configuration), so they are read on the driver and turned into aggregate
expressions.  Every rule on a table is evaluated in one aggregation pass over
that table, rather than one job per rule.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.concurrent import run_together
from orderstar.schemas import REQUIRED_COLUMNS

PASS, FAIL, WARN, SKIPPED = "pass", "fail", "warn", "skipped"
RULE_KINDS = ("row_count", "not_null", "unique", "accepted_values", "range")

VALIDATION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("present", T.BooleanType()),
        T.StructField("null_count", T.LongType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)
SUITE_SCHEMA = T.StructType(
    [
        T.StructField("rule_id", T.LongType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("rule", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("status", T.StringType()),
    ]
)


def _missing(c: str, dtype: T.DataType) -> Column:
    col = F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def required_column_report(df: DataFrame, table: str, required: tuple[str, ...]) -> list[Row]:
    """Per required column: present, null count (NaN counted as null) and the table
    verdict, from one aggregation over the table."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [c for c in required if c in types]
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(_missing(c, types[c])).alias(f"_null_{i}") for i, c in enumerate(present)
    ]
    got = df.agg(*aggs).first()
    rows = got["_rows"]
    nulls = {c: got[f"_null_{i}"] for i, c in enumerate(present)}
    passed = rows > 0 and len(present) == len(required) and all(v == 0 for v in nulls.values())
    return [
        Row(
            table_name=table,
            column_name=c,
            present=c in types,
            null_count=nulls.get(c),
            row_count=rows,
            passed=passed,
        )
        for c in required
    ]


def validate_raw(
    spark: SparkSession, tables: Mapping[str, DataFrame], required: Mapping[str, tuple[str, ...]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Ingest report: one row per table and required column (see ``required_column_report``)."""
    parts = run_together([lambda n=n, c=c: required_column_report(tables[n], n, c) for n, c in required.items()])
    return spark.createDataFrame([r for p in parts for r in p], VALIDATION_SCHEMA)


def required_column_verdicts(report: DataFrame) -> DataFrame:
    """One row per table: missing and null-holding required columns, emptiness, verdict."""
    agg = report.groupBy("table_name").agg(
        F.array_sort(F.collect_list(F.when(~F.col("present"), F.col("column_name")))).alias("missing_columns"),
        F.array_sort(
            F.collect_list(F.when(F.col("present") & (F.col("null_count") > 0), F.col("column_name")))
        ).alias("null_columns"),
        (F.max("row_count") == 0).alias("is_empty"),
    )
    passed = (F.size("missing_columns") == 0) & (F.size("null_columns") == 0) & ~F.col("is_empty")
    return agg.withColumn("passed", passed)


def rule_violations(rule: Row, dtype: T.DataType | None) -> Column:
    """Aggregate: how many rows violate a rule."""
    kind = rule["rule"]
    if kind == "row_count":
        return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0)).cast("long")
    c = F.col(rule["column_name"])
    if kind == "not_null":
        return F.count_if(c.isNull()).cast("long")
    if kind == "unique":
        distinct = F.count_distinct(c) + F.coalesce(F.max(c.isNull().cast("int")), F.lit(0))
        return (F.count(F.lit(1)) - distinct).cast("long")
    if kind == "accepted_values":
        allowed = list(rule["allowed_values"] or [])
        inside = c.isin(*allowed) if allowed else F.lit(False)
        return F.count_if(~F.coalesce(inside, F.lit(False))).cast("long")
    if kind == "range":
        lo, hi = rule["min_value"], rule["max_value"]
        outside = F.lit(False)
        if lo is not None:
            outside = outside | (c < F.lit(float(lo)))
        if hi is not None:
            outside = outside | (c > F.lit(float(hi)))
        return F.count_if(c.isNotNull() & outside).cast("long")
    raise ValueError(f"unknown rule kind {kind!r}")


def _status(kind: str, violations: int | None) -> str:
    if violations is None:
        return SKIPPED
    if violations > 0:
        return WARN if kind == "range" else FAIL
    return PASS


def evaluate_rules(spark: SparkSession, rules: list[Row], tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per rule: violations and status.

    A rule on a column the table lacks is ``skipped`` with NULL violations; a range
    rule with violations only warns; any other rule with violations fails.
    """
    by_table: dict[str, list[Row]] = {}
    for r in rules:
        by_table.setdefault(r["table_name"], []).append(r)

    def check(table: str, table_rules: list[Row]) -> list[Row]:
        df = tables.get(table)
        values: dict[int, int] = {}
        if df is not None:
            types = {f.name: f.dataType for f in df.schema.fields}
            runnable = [r for r in table_rules if r["rule"] == "row_count" or r["column_name"] in types]
            if runnable:
                got = df.agg(
                    *[rule_violations(r, types.get(r["column_name"])).alias(f"_r{i}") for i, r in enumerate(runnable)]
                ).first()
                values = {r["rule_id"]: got[f"_r{i}"] for i, r in enumerate(runnable)}
        return [
            Row(rule_id=r["rule_id"], table_name=table, rule=r["rule"], column_name=r["column_name"],
                violations=values.get(r["rule_id"]), status=_status(r["rule"], values.get(r["rule_id"])))
            for r in table_rules
        ]

    # One aggregation per table, the tables checked at the same time.
    results = run_together([lambda t=t, rs=rs: check(t, rs) for t, rs in by_table.items()])
    out = sorted((row for part in results for row in part), key=lambda r: r["rule_id"])
    return spark.createDataFrame(out, SUITE_SCHEMA)


def load_rules(rules_df: DataFrame) -> list[Row]:
    """The declared rules as driver-side configuration (a small, fixed table)."""
    return rules_df.orderBy("rule_id").collect()


def quality_summary(suite: DataFrame) -> DataFrame:
    """Per-table and overall (table_name ALL) counts of pass, fail, warn and skipped
    rules with the verdict: PASS when nothing failed."""
    counts = [
        F.count_if(F.col("status") == PASS).alias("passed"),
        F.count_if(F.col("status") == FAIL).alias("failed"),
        F.count_if(F.col("status") == WARN).alias("warned"),
        F.count_if(F.col("status") == SKIPPED).alias("skipped"),
    ]
    per = suite.groupBy("table_name").agg(*counts)
    total = suite.agg(*counts).select(F.lit("ALL").alias("table_name"), "*")
    both = per.unionByName(total)
    return both.withColumn("verdict", F.when(F.col("failed") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")))


def gate(spark: SparkSession, fact: DataFrame | None) -> DataFrame:
    """One row: the fact's row count (NULL when it does not exist) and whether the
    refresh may go on (it exists and is not empty)."""
    schema = T.StructType([T.StructField("fact_rows", T.LongType()), T.StructField("gate_passed", T.BooleanType())])
    if fact is None:
        return spark.createDataFrame([Row(fact_rows=None, gate_passed=False)], schema)
    n = fact.count()
    return spark.createDataFrame([Row(fact_rows=n, gate_passed=n > 0)], schema)


def dedup_audit(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> DataFrame:
    """Per raw table: rows, distinct keys (NULL counted once) and the rows the
    keep-first deduplication removes."""
    from orderstar.operators.dedup import duplicate_count

    parts = [duplicate_count(tables[name], key).select(F.lit(name).alias("table_name"), "*") for name, key in keys.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unmatched_order_keys(fact: DataFrame, stg_customers: DataFrame, stg_products: DataFrame) -> DataFrame:
    """Fact orders whose customer or product id is NULL or matches no dimension row."""

    def report(dimension: str, key: str, dim: DataFrame) -> DataFrame:
        known = dim.select(key).distinct().withColumn("_known", F.lit(True))
        # Counted by id first, so that a hot id is one row in the join.
        orders = fact.groupBy(key).agg(F.count("*").alias("n"), F.count_if(F.col("status") == "completed").alias("completed"))
        joined = orders.join(known, key, "left")
        unknown = F.col(key).isNotNull() & F.col("_known").isNull()

        def total(column: str, rows) -> Column:
            return F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))

        return joined.agg(
            total("n", F.col(key).isNull()).alias("null_key_orders"),
            total("n", unknown).alias("unknown_key_orders"),
            F.count_if(unknown).alias("unknown_keys"),
            total("completed", unknown).alias("completed_unknown_orders"),
        ).select(F.lit(dimension).alias("dimension"), "*")

    return report("customer", "customer_id", stg_customers).unionByName(
        report("product", "product_id", stg_products)
    )
