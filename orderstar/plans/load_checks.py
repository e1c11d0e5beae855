"""Declared quality rules checked load by load.

Each daily load is checked once, when it arrives, and its violations are stored.  Totals up to any
load are sums of stored rows, so earlier rows are read again only for ``unique`` rules, which
look for values that an earlier load brought.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderstar.operators.quality import FAIL, PASS, SKIPPED, WARN, rule_violations
from orderstar.sources.layers import MART, Warehouse

LOAD = "load_date"
RESULTS = "quality_by_load"
RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField(LOAD, T.DateType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("rule", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("new_violations", T.LongType()),
])


def first_seen(new: DataFrame, earlier: DataFrame, column: str) -> DataFrame:
    """(load_date, values): how many values each load of ``new`` brings that no load before it had."""
    values = new.groupBy(F.col(column).alias("value")).agg(F.min(LOAD).alias(LOAD))
    known = earlier.select(F.col(column).alias("known")).distinct()
    return values.join(known, values["value"].eqNullSafe(known["known"]), "left_anti").groupBy(LOAD).agg(F.count("*").alias("values"))


def violations_by_load(new: DataFrame, earlier: DataFrame, rules: list[Row]) -> DataFrame:
    """One row per rule and load of ``new``: rows loaded and violations that the load brings."""
    types = {f.name: f.dataType for f in new.schema.fields}
    found: dict[int, Column] = {}
    summed = [r for r in rules if r["rule"] != "unique" and (r["rule"] == "row_count" or r["column_name"] in types)]
    by_load = new.groupBy(LOAD).agg(
        F.count("*").alias("rows_loaded"), *(rule_violations(r, types.get(r["column_name"])).alias(f"rule_{r['rule_id']}") for r in summed)
    )
    found |= {r["rule_id"]: F.col(f"rule_{r['rule_id']}") for r in summed}
    for r in rules:
        if r["rule"] == "unique" and r["column_name"] in types:
            values = first_seen(new, earlier, r["column_name"]).withColumnRenamed("values", f"first_{r['rule_id']}")
            by_load = by_load.join(values, LOAD, "left")
            found[r["rule_id"]] = F.col("rows_loaded") - F.coalesce(f"first_{r['rule_id']}", F.lit(0))
    lines = F.array(*(
        F.struct(
            F.lit(r["rule_id"]).cast("long").alias("rule_id"),
            F.lit(r["table_name"]).alias("table_name"),
            F.lit(r["rule"]).alias("rule"),
            F.lit(r["column_name"]).cast("string").alias("column_name"),
            found.get(r["rule_id"], F.lit(None)).cast("long").alias("new_violations"),
        )
        for r in rules
    ))
    rows = by_load.select(LOAD, "rows_loaded", F.explode(lines).alias("r"))
    return rows.select("r.rule_id", LOAD, "r.table_name", "r.rule", "r.column_name", "rows_loaded", "r.new_violations")


class LoadChecks:
    """The stored results of a warehouse."""

    def __init__(self, wh: Warehouse, name: str = RESULTS):
        self.wh, self.name = wh, name

    def results(self) -> DataFrame:
        return self.wh.load_appended(self.name, RESULT_SCHEMA, MART)

    def check(self, tables: Mapping[str, DataFrame], rules: list[Row]) -> None:
        """Check the loads that have no results yet; ``tables`` carry the date of each row's load.

        A load is checked whole: rows that reach a table under the date of a checked load are not looked at.
        """
        done = self.results().select("table_name", LOAD).distinct()
        for name, df in tables.items():
            own = [r for r in rules if r["table_name"] == name]
            if not own:
                continue
            checked = done.where(F.col("table_name") == name).select(LOAD)
            # A row a day, so it is broadcast: otherwise all rows of the table would be shuffled by load.
            new, earlier = df.join(F.broadcast(checked), LOAD, "left_anti"), df.join(F.broadcast(checked), LOAD, "left_semi")
            self.wh.append(violations_by_load(new, earlier, own).repartition(1), self.name, MART)

    def report(self) -> DataFrame:
        """One row per rule and load, with the violations up to it and the status they give."""
        so_far = F.sum("new_violations").over(Window.partitionBy("rule_id").orderBy(LOAD))
        total = F.when(F.col("new_violations").isNotNull(), so_far)
        bad = F.when(F.col("rule") == "range", WARN).otherwise(FAIL)
        status = F.when(total.isNull(), SKIPPED).when(total > 0, bad).otherwise(PASS)
        return self.results().select(
            "rule_id", LOAD, "table_name", "rule", "column_name", "rows_loaded", "new_violations", total.alias("total_violations"), status.alias("status")
        )
