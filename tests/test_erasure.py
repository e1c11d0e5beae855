"""Erasure of customers from stored tables (names and addresses are made up)."""

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from orderstar.functions.hashing import record_hash
from orderstar.plans.erasure import CustomerErasure
from orderstar.sources.layers import Warehouse


def stored_text(folder):
    files = glob.glob(os.path.join(folder, "**", "*.parquet"), recursive=True)
    return " ".join(str(pq.ParquetFile(f).read().to_pylist()) for f in files)


def test_erased_customers_are_gone_from_every_version(spark, scratch_dir):
    people = spark.createDataFrame(
        [("C1", "Mira Okafor", "mira@shop.example", "Port Ana", "VIP"), ("C2", "Levent Arslan", None, "Nordhaven", None), ("C2", None, "levent@shop.example", "x", "y"), ("c1", "Ines", "i@shop.example", None, "New")],
        "customer_id string, customer_name string, email string, city string, segment string",
    )
    hashed = people.drop("email").withColumn("record_hash", record_hash(F.col("customer_name"), F.col("city"), F.col("segment")))
    erasure, names = CustomerErasure(Warehouse(spark, os.path.join(scratch_dir, "wh"))), ("people", "hashed")
    erasure.store(people.limit(1), "people")  # an earlier version
    erasure.store(people, "people")
    erasure.store(hashed, "hashed")
    asked = spark.createDataFrame([("C1",), ("C2",), ("nobody",)], "customer_id string")
    assert "Mira" in stored_text(scratch_dir)

    assert {tuple(r) for r in erasure.erase(names, asked).collect()} == {("people", 4, 3, 2, 2), ("hashed", 4, 3, 2, 0)}
    left = stored_text(scratch_dir)
    assert not any(word in left for word in ("Mira", "mira@", "Levent", "levent@")) and "Ines" in left
    assert erasure.left_over(names) == []
    after = {tuple(r) for r in erasure.wh.load("hashed").collect()}
    expected = hashed.withColumn("customer_name", F.when(F.col("customer_id") == "c1", F.col("customer_name")))
    assert after == {tuple(r) for r in expected.withColumn("record_hash", record_hash(F.col("customer_name"), F.col("city"), F.col("segment"))).collect()}
    assert {tuple(r)[2:] for r in erasure.erase(names, asked).collect()} == {(3, 0, 0)}


def test_versions_of_other_runs_are_listed_not_deleted(spark, scratch_dir):
    wh = Warehouse(spark, os.path.join(scratch_dir, "wh"))
    wh.save(spark.createDataFrame([("C1", "Mira")], "customer_id string, customer_name string"), "people")
    erasure = CustomerErasure(wh)
    erasure.erase(("people",), spark.createDataFrame([("C1",)], "customer_id string"))
    assert len(erasure.left_over(("people",))) == 1 and "Mira" in stored_text(scratch_dir)
