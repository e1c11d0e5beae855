"""Session helpers: where jobs write, and a local session for development."""

from __future__ import annotations

from pyspark.sql import SparkSession

from orderstar.sources.layers import Warehouse, new_token

WAREHOUSE_CONF = "orderstar.warehouse.dir"


def shared_root(spark: SparkSession) -> str:
    """Shared folder for tables and stream checkpoints.

    ``orderstar.warehouse.dir`` when set; otherwise the cluster's checkpoint folder
    (``spark.checkpoint.dir``), which every executor can reach.  A local session
    without either writes below Spark's SQL warehouse folder; on a cluster that
    folder may be one machine's own disk, so there a setting is required.
    """
    explicit = spark.conf.get(WAREHOUSE_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    cp = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        return cp.rstrip("/") + "/orderstar"
    if not spark.sparkContext.master.startswith("local[") and spark.sparkContext.master != "local":
        raise ValueError(f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/orderstar"


def run_warehouse(spark: SparkSession, job: str) -> Warehouse:
    """A fresh warehouse folder for one run of ``job`` under the shared root."""
    return Warehouse(spark, f"{shared_root(spark)}/runs/{job}-{new_token()}")


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs are tuned for (tests, development)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
