"""Session settings the warehouse relies on, and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every warehouse job expects.  Keys and delivery dates are defined
# in UTC, so the session clock is pinned; AQE re-plans joins at run time
# (broadcast when a side is measured small, split skewed partitions).
WAREHOUSE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
}


def build_session(master: str | None = None, app_name: str = "strata",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session configured for the warehouse jobs."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**WAREHOUSE_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    pin_utc(spark)
    return spark


def pin_utc(spark: SparkSession) -> None:
    """Surrogate keys and delivery dates render instants in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a private temporary folder,
    since there every executor shares the one machine.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            ctx_dir = spark.sparkContext.getCheckpointDir()
        except Exception:
            ctx_dir = None
        if ctx_dir:
            path = ctx_dir
    if not path:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach (HDFS, S3, ...) before running warehouse jobs")
        path = tempfile.mkdtemp(prefix="strata-")
        spark.conf.set("spark.checkpoint.dir", path)
    return path.rstrip("/")


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/strata/{purpose}-{uuid.uuid4().hex[:12]}"


def new_database_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:10]}"
