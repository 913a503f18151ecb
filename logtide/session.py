"""Spark session helpers and the shared work folder used for lineage cuts and sinks."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Checkpoint files go once no frame needs them, or long streams would fill the shared folder.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "logtide",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings every job relies on (UTC, AQE)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Event times, hours and partition values are defined in UTC: pin the session time zone."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage (HDFS, S3, ...).
    Only a local-mode session without the setting gets a fresh private folder,
    which is then registered as the session's checkpoint directory.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running logtide jobs")
    root = tempfile.mkdtemp(prefix="logtide-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    run = run_id or uuid.uuid4().hex[:12]
    path = f"{checkpoint_root(spark)}/logtide/{job}/{run}"
    if path.startswith("/") or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def spread(df):
    """Round-robin ``df`` over the cluster when it arrives in fewer partitions than cores.

    A small input stored as one file is read by one task; spreading it before
    per-row Python work or model fitting puts every core to use. Inputs that
    already arrive in enough partitions are returned unchanged, so large jobs
    never pay for an extra shuffle. Use it on frames read straight from files
    or already persisted: inspecting the partitions of an adaptive plan with
    shuffles would run that plan.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < parallelism:
        return df.repartition(parallelism)
    return df


def rebalance(df):
    """Deal ``df`` into partitions of a bounded size, at least as many as cores where that is worth a task.

    For rows that grow in memory, as log lines do once parsed: files and their row groups may be far larger than what one task
    should hold. Adaptive execution sets the number of partitions from the bytes that are there; a persisted frame keeps as many
    as the session shuffles into.
    """
    return df.hint("rebalance")
