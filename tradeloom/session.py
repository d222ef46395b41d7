"""Session settings and the shared working folder of the jobs."""

from __future__ import annotations

import sys
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(
    app_name: str = "tradeloom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    Adaptive execution re-plans shuffles at run time: it coalesces small
    partitions and splits skewed join partitions, which matters because one
    symbol carries a large share of all trades.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.variant.allowDuplicateKeys": "true",
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written intermediate tables.

    It is the session's ``spark.checkpoint.dir``; jobs never fall back to a
    machine-local folder, because executors may run anywhere.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured and spark.sparkContext.master.startswith("local"):
        # A single-machine session may use a private folder of its own.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradeloom-"))
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "set spark.checkpoint.dir to a shared folder before running streaming or staged jobs"
        )
    return configured.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused subfolder of the shared folder for one run."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex}"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """JSON objects with a repeated key keep the last value instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def ship_package() -> None:
    """Pickle this package by value so Python tasks need no install on executors."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules["tradeloom"])
