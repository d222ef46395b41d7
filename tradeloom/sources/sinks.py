"""Sinks of the pipelines.

Micro-batch outputs are written to ``<folder>/batch_id=<N>`` with overwrite,
so a retried micro-batch replaces its own earlier attempt instead of adding
rows: together with the query checkpoint this makes every sink exactly-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def batch_folder(folder: str, batch_id: int) -> str:
    return f"{folder.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows; rerunning the batch overwrites them."""
    df.write.mode("overwrite").format(fmt).save(batch_folder(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """All micro-batch outputs under ``folder`` (with a ``batch_id`` column),
    or None when nothing has been written yet."""
    try:
        reader = spark.read
        return reader.parquet(folder) if schema is None else reader.schema(schema).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def trades_sink(df: DataFrame, batch_id: int, target: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Write one micro-batch of trade rows to the trades table.

    ``fmt`` may name a table connector (for example Cassandra's) when it is
    on the classpath; it must replace rows by key, so that a retried batch changes
    nothing. The default writes an idempotent Parquet batch folder.
    """
    if fmt == "parquet":
        write_batch(df, target, batch_id)
    else:
        df.write.format(fmt).options(**(options or {})).mode("append").save()


def line_sink(lines: DataFrame, folder: str, batch_id: int) -> None:
    """One readable line per row, as text files."""
    lines.select("line").write.mode("overwrite").text(batch_folder(folder, batch_id))


def log_sink(values: DataFrame, folder: str, batch_id: int, topic: str, fmt: str = "parquet",
             options: dict | None = None) -> None:
    """Publish each value as one unkeyed record of ``topic``.

    By default the log is a folder of Parquet batches, which also keep the other
    columns of ``values``. Any other ``fmt``, such as ``kafka``, gets ``key``, ``value`` and ``topic``
    with the connector's ``options``; a retried batch then publishes again.
    """
    from pyspark.sql import functions as F

    rows = values.select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"),
        *[c for c in values.columns if c not in ("value",)],
    )
    if fmt == "parquet":
        write_batch(rows, folder, batch_id)
    else:
        rows.select("key", "value", "topic").write.format(fmt).options(**(options or {})).mode("append").save()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the session's shared folder and read
    it back: cuts the lineage (a lost executor does not recompute upstream
    stages) and lets several later steps reuse one result."""
    from tradeloom.session import new_run_dir

    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
