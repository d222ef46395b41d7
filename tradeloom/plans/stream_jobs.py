"""Streaming jobs run to completion over the landed tables.

Each job opens the table as a file stream, runs its pipeline with an
``availableNow`` trigger from a checkpoint in a fresh folder under the
session's shared folder (``spark.checkpoint.dir``), and returns what the
pipeline wrote. Run again on the same folder, a pipeline resumes from its
checkpoint and processes only files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import keyed
from tradeloom.session import new_run_dir
from tradeloom.sources import sinks, tables
from tradeloom.streaming import averages_table, pipelines, stateful

UNTIL_CAUGHT_UP = {"availableNow": True}


def run_to_end(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def publish_frames_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "publish")
    frames = tables.table_stream(spark, tables_dir, "ws_frames")
    run_to_end(pipelines.publish_pipeline(frames, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    return pipelines.published_values(spark, run_dir) or _empty(spark, "frame_id long, value binary")


def ingest_trades_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "ingest")
    log = tables.table_stream(spark, tables_dir, "trade_log")
    run_to_end(pipelines.ingest_pipeline(log, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    return pipelines.ingested_trades(spark, run_dir)


def audit_trades_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "audit")
    log = tables.table_stream(spark, tables_dir, "trade_log")
    run_to_end(pipelines.audit_pipeline(log, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    return pipelines.audited_trades(spark, run_dir)


def stream_latest_per_key(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "keyed")
    writes = tables.table_stream(spark, tables_dir, "landed_trades")
    run_to_end(stateful.upsert_stream(writes, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    table = stateful.keyed_table(spark, run_dir)
    return table if table is not None else keyed.latest_per_key(tables.landed_trades(spark, tables_dir).limit(0))


def stream_watchlist_filter(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "watch")
    writes = tables.table_stream(spark, tables_dir, "landed_trades")
    watch = tables.watchlist(spark, tables_dir)
    run_to_end(stateful.watchlist_stream(writes, watch, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    return spark.read.parquet(f"{run_dir}/trades")


def stream_rate_limit(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "admission")
    writes = tables.table_stream(spark, tables_dir, "landed_trades")
    run_to_end(stateful.admission_stream(writes, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    decisions = sinks.read_batches(spark, f"{run_dir}/decisions")
    if decisions is None:
        return _empty(spark, "uuid string, symbol string, event_time timestamp, admitted boolean")
    return decisions.select("uuid", "symbol", "event_time", "admitted")


def stream_running_average_15s(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "averages")
    writes = tables.table_stream(spark, tables_dir, "landed_trades")
    run_to_end(stateful.window_average_stream(writes, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    windows = stateful.emitted_windows(spark, run_dir)
    if windows is None:
        return _empty(spark, "symbol string, window_start timestamp, window_end timestamp, kept long, "
                             "price_volume_multiply double")
    return windows.select("symbol", "window_start", "window_end", "kept", "price_volume_multiply")


def stream_averages_table(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    """The averages table with its history: a row per window and write that changed it."""
    run_dir = run_dir or new_run_dir(spark, "averages-table")
    writes = tables.table_stream(spark, tables_dir, "landed_trades")
    run_to_end(averages_table.averages_table_stream(writes, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    stored = averages_table.averages_table(spark, run_dir)
    return stored if stored is not None else _empty(
        spark, "uuid string, symbol string, window_start timestamp, price_volume_multiply double, ingest_timestamp timestamp")


def consumer_counters_stream(spark: SparkSession, tables_dir: str, run_dir: str | None = None) -> DataFrame:
    run_dir = run_dir or new_run_dir(spark, "audit")
    log = tables.table_stream(spark, tables_dir, "trade_log")
    run_to_end(pipelines.audit_pipeline(log, run_dir, f"{run_dir}/checkpoint", trigger=UNTIL_CAUGHT_UP))
    counters = pipelines.audit_counters(spark, run_dir)
    return counters.select("messages_processed", "errors", "last_processed", F.col("processing_time"))
