"""The three dataflows as Structured Streaming queries.

* ``publish_pipeline``: feed frames -> parse -> envelope check -> strict
  gate -> Avro datum -> message log.
* ``ingest_pipeline``: message log -> Avro decode -> one row per trade ->
  trades table (append; late trades are kept, there is no watermark).
* ``audit_pipeline``: message log -> Avro or JSON -> envelope and trade
  checks -> valid trades, rejects, readable lines and per-trigger counters.

Each pipeline is stateless except for the de-duplication of log records
that were landed twice, reads from a checkpointed source, and writes every
micro-batch into ``batch_id=<N>`` folders with overwrite, so a retried
micro-batch cannot duplicate rows and progress is committed only after the
whole batch is written.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom import schemas
from tradeloom.operators import envelopes, keyed, payloads, quality, trades
from tradeloom.sources import sinks
from tradeloom.session import allow_duplicate_json_keys


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def log_records(log_stream: DataFrame, topic: str = schemas.TRADE_TOPIC,
                repeats: bool = True) -> DataFrame:
    """One row per record of ``topic``; a record landed twice is passed once.

    Every seen (partition, offset) stays in the state store (RocksDB-backed with
    ``tradeloom.session.build_session``), which is exact for copies landed at any
    distance. A source that never repeats a record, such as Kafka's, needs no
    such state: pass ``repeats=False``.
    """
    rows = log_stream.where(F.col("topic") == topic)
    keys = ["topic", "partition", "offset"]
    return rows.dropDuplicates(keys) if repeats else rows


# ---------------------------------------------------------------- publish

def publish_pipeline(frames_stream: DataFrame, out_dir: str, checkpoint: str,
                     topic: str = schemas.TRADE_TOPIC, trigger: dict | None = None,
                     name: str | None = None, log_format: str = "parquet",
                     log_options: dict | None = None) -> StreamingQuery:
    """Publish conforming frames to ``<out_dir>/log``, or through the connector
    ``log_format`` with its ``log_options``; frames failing the schema gate go to
    ``<out_dir>/quarantine`` with their ``frame_id``. Frames that are not JSON or not
    envelopes are dropped. A malformed frame never stops the query."""
    allow_duplicate_json_keys(frames_stream.sparkSession)
    staged = envelopes.staged_frames(frames_stream).select(
        "frame_id", "stage",
        *[F.when(F.col("stage").isNull(), c) for c in envelopes.envelope_columns()],
    ).toDF("frame_id", "stage", "data", "type")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        published = batch.where(F.col("stage").isNull()).select("frame_id", "data", "type")
        sinks.log_sink(payloads.encode_avro(published), f"{out_dir}/log", batch_id, topic, log_format, log_options)
        rejected = batch.where(F.col("stage") == envelopes.STAGE_SCHEMA).select("frame_id", "stage")
        sinks.write_batch(rejected, f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return _start(staged, handle, checkpoint, trigger, name)


def published_values(spark: SparkSession, out_dir: str) -> DataFrame | None:
    log = sinks.read_batches(spark, f"{out_dir}/log")
    return None if log is None else log.select("frame_id", "value")


# ---------------------------------------------------------------- ingest

def ingest_pipeline(log_stream: DataFrame, out_dir: str, checkpoint: str,
                    topic: str = schemas.TRADE_TOPIC, trigger: dict | None = None,
                    name: str | None = None, table_format: str = "parquet",
                    table_options: dict | None = None, repeats: bool = True) -> StreamingQuery:
    """Append decoded trades to ``<out_dir>/trades``; records that need attention go
    to ``<out_dir>/quarantine`` with partition, offset and reason.

    A table connector as ``table_format`` gets one row per key with the columns of
    the table; rows without a full key cannot be stored there.
    """
    decoded = payloads.decode_avro(
        log_records(log_stream, topic, repeats).select("partition", "offset", "timestamp", "value")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        ok = batch.where(F.col("avro_status") == payloads.STATUS_OK)
        rows = trades.ingest_rows(ok.drop("avro_status", "value", "json_text", "json_marked"), topic=topic)
        if table_format != "parquet":
            rows = stored_rows(rows).where("symbol is not null and trade_timestamp is not null")
        sinks.trades_sink(rows, batch_id, f"{out_dir}/trades", table_format, table_options)
        sinks.write_batch(payloads.set_aside(batch), f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    return _start(decoded, handle, checkpoint, trigger, name)


def ingested_trades(spark: SparkSession, out_dir: str) -> DataFrame | None:
    rows = sinks.read_batches(spark, f"{out_dir}/trades")
    return None if rows is None else rows.select(*trades.TRADE_ROW_COLUMNS)


def stored_rows(rows: DataFrame) -> DataFrame:
    """Ingested trades as the keyed table holds them: the latest micro-batch wins, then the later log position."""
    return keyed.latest_per_key(rows, order=F.struct("ingest_timestamp", "partition", "offset", "pos"))


def keyed_trades(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The ingested trades as the keyed table serves them: one row per (symbol, trade_timestamp)."""
    rows = ingested_trades(spark, out_dir)
    return None if rows is None else stored_rows(rows)


# ---------------------------------------------------------------- audit

AUDIT_TRIGGER = {"processingTime": "5 seconds"}


def audit_pipeline(log_stream: DataFrame, out_dir: str, checkpoint: str,
                   topic: str = schemas.TRADE_TOPIC, trigger: dict | None = None,
                   name: str | None = None, repeats: bool = True) -> StreamingQuery:
    """Check every message; write valid trades, rejects with their reason,
    readable lines, message outcomes and the counters of each trigger under
    ``out_dir``."""
    allow_duplicate_json_keys(log_stream.sparkSession)
    records = log_records(log_stream, topic, repeats)
    analyzed = quality.analyze_messages(payloads.decode_with_fallback(records))

    def handle(batch: DataFrame, batch_id: int) -> None:
        started = time.time()
        batch.persist()
        outcomes = quality.message_outcome(batch)
        elements = quality.message_elements(batch)
        valid = quality.valid_trades(elements)
        sinks.write_batch(valid, f"{out_dir}/trades", batch_id)
        sinks.write_batch(quality.trade_rejects(elements), f"{out_dir}/rejects", batch_id)
        sinks.line_sink(quality.trade_lines(valid), f"{out_dir}/lines", batch_id)
        sinks.write_batch(outcomes, f"{out_dir}/outcomes", batch_id)
        counts = outcomes.agg(
            F.count_if(F.col("outcome").isin(quality.OK, quality.TRADE_ERROR)).alias("messages_processed"),
            F.count_if(F.col("outcome") == quality.TRADE_ERROR).alias("errors"),
        ).first()
        elapsed = time.time() - started
        spark = batch.sparkSession
        metrics = spark.createDataFrame(
            [(int(batch_id), int(counts[0]), int(counts[1]), float(elapsed))],
            "batch_id long, messages_processed long, errors long, seconds double",
        ).withColumn("last_processed", F.current_timestamp())
        metrics.write.mode("overwrite").parquet(f"{out_dir}/metrics/batch={int(batch_id)}")
        batch.unpersist()

    return _start(analyzed, handle, checkpoint, trigger, name)


def audited_trades(spark: SparkSession, out_dir: str) -> DataFrame | None:
    rows = sinks.read_batches(spark, f"{out_dir}/trades")
    return None if rows is None else rows.select(*quality.AUDIT_COLUMNS)


def audit_counters(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The consumer counters summed over every trigger so far."""
    metrics = sinks.read_batches(spark, f"{out_dir}/metrics")
    if metrics is None:
        return None
    return metrics.agg(
        F.sum("messages_processed").alias("messages_processed"),
        F.sum("errors").alias("errors"),
        F.max("last_processed").alias("last_processed"),
        (F.sum("seconds") / F.greatest(F.sum("messages_processed"), F.lit(1))).alias("processing_time"),
    )


def resume_from_checkpoint(pipeline, source: DataFrame, out_dir: str, checkpoint: str, **options) -> StreamingQuery:
    """Continue ``pipeline`` (one of the pipelines above) from its checkpoint
    and process what arrived since, then stop. Progress is committed only
    after a micro-batch is fully written, so nothing is lost or repeated."""
    query = pipeline(source, out_dir, checkpoint, trigger={"availableNow": True}, **options)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return query
