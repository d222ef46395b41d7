"""Jobs over the landed message log (``trade_log``).

Each job reads the log's folder, keeps the trade topic (the filter reaches
the Parquet scan), reduces repeated landings to one row per record, and
decodes payloads once in an Arrow-batched pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.columns import conditions_json, epoch_ms_to_timestamp, timestamp_to_epoch_ms
from tradeloom.operators import keyed, payloads, trades, versioned, windows
from tradeloom.sources import sinks, tables


def trade_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per record of the trade topic."""
    return payloads.distinct_records(tables.log(spark, tables_dir), schemas.TRADE_TOPIC)


def decode_log_avro(spark: SparkSession, tables_dir: str, mode: str = "PERMISSIVE") -> DataFrame:
    """Every decodable payload of the trade topic as its nested message."""
    return payloads.decoded_messages(trade_records(spark, tables_dir), mode).select(
        "partition", "offset", "data", "type"
    )


def log_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-topic records the ingest cannot decode (null or not a datum)."""
    return payloads.log_quarantine(trade_records(spark, tables_dir))


def avro_to_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.avro_to_json(trade_records(spark, tables_dir))


def decode_with_fallback(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payloads.decode_with_fallback(trade_records(spark, tables_dir)).select(
        "partition", "offset", "format", "doc"
    )


def ingest_trades(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """Rows the ingest appends to the trades table, one per trade of each record."""
    messages = payloads.decoded_messages(trade_records(spark, tables_dir))
    return trades.ingest_rows(messages, now)


def backfill_trades(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """The whole log ingested in one batch run; one ingest time for the run.

    Ids equal those of the streaming ingest, so a backfill followed by the
    stream does not give one trade two ids.
    """
    stamp = now or datetime.now()
    return ingest_trades(spark, tables_dir, stamp)


def _log_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    messages = payloads.decoded_messages(trade_records(spark, tables_dir))
    return trades.flatten_trades(messages, keys=("partition", "offset"), carry=("timestamp",))


def log_table_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the keyed trades table holds after ingesting the whole log.

    For each (symbol, trade millisecond) the latest record wins: greatest
    record time, then partition, offset and position.
    """
    wire = _log_trades(spark, tables_dir)
    order = F.struct("timestamp", "partition", "offset", "pos")
    best = F.max_by(F.struct("partition", "offset", "pos", "p", "v", "c"), order).alias("w")
    return wire.groupBy(F.col("s").alias("symbol"), F.col("t").alias("t")).agg(best).select(
        "symbol",
        epoch_ms_to_timestamp("t").alias("trade_timestamp"),
        "w.partition", "w.offset", "w.pos",
        F.col("w.p").alias("price"),
        F.col("w.v").alias("volume"),
        conditions_json("w.c").alias("trade_conditions"),
    )


def late_log_trades(spark: SparkSession, tables_dir: str, limit_ms: int = 60_000) -> DataFrame:
    """Trades that reached the log more than ``limit_ms`` after they happened."""
    wire = _log_trades(spark, tables_dir)
    lag = timestamp_to_epoch_ms("timestamp") - F.col("t")
    return wire.select("partition", "offset", "pos", F.col("s").alias("symbol"), "t", lag.alias("lag_ms")).where(
        F.col("lag_ms") > limit_ms
    )


def backfill_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-second averages rebuilt from the whole log, with no trade dropped."""
    rows = trades.rename_trade_columns(_log_trades(spark, tables_dir))
    return windows.averages_with_ids(windows.window_means(rows)).select(
        "uuid", "symbol", "window_start", "window_end", "trades", "price_volume_multiply"
    )


def upsert_trades(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    """The stored table (landed writes resolved per key) merged with the log's trades.

    A new row replaces the stored row of its key; among new rows of one key
    the latest record wins (record time, partition, offset, position).
    """
    return upsert_records(tables.landed_trades(spark, tables_dir), trade_records(spark, tables_dir), now)


def upsert_records(writes: DataFrame, records: DataFrame, now: datetime | None = None) -> DataFrame:
    """The table that ``writes`` resolve to, merged with the trades of log ``records``."""
    stamp = now or datetime.now()
    messages = payloads.decoded_messages(records)
    wire = trades.flatten_trades(messages, keys=("partition", "offset"), carry=("timestamp",))
    rows = trades.stamp_ingest_time(trades.assign_trade_id(trades.rename_trade_columns(wire)), stamp)
    order = F.struct("timestamp", "partition", "offset", "pos")
    return keyed.merge_writes(writes, rows, order)


def reconcile_trades(spark: SparkSession, tables_dir: str, stored: DataFrame) -> DataFrame:
    """Trades of the whole log that the ``stored`` table lacks or holds with another price or volume.

    The log is kept for a shorter time than the table, so trades that only the table has are not reported.
    """
    expected = log_table_state(spark, tables_dir).select("symbol", "trade_timestamp", "partition", "offset", "pos", "price", "volume")
    return keyed.differences(expected, stored, ["price", "volume"]).select(
        "symbol", "trade_timestamp", "status", "partition", "offset", "pos", "price", "volume", "stored_price", "stored_volume")


def ingest_versioned(records: DataFrame, schemas_by_id: dict[int, str], newest: int, quarantine: str) -> DataFrame:
    """Trades of messages that carry a schema id, under the newest schema; other records are written to ``quarantine``."""
    decoded = sinks.materialize(versioned.decode_versioned(
        records.select("partition", "offset", "value"), schemas_by_id, newest), "versioned-messages")
    versioned.versioned_quarantine(decoded).write.parquet(quarantine)
    return versioned.versioned_trades(decoded)

