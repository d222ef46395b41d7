"""Jobs over the stored tables: the history of trade writes
(``landed_trades``), the stored 15-second averages (``pv_averages``) and the
subscription requests (``watchlist``), plus health reports on the log.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.operators import asof, history, keyed, logstats, lookups, payloads, ratelimit, trades, watchlist, windows
from tradeloom.plans.log_jobs import trade_records
from tradeloom.schemas import TRADE_TOPIC
from tradeloom.session import new_run_dir
from tradeloom.sources import sinks, tables

HOT_SYMBOL = "KRAVEX:ZORBUSDT"
RANGE_START = datetime(2026, 3, 2, 12, 0, 0, tzinfo=timezone.utc)
RANGE_END = datetime(2026, 3, 2, 13, 0, 0, tzinfo=timezone.utc)


def writes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.landed_trades(spark, tables_dir)


def latest_per_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the keyed table holds: the latest write of each (symbol, trade time)."""
    return keyed.latest_per_key(writes(spark, tables_dir))


def trades_with_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each trade of the keyed table beside its symbol's average at that time."""
    return asof.trades_with_average(latest_per_key(spark, tables_dir), tables.averages(spark, tables_dir))


def republish_trades(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Publish the keyed table's trades to the message log again, one message each; what cannot be encoded is set aside."""
    out_dir = out_dir or new_run_dir(spark, "republish")
    stored = sinks.materialize(latest_per_key(spark, tables_dir), "stored-trades")
    sinks.log_sink(payloads.encode_avro(trades.trade_messages(stored)), f"{out_dir}/log", 0, TRADE_TOPIC)
    sinks.write_batch(trades.unpublishable_trades(stored), f"{out_dir}/quarantine", 0)
    return sinks.read_batches(spark, f"{out_dir}/log").select("uuid", "value")


def trade_candles(spark: SparkSession, tables_dir: str, length: str = "1 minute") -> DataFrame:
    """Price candles of the keyed table; overwritten writes and replays do not count."""
    return windows.candles(latest_per_key(spark, tables_dir), length)


def overwritten_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.overwritten_writes(writes(spark, tables_dir))


def key_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.key_collisions(writes(spark, tables_dir))


def replayed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.replayed_trades(writes(spark, tables_dir))


def late_trades(spark: SparkSession, tables_dir: str, limit_ms: int = history.WATERMARK_MS) -> DataFrame:
    return history.late_trades(writes(spark, tables_dir), limit_ms)


def ingest_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ingest_lag_quantiles(writes(spark, tables_dir))


def partition_size_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.partition_size_estimate(writes(spark, tables_dir))


def ingest_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ingest_batches(writes(spark, tables_dir))


def ingest_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.ingest_throughput(writes(spark, tables_dir))


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.symbol_variants(writes(spark, tables_dir))


def latest_trades(spark: SparkSession, tables_dir: str, symbol: str = HOT_SYMBOL, n: int = 100) -> DataFrame:
    return lookups.latest_trades(latest_per_key(spark, tables_dir), symbol, n)


def latest_trades_all_symbols(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return lookups.latest_trades_all_symbols(latest_per_key(spark, tables_dir), n)


def trades_between(spark: SparkSession, tables_dir: str, symbol: str = HOT_SYMBOL,
                   start: datetime = RANGE_START, end: datetime = RANGE_END) -> DataFrame:
    return lookups.trades_between(latest_per_key(spark, tables_dir), symbol, start, end)


def _ids(spark: SparkSession, tables_dir: str, ids) -> DataFrame:
    if ids is None:
        ids = writes(spark, tables_dir).select("uuid")
    return lookups.id_list(spark, ids)


def trade_by_id(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Stored trades by id; with no ids given, every id ever written is looked up."""
    return lookups.trade_by_id(writes(spark, tables_dir), _ids(spark, tables_dir, ids))


def trade_history_by_id(spark: SparkSession, tables_dir: str, ids=None) -> DataFrame:
    """Writes by id with whether each still stands; defaults to every id."""
    return lookups.trade_history_by_id(writes(spark, tables_dir), _ids(spark, tables_dir, ids))


def watchlist_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    kept = watchlist.watchlist_filter(writes(spark, tables_dir), tables.watchlist(spark, tables_dir))
    return kept.select("uuid", "symbol", "trade_conditions", "price", "volume", "trade_timestamp",
                       "ingest_timestamp")


def watchlist_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return watchlist.watchlist_coverage(tables.watchlist(spark, tables_dir), writes(spark, tables_dir))


def running_average_15s(spark: SparkSession, tables_dir: str, now: datetime | None = None) -> DataFrame:
    return windows.running_average_15s(writes(spark, tables_dir), now)


def sliding_average_15s(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.sliding_average_15s(writes(spark, tables_dir))


def rate_limit(spark: SparkSession, tables_dir: str, max_requests: int = ratelimit.MAX_REQUESTS,
               window_seconds: float = ratelimit.WINDOW_SECONDS) -> DataFrame:
    events = writes(spark, tables_dir).select("uuid", "symbol", "trade_timestamp")
    return ratelimit.rate_limit(events, max_requests=max_requests, window_seconds=window_seconds).select(
        "uuid", "symbol", "trade_timestamp", "admitted"
    )


def rate_limit_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratelimit.admission_summary(rate_limit(spark, tables_dir))


def averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.averages(spark, tables_dir)


def averages_by_symbol(spark: SparkSession, tables_dir: str, symbol: str = HOT_SYMBOL) -> DataFrame:
    return lookups.averages_by_symbol(averages(spark, tables_dir), symbol)


def most_written_window(avg: DataFrame) -> str | None:
    """The window id with the most stored values (smallest id on ties)."""
    row = (avg.groupBy("uuid").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.col("n").desc(), F.col("uuid")).select("uuid").first())
    return row[0] if row else None


def averages_by_uuid(spark: SparkSession, tables_dir: str, window_id: str | None = None) -> DataFrame:
    """All values of one window; by default the most rewritten window."""
    avg = averages(spark, tables_dir)
    if window_id is None:
        window_id = most_written_window(avg) or ""
    return lookups.averages_by_uuid(avg, window_id)


def averages_latest_per_uuid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.averages_latest_per_uuid(averages(spark, tables_dir))


def averages_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.averages_rollup(averages(spark, tables_dir))


def latest_average_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.latest_average_per_symbol(averages(spark, tables_dir))


def log_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.log_progress(tables.log(spark, tables_dir))


def log_offset_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.log_offset_gaps(tables.log(spark, tables_dir))


def trade_gaps(spark: SparkSession, tables_dir: str, min_gap_ms: int = 300_000) -> DataFrame:
    """Silences in a symbol's stored trades longer than ``min_gap_ms``."""
    return logstats.trade_gaps(writes(spark, tables_dir), min_gap_ms)


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of record time and reason, how many trade-topic records the
    ingest quarantines: a rising count means a producer sends bad payloads."""
    q = payloads.log_quarantine(trade_records(spark, tables_dir))
    return q.groupBy(F.date_trunc("hour", "timestamp").alias("hour"), "reason").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("partition").alias("partitions"),
    )


def redelivered_log_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.redelivered_log_rows(tables.log(spark, tables_dir))


def duplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logstats.duplicate_messages(trade_records(spark, tables_dir))


def read_log(spark: SparkSession, tables_dir: str, topic: str = "ticks.trades",
             starting_offsets: dict | None = None) -> DataFrame:
    """One topic of the log from per-partition starting offsets (default earliest)."""
    from tradeloom.sources.log import read_log as read

    return read(tables.log(spark, tables_dir), topic, starting_offsets)
