"""SQL (DuckDB dialect) stating the result of the jobs that plain SQL can describe.

Each constant reads the landed tables registered as views under their own
names (``landed_trades``, ``pv_averages``, ``watchlist``, ``trade_log``) and
returns the same columns as the job of the same name. The test suite runs
them against the Spark jobs.
"""

from __future__ import annotations

LATEST_WRITE_PER_KEY_SQL = """
SELECT symbol, trade_timestamp, uuid, trade_conditions, price, volume, ingest_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_timestamp
                               ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS rn
  FROM landed_trades)
WHERE rn = 1
"""

OVERWRITTEN_WRITES_SQL = """
SELECT uuid, symbol, trade_timestamp, price, volume, ingest_timestamp, winner_uuid
FROM (
  SELECT *, first_value(uuid) OVER (PARTITION BY symbol, trade_timestamp
                                    ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS winner_uuid
  FROM landed_trades)
WHERE uuid <> winner_uuid
"""

KEY_COLLISIONS_SQL = """
SELECT symbol, sum(n)::BIGINT AS rows, count(*) AS keys, count(*) FILTER (WHERE n >= 2) AS colliding_keys,
       (sum(n) - count(*))::BIGINT AS lost
FROM (SELECT symbol, trade_timestamp, count(*) AS n FROM landed_trades GROUP BY ALL)
GROUP BY symbol
"""

REPLAYED_TRADES_SQL = """
SELECT symbol, trade_timestamp, price, volume, trade_conditions, count(*) AS copies,
       min(ingest_timestamp) AS first_ingest, max(ingest_timestamp) AS last_ingest,
       arg_min(uuid, (ingest_timestamp, uuid)) AS first_uuid
FROM landed_trades
GROUP BY symbol, trade_timestamp, price, volume, trade_conditions
HAVING count(*) >= 2
"""

LATE_WRITES_SQL = """
SELECT uuid, symbol, trade_timestamp, ingest_timestamp,
       trunc((epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1000)::BIGINT AS lag_ms
FROM landed_trades
WHERE trunc((epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1000) > 15000
"""

INGEST_BATCHES_SQL = """
SELECT ingest_timestamp, count(*) AS rows, count(DISTINCT symbol) AS symbols,
       min(trade_timestamp) AS min_trade, max(trade_timestamp) AS max_trade,
       max(trunc((epoch_us(ingest_timestamp) - epoch_us(trade_timestamp)) / 1000))::BIGINT AS max_lag_ms
FROM landed_trades
GROUP BY ingest_timestamp
"""

LATEST_TRADES_SQL = """
SELECT row_number() OVER (ORDER BY trade_timestamp DESC)::INT AS rank, *
FROM (
  SELECT symbol, trade_timestamp, uuid, trade_conditions, price, volume, ingest_timestamp
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_timestamp
                                 ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS rn
    FROM landed_trades WHERE symbol = 'KRAVEX:ZORBUSDT')
  WHERE rn = 1
  ORDER BY trade_timestamp DESC
  LIMIT 100)
"""

LATEST_TRADES_ALL_SYMBOLS_SQL = """
SELECT symbol, rank, trade_timestamp, uuid, price, volume
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_timestamp DESC)::INT AS rank
  FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, trade_timestamp
                                 ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS rn
    FROM landed_trades)
  WHERE rn = 1)
WHERE rank <= 10
"""

TRADES_BETWEEN_SQL = """
SELECT symbol, trade_timestamp, uuid, trade_conditions, price, volume, ingest_timestamp
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_timestamp
                               ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS rn
  FROM landed_trades)
WHERE rn = 1 AND symbol = 'KRAVEX:ZORBUSDT'
  AND trade_timestamp >= TIMESTAMPTZ '2026-03-02 12:00:00+00'
  AND trade_timestamp < TIMESTAMPTZ '2026-03-02 13:00:00+00'
"""

WATCHLIST_FILTER_SQL = """
SELECT uuid, symbol, trade_conditions, price, volume, trade_timestamp, ingest_timestamp
FROM landed_trades
WHERE symbol IN (SELECT symbol FROM watchlist)
"""

WATCHLIST_COVERAGE_SQL = """
SELECT w.symbol, w.requests, w.first_requested, coalesce(t.trades, 0)::BIGINT AS trades, t.last_trade
FROM (SELECT symbol, count(*) AS requests, min(requested_at) AS first_requested FROM watchlist GROUP BY symbol) w
LEFT JOIN (SELECT symbol, count(*) AS trades, max(trade_timestamp) AS last_trade
           FROM landed_trades GROUP BY symbol) t USING (symbol)
"""

SLIDING_AVERAGE_SQL = """
SELECT symbol, window_start, window_start + INTERVAL 15 SECOND AS window_end,
       count(*) AS trades, avg(price * volume) AS price_volume_multiply
FROM (
  SELECT symbol, price, volume,
         make_timestamp(((epoch_us(trade_timestamp) // 5000000) - k) * 5000000)::TIMESTAMPTZ AS window_start
  FROM landed_trades, range(3) r(k))
GROUP BY symbol, window_start
"""

SYMBOL_VARIANTS_SQL = """
SELECT normalized, symbol, rows FROM (
  SELECT upper(trim(symbol)) AS normalized, symbol, count(*) AS rows,
         count(*) OVER (PARTITION BY upper(trim(symbol))) AS spellings
  FROM landed_trades GROUP BY symbol)
WHERE spellings >= 2
"""

AVERAGES_LATEST_PER_UUID_SQL = """
SELECT uuid, symbol, price_volume_multiply, ingest_timestamp, writes FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ingest_timestamp DESC) AS rn,
         count(*) OVER (PARTITION BY uuid) AS writes
  FROM pv_averages)
WHERE rn = 1
"""

LATEST_AVERAGE_PER_SYMBOL_SQL = """
SELECT symbol, uuid, price_volume_multiply, ingest_timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS rn
  FROM pv_averages WHERE symbol IS NOT NULL)
WHERE rn = 1
"""

AVERAGES_BY_SYMBOL_SQL = """
SELECT row_number() OVER (ORDER BY ingest_timestamp DESC, uuid) AS rank,
       uuid, symbol, price_volume_multiply, ingest_timestamp
FROM pv_averages WHERE symbol = 'KRAVEX:ZORBUSDT'
"""

LOG_PROGRESS_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS records, count(*) AS rows,
       min("offset") AS min_offset, max("offset") AS max_offset,
       min("timestamp") AS first_time, max("timestamp") AS last_time
FROM trade_log GROUP BY topic, "partition"
"""

LOG_OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM (
  SELECT topic, "partition", "offset",
         lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
  FROM (SELECT DISTINCT topic, "partition", "offset" FROM trade_log))
WHERE nxt > "offset" + 1
"""

REDELIVERED_LOG_ROWS_SQL = """
SELECT topic, "partition", "offset", count(*) AS copies
FROM trade_log GROUP BY ALL HAVING count(*) > 1
"""

DUPLICATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM trade_log
           WHERE topic = 'ticks.trades' AND value IS NOT NULL),
g AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS rn,
             first_value("partition") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS op,
             first_value("offset") OVER (PARTITION BY value ORDER BY "timestamp", "partition", "offset") AS oo
      FROM r)
SELECT "partition", "offset", op AS original_partition, oo AS original_offset FROM g WHERE rn > 1
"""


TRADE_GAPS_SQL = """
SELECT symbol, last_before, first_after, epoch_ms(first_after) - epoch_ms(last_before) AS gap_ms
FROM (
  SELECT symbol, trade_timestamp AS last_before,
         lead(trade_timestamp) OVER (PARTITION BY symbol ORDER BY trade_timestamp) AS first_after
  FROM (SELECT DISTINCT symbol, trade_timestamp FROM landed_trades))
WHERE epoch_ms(first_after) - epoch_ms(last_before) > 300000
"""


AVERAGES_ROLLUP_SQL = """
SELECT symbol, date_trunc('hour', ingest_timestamp) AS hour, count(*) AS windows,
       avg(price_volume_multiply) AS mean_price_volume, sum(writes)::BIGINT AS writes
FROM (
  SELECT *, row_number() OVER (PARTITION BY uuid ORDER BY ingest_timestamp DESC) AS rn,
         count(*) OVER (PARTITION BY uuid) AS writes
  FROM pv_averages)
WHERE rn = 1 AND symbol IS NOT NULL
GROUP BY ALL
"""

TRADES_WITH_AVERAGE_SQL = """
WITH stored AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_timestamp ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS rn
  FROM landed_trades),
averages AS (
  SELECT symbol, ingest_timestamp, arg_max(struct_pack(uuid := uuid, average := price_volume_multiply), lower(uuid)) AS row
  FROM pv_averages WHERE symbol IS NOT NULL GROUP BY ALL)
SELECT t.uuid, t.symbol, t.trade_timestamp, t.price * t.volume AS price_volume, a.row.uuid AS average_uuid,
       a.row.average AS price_volume_multiply, a.ingest_timestamp AS average_written
FROM (SELECT * FROM stored WHERE rn = 1) t
ASOF LEFT JOIN averages a ON t.symbol = a.symbol AND t.trade_timestamp >= a.ingest_timestamp
"""

TRADE_CANDLES_SQL = """
SELECT symbol, time_bucket(INTERVAL 1 MINUTE, trade_timestamp) AS candle_start, arg_min(price, trade_timestamp) AS open,
       max(price) AS high, min(price) AS low, arg_max(price, trade_timestamp) AS close, sum(volume) AS volume, count(*) AS trades
FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, trade_timestamp ORDER BY ingest_timestamp DESC, lower(uuid) DESC) AS rn
  FROM landed_trades)
WHERE rn = 1
GROUP BY ALL
"""


def result_sql() -> dict[str, str]:
    """Job name to the SQL that states its result."""
    return {
        "latest_per_key": LATEST_WRITE_PER_KEY_SQL,
        "overwritten_trades": OVERWRITTEN_WRITES_SQL,
        "key_collisions": KEY_COLLISIONS_SQL,
        "replayed_trades": REPLAYED_TRADES_SQL,
        "late_trades": LATE_WRITES_SQL,
        "ingest_batches": INGEST_BATCHES_SQL,
        "latest_trades": LATEST_TRADES_SQL,
        "latest_trades_all_symbols": LATEST_TRADES_ALL_SYMBOLS_SQL,
        "trades_between": TRADES_BETWEEN_SQL,
        "watchlist_filter": WATCHLIST_FILTER_SQL,
        "watchlist_coverage": WATCHLIST_COVERAGE_SQL,
        "sliding_average_15s": SLIDING_AVERAGE_SQL,
        "symbol_variants": SYMBOL_VARIANTS_SQL,
        "averages_latest_per_uuid": AVERAGES_LATEST_PER_UUID_SQL,
        "latest_average_per_symbol": LATEST_AVERAGE_PER_SYMBOL_SQL,
        "averages_by_symbol": AVERAGES_BY_SYMBOL_SQL,
        "log_progress": LOG_PROGRESS_SQL,
        "log_offset_gaps": LOG_OFFSET_GAPS_SQL,
        "redelivered_log_rows": REDELIVERED_LOG_ROWS_SQL,
        "duplicate_messages": DUPLICATE_MESSAGES_SQL,
        "trade_gaps": TRADE_GAPS_SQL,
        "averages_rollup": AVERAGES_ROLLUP_SQL,
        "trades_with_average": TRADES_WITH_AVERAGE_SQL,
        "trade_candles": TRADE_CANDLES_SQL,
    }
