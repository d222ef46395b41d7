"""Jobs whose result plain SQL can state, checked against DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from tests.compare import assert_same_rows
from tradeloom.plans import oracles, table_jobs

CASES = [
    ("latest_per_key", table_jobs.latest_per_key, oracles.LATEST_WRITE_PER_KEY_SQL),
    ("overwritten_trades", table_jobs.overwritten_trades, oracles.OVERWRITTEN_WRITES_SQL),
    ("key_collisions", table_jobs.key_collisions, oracles.KEY_COLLISIONS_SQL),
    ("replayed_trades", table_jobs.replayed_trades, oracles.REPLAYED_TRADES_SQL),
    ("late_trades", table_jobs.late_trades, oracles.LATE_WRITES_SQL),
    ("ingest_batches", table_jobs.ingest_batches, oracles.INGEST_BATCHES_SQL),
    ("latest_trades", table_jobs.latest_trades, oracles.LATEST_TRADES_SQL),
    ("latest_trades_all_symbols", table_jobs.latest_trades_all_symbols, oracles.LATEST_TRADES_ALL_SYMBOLS_SQL),
    ("trades_between", table_jobs.trades_between, oracles.TRADES_BETWEEN_SQL),
    ("watchlist_filter", table_jobs.watchlist_filter, oracles.WATCHLIST_FILTER_SQL),
    ("watchlist_coverage", table_jobs.watchlist_coverage, oracles.WATCHLIST_COVERAGE_SQL),
    ("sliding_average_15s", table_jobs.sliding_average_15s, oracles.SLIDING_AVERAGE_SQL),
    ("symbol_variants", table_jobs.symbol_variants, oracles.SYMBOL_VARIANTS_SQL),
    ("averages_latest_per_uuid", table_jobs.averages_latest_per_uuid, oracles.AVERAGES_LATEST_PER_UUID_SQL),
    ("latest_average_per_symbol", table_jobs.latest_average_per_symbol, oracles.LATEST_AVERAGE_PER_SYMBOL_SQL),
    ("averages_by_symbol", table_jobs.averages_by_symbol, oracles.AVERAGES_BY_SYMBOL_SQL),
    ("log_progress", table_jobs.log_progress, oracles.LOG_PROGRESS_SQL),
    ("log_offset_gaps", table_jobs.log_offset_gaps, oracles.LOG_OFFSET_GAPS_SQL),
    ("redelivered_log_rows", table_jobs.redelivered_log_rows, oracles.REDELIVERED_LOG_ROWS_SQL),
    ("duplicate_messages", table_jobs.duplicate_messages, oracles.DUPLICATE_MESSAGES_SQL),
    ("trade_gaps", table_jobs.trade_gaps, oracles.TRADE_GAPS_SQL),
    ("averages_rollup", table_jobs.averages_rollup, oracles.AVERAGES_ROLLUP_SQL),
    ("trades_with_average", table_jobs.trades_with_average, oracles.TRADES_WITH_AVERAGE_SQL),
    ("trade_candles", table_jobs.trade_candles, oracles.TRADE_CANDLES_SQL),
]


def duckdb_result(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("landed_trades", "pv_averages", "watchlist", "trade_log", "ws_frames"):
        path = os.path.join(tables_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_result_sql(spark, data_root, folder, name, job, sql):
    tables_dir = os.path.join(data_root, folder)
    actual = job(spark, tables_dir).toPandas()
    expected = duckdb_result(tables_dir, sql)
    assert_same_rows(actual, expected)
