"""Jobs over the stored trades and averages against direct pandas computations."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from tradeloom.plans import table_jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_root):
    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def landed(tables_dir):
    df = pd.read_parquet(os.path.join(tables_dir, "landed_trades.parquet"))
    df["i_us"] = df.ingest_timestamp.astype("datetime64[us, UTC]").astype("int64")
    df["t_us"] = df.trade_timestamp.astype("datetime64[us, UTC]").astype("int64")
    df["lag_ms"] = np.trunc((df.i_us - df.t_us) / 1000).astype("int64")
    return df


def test_lag_quantiles_are_within_rank_tolerance(spark, tables_dir, landed):
    got = {r.symbol: r for r in table_jobs.ingest_lag_quantiles(spark, tables_dir).collect()}
    assert set(got) == set(landed.symbol)
    for symbol, rows in landed.groupby("symbol"):
        lags = np.sort(rows.lag_ms.to_numpy())
        n = len(lags)
        r = got[symbol]
        assert r.rows == n and r.max_lag_ms == lags[-1]
        for q, value in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = math.ceil(q * n)
            lo = np.searchsorted(lags, value, side="left") + 1
            hi = np.searchsorted(lags, value, side="right")
            assert lo <= hi, (symbol, q, value)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (symbol, q, value, lo, hi, target)


def test_key_estimates_within_five_percent(spark, tables_dir, landed):
    got = {r.symbol: r for r in table_jobs.partition_size_estimate(spark, tables_dir).collect()}
    for symbol, rows in landed.groupby("symbol"):
        exact = rows.trade_timestamp.nunique()
        assert got[symbol].rows == len(rows)
        assert abs(got[symbol].keys_estimate - exact) <= 0.05 * exact


def test_running_average(spark, tables_dir, landed):
    df = landed.assign(start=landed.t_us - landed.t_us % 15_000_000, pv=landed.price * landed.volume)
    want = df.groupby(["symbol", "start"]).pv.mean()
    got = table_jobs.running_average_15s(spark, tables_dir).toPandas()
    assert len(got) == len(want)
    assert got.uuid.nunique() == len(got)
    starts = got.window_start.astype("datetime64[us]").astype("int64")
    for symbol, start, mean in zip(got.symbol, starts, got.price_volume_multiply):
        assert math.isclose(mean, want[(symbol, start)], rel_tol=1e-9, abs_tol=1e-9)


def test_id_lookups_with_odd_spellings(spark, tables_dir, landed):
    latest = landed.sort_values(["ingest_timestamp", "uuid"], key=lambda s: s.str.lower() if s.dtype == object else s)
    winners = latest.groupby(["symbol", "trade_timestamp"]).tail(1)
    winner_ids = set(winners.uuid.str.lower())
    sample = list(landed.uuid[::7])
    ids = [u.upper() for u in sample[::2]] + [f"  {u}\t" for u in sample[1::2]] + ["not-a-uuid", None, sample[0]]
    found = {r.uuid for r in table_jobs.trade_by_id(spark, tables_dir, ids).collect()}
    assert found == {u for u in sample if u.lower() in winner_ids}
    history = {r.uuid: r.current for r in table_jobs.trade_history_by_id(spark, tables_dir, ids).collect()}
    assert history == {u: u.lower() in winner_ids for u in sample}


def test_rate_limit_summary_adds_up(spark, tables_dir, landed):
    rows = table_jobs.rate_limit_summary(spark, tables_dir).collect()
    counts = landed.symbol.value_counts()
    for r in rows:
        assert r.events == counts[r.symbol] and r.admitted + r.refused == r.events
        assert r.admitted >= min(30, r.events)


def test_averages_by_uuid(spark, tables_dir):
    avg = pd.read_parquet(os.path.join(tables_dir, "pv_averages.parquet"))
    target = avg.uuid.value_counts().sort_index().idxmax()
    rows = table_jobs.averages_by_uuid(spark, tables_dir, target.upper()).collect()
    want = avg[avg.uuid.str.lower() == target.lower()].sort_values("ingest_timestamp", ascending=False)
    assert sorted(r.rank for r in rows) == list(range(1, len(want) + 1))
    by_rank = sorted(rows, key=lambda r: r.rank)
    assert [pd.Timestamp(r.ingest_timestamp).value for r in by_rank] == [
        pd.Timestamp(t).tz_localize(None).value if pd.Timestamp(t).tzinfo else pd.Timestamp(t).value
        for t in want.ingest_timestamp
    ]


def test_ingest_throughput(spark, tables_dir, landed):
    df = landed.assign(minute=landed.ingest_timestamp.dt.floor("min"))
    got = {pd.Timestamp(r.minute).value // 1000: r for r in table_jobs.ingest_throughput(spark, tables_dir).collect()}
    assert len(got) == df.minute.nunique()
    for minute, rows in df.groupby("minute"):
        r = got[pd.Timestamp(minute).tz_convert(None).value // 1000]
        assert (r.rows, r.batches, r.symbols) == (len(rows), rows.ingest_timestamp.nunique(), rows.symbol.nunique())
        lags = np.sort(rows.lag_ms.to_numpy())
        target = math.ceil(0.5 * len(lags))
        lo = np.searchsorted(lags, r.median_lag_ms, side="left") + 1
        hi = np.searchsorted(lags, r.median_lag_ms, side="right")
        assert lo <= hi and lo - 0.01 * len(lags) - 1 <= target <= hi + 0.01 * len(lags) + 1
