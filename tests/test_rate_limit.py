"""Admission decisions checked against a direct, one-event-at-a-time replay."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pandas as pd

from tradeloom.operators import ratelimit
from tradeloom.plans import table_jobs

EPOCH = datetime(2026, 3, 2, tzinfo=timezone.utc)


def replay(events, max_requests, window_s):
    """Decide events one by one, keeping every admitted time per key."""
    admitted_times: dict = {}
    out = {}
    for key, t, ident in sorted(events, key=lambda e: (e[0] is not None, e[0] or "", e[1], e[2])):
        recent = [x for x in admitted_times.get(key, []) if (t - x).total_seconds() < window_s]
        if len(recent) < max_requests:
            recent.append(t)
            out[ident] = True
        else:
            out[ident] = False
        admitted_times[key] = recent
    return out


def run(spark, events, max_requests, window_s):
    df = spark.createDataFrame(
        [(ident, key, t) for key, t, ident in events], "uuid string, symbol string, trade_timestamp timestamp"
    )
    rows = ratelimit.rate_limit(df, max_requests=max_requests, window_seconds=window_s).collect()
    assert len(rows) == len(events)
    return {r.uuid: r.admitted for r in rows}


def test_limit_two_per_ten_seconds(spark):
    events = [("S", EPOCH + timedelta(seconds=s), f"e{s:02d}") for s in (0, 1, 2, 9, 10, 11, 12)]
    got = run(spark, events, 2, 10)
    assert sorted(k for k, v in got.items() if v) == ["e00", "e01", "e10", "e11"]


def test_random_events_match_replay(spark):
    rng = random.Random(7)
    events = []
    for i in range(3000):
        key = rng.choice(["HOT"] * 6 + ["A", "B", "c ", None])
        t = EPOCH + timedelta(milliseconds=rng.randrange(0, 200_000))
        events.append((key, t, f"id{i:05d}"))
    # Equal times within a key are ordered by id.
    events += [("HOT", EPOCH, f"tie{i}") for i in range(5)]
    assert run(spark, events, 5, 3) == replay(events, 5, 3)


def test_symbol_that_is_saturated_for_days(spark):
    """More events than the quota in every window for 100 hours, over many Arrow batches."""
    rng = random.Random(11)
    events = [("HOT", EPOCH + timedelta(seconds=rng.randrange(0, 360_000)), f"h{i:05d}") for i in range(40_000)]
    assert run(spark, events, 3, 60) == replay(events, 3, 60)


def test_events_without_time_are_refused(spark):
    assert run(spark, [("A", None, "x"), ("A", EPOCH, "y"), (None, None, "z")], 5, 10) == {"x": False, "y": True, "z": False}


def test_no_quota_admits_nothing(spark):
    assert run(spark, [("A", EPOCH, "x"), ("A", EPOCH, "y")], 0, 10) == {"x": False, "y": False}


def test_whole_table_matches_replay(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    got = table_jobs.rate_limit(spark, tables_dir).toPandas()
    src = pd.read_parquet(os.path.join(tables_dir, "landed_trades.parquet"), columns=["uuid", "symbol", "trade_timestamp"])
    expected = replay(list(zip(src.symbol, src.trade_timestamp, src.uuid)), 30, 60)
    assert len(got) == len(src)
    assert dict(zip(got.uuid, got.admitted)) == expected


def test_quiet_times_divide_a_busy_symbol(spark):
    # Made-up bursts of 100 events, one every minute and a half, with a limit over 30 seconds.
    times = [i * 90_000_000 + k * 400_000 for i in range(50) for k in range(100)]
    counts = spark.createDataFrame([(s, t, 1) for s in ("HOT", None) for t in times], "key string, t long, events long")
    cut = ratelimit.stretches(counts, 30_000_000)
    assert cut.count() == 2 * len(times)
    assert cut.select("key", "stretch").distinct().count() == 100
    assert ratelimit.stretches(counts, 60_000_000).select("key", "stretch").distinct().count() == 2
