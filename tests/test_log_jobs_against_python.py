"""Log and frame jobs against direct Python computations on the test tables."""

from __future__ import annotations

import json
import math
import os
from collections import defaultdict

import pandas as pd
import pytest
from tradeloom.plans import audit_jobs, frame_jobs, log_jobs, table_jobs


@pytest.fixture(scope="module")
def tables_dir(data_root):
    return os.path.join(data_root, "sf0.01")


def epoch_ms(ts) -> int:
    return int(pd.Timestamp(ts).value // 1_000_000)


def test_ingest_ids_are_stable_and_unique(spark, tables_dir):
    first = {(r.partition, r.offset, r.pos): r.uuid for r in log_jobs.backfill_trades(spark, tables_dir).collect()}
    again = {(r.partition, r.offset, r.pos): r.uuid for r in log_jobs.backfill_trades(spark, tables_dir).collect()}
    assert first == again
    assert len(set(first.values())) == len(first)


def test_trade_lines_parse_back(spark, tables_dir):
    lines = audit_jobs.trade_lines(spark, tables_dir).collect()
    audit = {(r.partition, r.offset, r.pos): r for r in audit_jobs.audit_trades(spark, tables_dir).collect()}
    assert len(lines) == len(audit)
    for r in lines:
        a = audit[(r.partition, r.offset, r.pos)]
        assert r.line.startswith(f"Trade(symbol='{a.symbol if a.symbol is not None else 'None'}', price=")
        price = r.line.split(", price=")[1].split(", volume=")[0]
        assert float(price) == a.price or (math.isnan(a.price) and price.lower() == "nan")
        assert f", timestamp={a.timestamp}, " in r.line and r.line.endswith(")")


def test_duplicate_frames(spark, tables_dir):
    frames = pd.read_parquet(os.path.join(tables_dir, "ws_frames.parquet"))
    groups = defaultdict(list)
    for fid, at, raw in zip(frames.frame_id, frames.received_at, frames.raw):
        try:
            doc = json.loads(raw)
        except ValueError:
            continue
        if isinstance(doc, dict) and "data" in doc:
            groups[raw].append((pd.Timestamp(at).value, int(fid)))
    want = {}
    for members in groups.values():
        members.sort()
        first_at, first_id = members[0]
        for at, fid in members[1:]:
            want[fid] = (first_id, (at - first_at) // 1_000_000)
    got = {r.frame_id: (r.first_frame_id, r.delay_ms) for r in frame_jobs.duplicate_frames(spark, tables_dir).collect()}
    assert got == want


def test_read_log_from_offsets(spark, tables_dir):
    log = pd.read_parquet(os.path.join(tables_dir, "trade_log.parquet"))
    starts = {0: 100, 2: 5}
    rows = table_jobs.read_log(spark, tables_dir, "ticks.trades", starts).collect()
    trades = log[log.topic == "ticks.trades"].drop_duplicates(["partition", "offset"])
    keep = trades[trades.apply(lambda r: r.offset >= starts.get(int(r.partition), 0), axis=1)]
    assert {(r.partition, r.offset) for r in rows} == set(zip(keep.partition, keep.offset))
