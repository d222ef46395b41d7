"""Streaming jobs against their batch counterparts and direct replays,
including a stop and restart from the checkpoint part way through."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict, deque

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tradeloom.operators import keyed
from tradeloom.plans import audit_jobs, frame_jobs, log_jobs, table_jobs
from tradeloom.sources import sinks, tables
from tradeloom.streaming import pipelines, replay, stateful

ONCE = {"availableNow": True}


def run(query):
    query.awaitTermination()
    assert query.exception() is None, query.exception()


def staged_source(spark, df, order_col, pieces=4):
    folder = tempfile.mkdtemp(prefix="stream-src-")
    bounds = replay.range_bounds(df, order_col, pieces)
    return folder, bounds


def two_runs(spark, df, order_col, name, start):
    """Feed the first half of the pieces, run, feed the rest, run again."""
    folder, bounds = staged_source(spark, df, order_col)
    out = tempfile.mkdtemp(prefix="stream-out-")
    half = len(bounds) // 2
    replay.stage_pieces(df, folder, order_col, bounds, 0, half)
    run(start(tables.read_table_stream(spark, folder, name, max_files_per_trigger=1), out, f"{out}/checkpoint"))
    replay.stage_pieces(df, folder, order_col, bounds, half + 1)
    run(start(tables.read_table_stream(spark, folder, name, max_files_per_trigger=1), out, f"{out}/checkpoint"))
    return out


def log_in_order(spark, tables_dir):
    log = tables.log(spark, tables_dir)
    return log.withColumn("_order", F.col("partition").cast("long") * (1 << 40) + F.col("offset"))


def test_ingest_stream_equals_batch_across_restart(spark, small_dir):
    out = two_runs(spark, log_in_order(spark, small_dir), "_order", "trade_log",
                   lambda s, o, c: pipelines.ingest_pipeline(s, o, c, trigger=ONCE))
    got = pipelines.ingested_trades(spark, out).drop("ingest_timestamp")
    assert got.count() == got.select("partition", "offset", "pos").distinct().count()
    want = log_jobs.ingest_trades(spark, small_dir).drop("ingest_timestamp")
    assert_same_rows(got.toPandas(), want.toPandas())
    served = pipelines.keyed_trades(spark, out)
    assert served.count() == got.select("symbol", "trade_timestamp").distinct().count()


def test_audit_stream_equals_batch_across_restart(spark, small_dir):
    out = two_runs(spark, log_in_order(spark, small_dir), "_order", "trade_log",
                   lambda s, o, c: pipelines.audit_pipeline(s, o, c, trigger=ONCE))
    got = pipelines.audited_trades(spark, out)
    want = audit_jobs.audit_trades(spark, small_dir)
    assert_same_rows(got.toPandas(), want.toPandas())
    counters = pipelines.audit_counters(spark, out).first()
    batch = audit_jobs.consumer_metrics(spark, small_dir).first()
    assert (counters.messages_processed, counters.errors) == (batch.messages_processed, batch.errors)


def test_publish_stream_equals_batch_across_restart(spark, small_dir):
    frames = tables.frames(spark, small_dir)
    out = two_runs(spark, frames, "frame_id", "ws_frames",
                   lambda s, o, c: pipelines.publish_pipeline(s, o, c, trigger=ONCE))
    got = pipelines.published_values(spark, out)
    want = frame_jobs.publish_frames(spark, small_dir)
    assert_same_rows(got.toPandas(), want.toPandas())


def test_keyed_stream_equals_latest_per_key_with_a_retried_batch(spark, small_dir):
    writes = tables.landed_trades(spark, small_dir)
    folder, bounds = staged_source(spark, writes, "ingest_timestamp")
    out = tempfile.mkdtemp(prefix="stream-out-")
    replay.stage_pieces(writes, folder, "ingest_timestamp", bounds, 0, 1)
    src = tables.read_table_stream(spark, folder, "landed_trades", max_files_per_trigger=1)
    run(stateful.upsert_stream(src, out, f"{out}/checkpoint", trigger=ONCE))
    # Forget the last commit: the restart applies that batch a second time.
    commits = os.path.join(out, "checkpoint", "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for leftover in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, leftover)):
            os.remove(os.path.join(commits, leftover))
    replay.stage_pieces(writes, folder, "ingest_timestamp", bounds, 2)
    src = tables.read_table_stream(spark, folder, "landed_trades", max_files_per_trigger=1)
    run(stateful.upsert_stream(src, out, f"{out}/checkpoint", trigger=ONCE))
    got = stateful.keyed_table(spark, out)
    assert_same_rows(got.toPandas(), table_jobs.latest_per_key(spark, small_dir).toPandas())


def test_watchlist_stream_equals_batch(spark, small_dir):
    writes = tables.landed_trades(spark, small_dir)
    watch = tables.watchlist(spark, small_dir)
    out = two_runs(spark, writes, "ingest_timestamp", "landed_trades",
                   lambda s, o, c: stateful.watchlist_stream(s, watch, o, c, trigger=ONCE))
    got = spark.read.parquet(f"{out}/trades")
    want = table_jobs.watchlist_filter(spark, small_dir).select(*got.columns)
    assert_same_rows(got.toPandas(), want.toPandas())


def replay_admission(df: pd.DataFrame, max_requests=30, window_us=60_000_000):
    out = {}
    ordered = df.sort_values(["symbol", "ingest_us", "t_us", "uuid"], kind="stable")
    for symbol, rows in ordered.groupby("symbol", sort=False):
        recent: deque = deque()
        latest = None
        for ident, t in zip(rows.uuid, rows.t_us):
            latest = t if latest is None or t > latest else latest
            while recent and latest - recent[0] >= window_us:
                recent.popleft()
            ok = len(recent) < max_requests
            if ok:
                recent.append(latest)
            out[ident] = (latest, ok)
    return out


def test_admission_stream_equals_replay_across_restart(spark, small_dir):
    writes = tables.landed_trades(spark, small_dir)
    out = two_runs(spark, writes, "ingest_timestamp", "landed_trades",
                   lambda s, o, c: stateful.admission_stream(s, o, c, trigger=ONCE))
    got = spark.read.parquet(f"{out}/decisions").select(
        "uuid", F.unix_micros("event_time").alias("e"), "admitted").toPandas()
    src = writes.select("uuid", "symbol", F.unix_micros("ingest_timestamp").alias("ingest_us"),
                        F.unix_micros("trade_timestamp").alias("t_us")).toPandas()
    want = replay_admission(src)
    assert len(got) == len(src)
    assert {u: (int(e), bool(a)) for u, e, a in zip(got.uuid, got.e, got.admitted)} == want


def test_admission_decides_a_busy_symbol_piece_by_piece():
    # Made-up writes of one symbol, one every second.
    taken = []

    def pieces():
        for i in range(50):
            taken.append(i)
            times = range(i * 1_000_000_000, (i + 1) * 1_000_000_000, 1_000_000)
            yield pa.RecordBatch.from_pydict({
                "uuid": [f"u{t}" for t in times], "symbol": ["S"] * 1000, "event_us": list(times),
                "recent": pa.array([None] * 1000, pa.list_(pa.int64())), "ingest_us": list(times),
            })

    decided = stateful._admission_scan(30, 60_000_000)(pieces())
    first = next(decided)
    assert taken == [0] and len(first) == 1000
    rows = first.to_pylist() + [row for batch in decided for row in batch.to_pylist()]
    assert [r["admitted"] for r in rows[:-1]] == [t % 60 < 30 for t in range(50_000)]
    assert rows[-1]["event_us"] == 49_999_000_000 and len(rows[-1]["recent"]) <= 30


def replay_averages(df: pd.DataFrame, length_us=15_000_000, delay_us=15_000_000):
    state = defaultdict(lambda: [0.0, 0])
    emitted = {}
    watermark = None
    max_t = None
    for _, rows in df.sort_values("ingest_us").groupby("ingest_us", sort=True):
        for sym, t, pv in zip(rows.symbol, rows.t_us, rows.pv):
            start = t - t % length_us
            if watermark is not None and start + length_us <= watermark:
                continue
            state[(sym, start)][0] += pv
            state[(sym, start)][1] += 1
        max_t = rows.t_us.max() if max_t is None else max(max_t, rows.t_us.max())
        watermark = max_t - delay_us
        for key in [k for k in state if k[1] + length_us <= watermark]:
            s, n = state.pop(key)
            emitted[key] = (n, s / n)
    return emitted


def test_window_average_stream_equals_replay_across_restart(spark, small_dir):
    writes = tables.landed_trades(spark, small_dir)
    out = two_runs(spark, writes, "ingest_timestamp", "landed_trades",
                   lambda s, o, c: stateful.window_average_stream(s, o, c, trigger=ONCE))
    got = stateful.emitted_windows(spark, out).select(
        "symbol", F.unix_micros("window_start").alias("start"), "kept", "price_volume_multiply").toPandas()
    src = writes.select("symbol", F.unix_micros("ingest_timestamp").alias("ingest_us"),
                        F.unix_micros("trade_timestamp").alias("t_us"),
                        (F.col("price") * F.col("volume")).alias("pv")).toPandas()
    want = replay_averages(src)
    assert len(got) == len(want)
    for sym, start, kept, mean in zip(got.symbol, got.start, got.kept, got.price_volume_multiply):
        n, m = want[(sym, int(start))]
        assert kept == n and mean == pytest.approx(m, rel=1e-9)


def test_admission_decides_on_writes_read_hours_late(spark):
    # Made-up writes, one file a trigger; the fourth was ingested five hours before the others.
    folder, out = tempfile.mkdtemp(prefix="writes-"), tempfile.mkdtemp(prefix="stream-out-")
    for i, hour in enumerate([10, 11, 12, 7, 13, 14]):
        at = f"timestamp'2026-03-02 {hour:02d}:00:00'"
        spark.sql(f"select 'u{i}' uuid, 'S' symbol, '[]' trade_conditions, 1d price, 1d volume, {at} trade_timestamp, "
                  f"{at} ingest_timestamp").coalesce(1).write.mode("append").parquet(folder)
    source = tables.read_table_stream(spark, folder, "landed_trades", max_files_per_trigger=1)
    stateful.admission_stream(source, out, f"{out}/checkpoint", trigger=ONCE).awaitTermination()
    decided = spark.read.parquet(f"{out}/decisions").select("uuid").collect()
    assert sorted(r.uuid for r in decided) == [f"u{i}" for i in range(6)]


def test_admission_state_expires_by_ingest_time(spark):
    # Made-up writes (trade, ingest) in minutes after midnight, one file a trigger: state of 10:00 expires after 16:01.
    folder, out = tempfile.mkdtemp(prefix="writes-"), tempfile.mkdtemp(prefix="stream-out-")
    for i, (trade, ingest) in enumerate([(600, 600), (540, 961), (540, 962), (530, 962), (530, 963)]):
        at = lambda minutes: f"timestamp'2026-03-02 {minutes // 60:02d}:{minutes % 60:02d}:00'"
        spark.sql(f"select 'u{i}' uuid, 'S' symbol, '[]' trade_conditions, 1d price, 1d volume, {at(trade)} trade_timestamp, "
                  f"{at(ingest)} ingest_timestamp").coalesce(1).write.mode("append").parquet(folder)
    source = tables.read_table_stream(spark, folder, "landed_trades", max_files_per_trigger=1)
    stateful.admission_stream(source, out, f"{out}/checkpoint", max_requests=1, trigger=ONCE).awaitTermination()
    rows = spark.read.parquet(f"{out}/decisions").selectExpr("uuid", "hour(event_time) * 60 + minute(event_time) m", "admitted").collect()
    decided = {r.uuid: (r.m, r.admitted) for r in rows}
    # Clamped until the limit, then anew with its own time, which is itself expired by the next ingest.
    assert decided == {"u0": (600, True), "u1": (600, False), "u2": (540, True), "u3": (530, True), "u4": (530, True)}


def test_ingest_across_a_restart(spark, small_dir):
    out = two_runs(spark, log_in_order(spark, small_dir), "_order", "trade_log",
                   lambda s, o, c: pipelines.ingest_pipeline(s, o, c, trigger=ONCE))
    got = pipelines.ingested_trades(spark, out).drop("ingest_timestamp")
    want = log_jobs.ingest_trades(spark, small_dir).drop("ingest_timestamp")
    assert_same_rows(got.toPandas(), want.toPandas())


def test_resume_from_checkpoint(spark, small_dir):
    frames = tables.frames(spark, small_dir)
    folder, bounds = staged_source(spark, frames, "frame_id", pieces=2)
    out = tempfile.mkdtemp(prefix="stream-out-")
    replay.stage_pieces(frames, folder, "frame_id", bounds, 0, 0)
    source = tables.read_table_stream(spark, folder, "ws_frames")
    pipelines.resume_from_checkpoint(pipelines.publish_pipeline, source, out, f"{out}/checkpoint")
    first = pipelines.published_values(spark, out).count()
    replay.stage_pieces(frames, folder, "frame_id", bounds, 1)
    source = tables.read_table_stream(spark, folder, "ws_frames")
    pipelines.resume_from_checkpoint(pipelines.publish_pipeline, source, out, f"{out}/checkpoint")
    got = pipelines.published_values(spark, out)
    assert 0 < first < got.count()
    assert_same_rows(got.toPandas(), frame_jobs.publish_frames(spark, small_dir).toPandas())


def test_connectors_get_the_columns_of_their_target(spark, small_dir):
    """A table connector gets one row per key and a log connector unkeyed records; JSON files stand in for both."""
    out = tempfile.mkdtemp(prefix="connector-")
    log = tables.table_stream(spark, small_dir, "trade_log")
    run(pipelines.ingest_pipeline(log, out, f"{out}/checkpoint", trigger=ONCE, table_format="json",
                                  table_options={"path": f"{out}/table"}))
    table = spark.read.json(f"{out}/table")
    assert set(table.columns) == set(keyed.TABLE_COLUMNS)
    assert table.count() == table.select(*keyed.KEY).distinct().count() > 0

    values = spark.createDataFrame([(1, bytearray(b"a")), (2, bytearray(b"b"))], "frame_id long, value binary")
    sinks.log_sink(values, f"{out}/unused", 0, "ticks", "json", {"path": f"{out}/log", "ignoreNullFields": "false"})
    records = spark.read.json(f"{out}/log").collect()
    assert {(r.key, r.topic, r.value) for r in records} == {(None, "ticks", "YQ=="), (None, "ticks", "Yg==")}


def test_large_ranges_fill_several_files_and_one_micro_batch_each(spark):
    # Made-up frames whose text does not compress, so that every range is worth several files.
    frames = spark.range(200_000).selectExpr(
        "id frame_id", "timestamp_seconds(id) received_at", "concat(sha2(string(id), 512), sha2(string(-id), 512)) raw"
    )
    folder, out = tempfile.mkdtemp(prefix="stream-src-"), tempfile.mkdtemp(prefix="stream-out-")
    seen = []

    def handle(batch, batch_id):
        seen.append(tuple(batch.selectExpr("min(frame_id)", "max(frame_id)", "count(*)").first()))

    def catch_up():
        source = tables.read_table_stream(spark, folder, "ws_frames")
        run(source.writeStream.foreachBatch(handle).option("checkpointLocation", f"{out}/checkpoint").trigger(**ONCE).start())

    replay.replay_pieces(frames, folder, "frame_id", [59_999, 149_999], catch_up)
    assert seen == [(0, 59_999, 60_000), (60_000, 149_999, 90_000), (150_000, 199_999, 50_000)]
    assert len([f for f in os.listdir(folder) if f.endswith(".parquet")]) > 2 * len(seen)
