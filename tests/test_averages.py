"""As-of joins, candles and the averages table kept by a stream, against direct searches."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tradeloom.operators import asof, windows
from tradeloom.plans import stream_jobs, table_jobs
from tradeloom.session import new_run_dir
from tradeloom.sources import tables
from tradeloom.streaming import replay
from tradeloom.streaming.averages_table import averages_table, averages_table_stream


def test_latest_before_matches_a_direct_search(spark):
    # Seconds after the epoch; made-up ties, null keys and times, and keys on one side only.
    left = [(i, "ab"[i % 2], i * 7 % 100) for i in range(60)] + [(60, None, 50), (61, "a", None), (62, "z", 50)]
    right = [("a", 10, "x"), ("a", 10, "y"), ("a", 63, "w"), ("b", 0, "v"), ("b", 49, "u"), ("b", 98, "t"), (None, 5, "s"), ("a", None, "r")]
    seconds = lambda name: F.timestamp_seconds(name).alias(name)
    a = spark.createDataFrame(left, "id int, k string, at int").select("id", "k", seconds("at"))
    b = spark.createDataFrame(right, "k string, seen int, tag string").select("k", seconds("seen"), "tag")
    got = asof.latest_before(a, b, "k", "at", "seen", F.col("tag"), stretch_seconds=20).select("id", "match.tag").collect()
    want = {}
    for i, k, at in left:
        earlier = [(seen, tag) for key, seen, tag in right if None not in (key, seen, at) and key == k and seen <= at]
        want[i] = max(earlier)[1] if earlier else None
    assert len(got) == len(left) and {r.id: r.tag for r in got} == want


def test_candles_count_nan_as_greatest(spark):
    nan = float("nan")
    rows = [("a", 0, 2.0, 1.0), ("a", 59, nan, 2.0), ("a", 60, -1.0, 0.0), ("b", 1, nan, 1.0)]
    trades = spark.createDataFrame(rows, "symbol string, at int, price double, volume double").withColumn("trade_timestamp", F.timestamp_seconds("at"))
    got = {(r.symbol, r.volume): str([r.open, r.high, r.low, r.close, r.trades]) for r in windows.candles(trades).collect()}
    assert got == {("a", 3.0): "[2.0, nan, 2.0, nan, 2]", ("a", 0.0): "[-1.0, -1.0, -1.0, -1.0, 1]", ("b", 1.0): "[nan, nan, nan, nan, 1]"}


def history(rows) -> dict:
    """Mean of each window after each write, adding trades one write at a time."""
    seen, out = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: r.ingest_timestamp):
        window = (r.symbol, int(r.trade_timestamp.timestamp()) // 15 * 15)
        seen[window].append(r.price * r.volume)
        out[(*window, r.ingest_timestamp)] = sum(seen[window]) / len(seen[window])
    return out


def as_history(table) -> dict:
    rows = table.collect()
    found = {(r.symbol, int(r.window_start.timestamp()), r.ingest_timestamp): r.price_volume_multiply for r in rows}
    assert len(found) == len(rows)
    return found


def test_averages_table_has_a_row_per_write_across_a_restart(spark, small_dir):
    writes = tables.landed_trades(spark, small_dir)
    want = history(writes.collect())
    assert as_history(stream_jobs.stream_averages_table(spark, small_dir)) == pytest.approx(want)

    # The same in small pieces, with a stop between them.
    run = new_run_dir(spark, "averages-restart")
    bounds = replay.range_bounds(writes, "ingest_timestamp", 4)
    for first, last in ((0, 1), (2, None)):
        replay.stage_pieces(writes, f"{run}/source", "ingest_timestamp", bounds, first, last)
        source = tables.read_table_stream(spark, f"{run}/source", "landed_trades", max_files_per_trigger=1)
        stream_jobs.run_to_end(averages_table_stream(source, run, f"{run}/checkpoint", trigger={"availableNow": True}))
    stored = averages_table(spark, run)
    assert as_history(stored) == pytest.approx(want)

    # The newest row of a window is its batch average.
    newest = stored.groupBy("uuid").agg(F.max_by("price_volume_multiply", "ingest_timestamp").alias("mean"))
    batch = {r.uuid: r.price_volume_multiply for r in table_jobs.running_average_15s(spark, small_dir).collect()}
    assert {r.uuid: r.mean for r in newest.collect()} == pytest.approx(batch)


def test_watermark_drops_late_trades_and_withholds_open_windows(spark):
    # Made-up trades (second of trade time, price), one file a trigger; the fourth comes after its window closed.
    folder, out = new_run_dir(spark, "trades"), new_run_dir(spark, "averages")
    for second, price in ((3, 2.0), (50, 4.0), (51, 8.0), (5, 100.0), (52, 6.0), (90, 1.0)):
        spark.sql(f"select 'u' uuid, 'S' symbol, '[]' trade_conditions, {price}d price, 1d volume, timestamp_seconds({second}) trade_timestamp, "
                  f"timestamp_seconds({second}) ingest_timestamp").coalesce(1).write.mode("append").parquet(folder)
    source = tables.read_table_stream(spark, folder, "landed_trades", max_files_per_trigger=1)
    means = windows.running_average_15s(source, watermark="15 seconds")
    stream_jobs.run_to_end(means.writeStream.format("parquet").option("path", f"{out}/rows").option(
        "checkpointLocation", f"{out}/checkpoint").outputMode("append").trigger(availableNow=True).start())
    got = {int(r.window_start.timestamp()): r.price_volume_multiply for r in spark.read.parquet(f"{out}/rows").collect()}
    assert got == {0: 2.0, 45: 6.0}
