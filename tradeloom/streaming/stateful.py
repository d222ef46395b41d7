"""Stateful streaming operators over the stream of trade writes.

The writes arrive in ingest micro-batches (one ``ingest_timestamp`` each).
A Spark micro-batch may carry many ingest batches, so every operator here
orders its work by ``ingest_timestamp`` inside a micro-batch: its result is
the same however the ingest batches are grouped into triggers, and the same
after a stop and restart from the checkpoint.

* ``upsert_stream``: the keyed table, merged batch by batch (merge on read).
* ``watchlist_stream``: a stream-static semi join with the watchlist.
* ``admission_stream``: per-symbol admission, scanning each symbol's writes in order.
* ``window_average_stream``: 15-second averages with a watermark that
  advances after every ingest batch.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeloom.functions.columns import price_volume
from tradeloom.operators import keyed, ratelimit, watchlist
from tradeloom.operators.windows import window_uuid
from tradeloom.session import ship_package
from tradeloom.sources import sinks


def _start(df: DataFrame, handler, checkpoint: str, trigger: dict | None, name: str | None) -> StreamingQuery:
    writer = df.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _state_before(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame | None:
    """The state that the latest micro-batch before ``batch_id`` left, or None.

    Micro-batch ids are consecutive, so it is the previous batch's version;
    scanning all versions is the fallback.
    """
    state = sinks.read_batches(spark, sinks.batch_folder(state_dir, batch_id - 1)) if batch_id else None
    if state is None and batch_id:
        every = sinks.read_batches(spark, state_dir)
        if every is not None:
            every = every.where(F.col("batch_id") < batch_id)
            last = every.agg(F.max("batch_id")).first()[0]
            state = None if last is None else every.where(F.col("batch_id") == last).drop("batch_id")
    return state


# ---------------------------------------------------------------- keyed table

def upsert_stream(writes_stream: DataFrame, out_dir: str, checkpoint: str,
                  trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Maintain the keyed trades table from the stream of writes.

    Each micro-batch is reduced to one row per key (latest ingest time, then
    greatest id) and written as a delta folder ``batch_id=<N>`` with
    overwrite, so re-applying a batch after a failure changes nothing. The
    table is the key-resolved union of the deltas (``keyed_table``); the
    resolution is associative, so it equals applying the batches in order.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(keyed.latest_per_key(batch), f"{out_dir}/deltas", batch_id)

    return _start(writes_stream, handle, checkpoint, trigger, name)


def keyed_table(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """The keyed table: deltas resolved per key on read."""
    deltas = sinks.read_batches(spark, f"{out_dir}/deltas")
    return None if deltas is None else keyed.latest_per_key(deltas.select(*keyed.TABLE_COLUMNS))


# ---------------------------------------------------------------- watchlist

def watchlist_stream(writes_stream: DataFrame, watch: DataFrame, out_dir: str, checkpoint: str,
                     trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Trades of subscribed symbols, appended to a Parquet file sink
    (exactly-once through the sink's own log)."""
    kept = watchlist.watchlist_filter(writes_stream, watch).select(
        "uuid", "symbol", "price", "volume", "trade_timestamp", "ingest_timestamp"
    )
    writer = kept.writeStream.format("parquet").option("checkpointLocation", checkpoint).option(
        "path", f"{out_dir}/trades"
    ).outputMode("append")
    if trigger:
        writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    return writer.start()


# ---------------------------------------------------------------- admission

# How long after a trade its write may still come before the symbol's state expires.
LATENESS_SECONDS = 6 * 3600
ADMISSION_SCAN = "uuid string, symbol string, event_us long, admitted boolean, recent array<long>"


def _admission_scan(max_requests: int, window_us: int, lateness_us: int = LATENESS_SECONDS * 1_000_000):
    """Decide writes that come sorted by symbol, holding only the current symbol's recent times.

    A row with ``recent`` is a symbol's state and comes before its writes; one
    such row with the new state follows them.
    """
    schema = pa.schema([("uuid", pa.string()), ("symbol", pa.string()), ("event_us", pa.int64()),
                        ("admitted", pa.bool_()), ("recent", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        started, current, recent, latest, write = False, None, deque(), None, None

        def left() -> tuple:
            return None, current, latest, None, [t for t in recent if latest - t < window_us]

        for batch in batches:
            out = []
            columns = (batch.column(c).to_pylist() for c in ("uuid", "symbol", "event_us", "recent", "ingest_us"))
            for ident, symbol, t, state, ingested in zip(*columns):
                if not started or symbol != current:
                    if started:
                        out.append(left())
                    started, current, recent, latest, write = True, symbol, deque(), None, None
                if state is not None:
                    recent, latest = deque(state), t
                    continue
                if ingested != write:
                    write = ingested
                    if latest is not None and ingested is not None and ingested > latest + window_us + lateness_us:
                        recent, latest = deque(), None
                if t is not None and (latest is None or t > latest):
                    latest = t
                admitted = latest is not None and ratelimit.admit([latest], recent, max_requests, window_us)[0]
                out.append((ident, symbol, latest, admitted, None))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)
        if started:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(left(), schema)], schema=schema)

    return run


def admission_stream(writes_stream: DataFrame, out_dir: str, checkpoint: str,
                     max_requests: int = ratelimit.MAX_REQUESTS,
                     window_seconds: float = ratelimit.WINDOW_SECONDS, lateness_seconds: float = LATENESS_SECONDS,
                     trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """Per-symbol admission on the stream of writes.

    Within a trigger, a symbol's events are taken in order of (ingest time,
    trade time, id); an event's time is clamped to its symbol's latest event
    time, so time never goes back. The state per symbol is the admitted
    times still inside the window (at most ``max_requests``) and the latest
    event time. It is kept as versioned state next to the decisions, keyed by
    micro-batch, so a retried micro-batch starts from the same state. The state of a
    symbol expires for writes ingested more than a window and ``lateness_seconds`` after its latest event
    time: these start anew with their own time. Every write gets its decision, however late it is read. A symbol's
    writes are sorted by Spark, which spills, and are never held together.
    """
    ship_package()
    window_us = int(round(window_seconds * 1_000_000))
    spark = writes_stream.sparkSession
    state_dir = f"{out_dir}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "uuid", "symbol", F.unix_micros("trade_timestamp").alias("event_us"),
            F.lit(None).cast("array<long>").alias("recent"), F.unix_micros("ingest_timestamp").alias("ingest_us"),
        )
        state = _state_before(spark, state_dir, batch_id)
        if state is not None:
            rows = rows.unionByName(state, allowMissingColumns=True)
        ordered = rows.repartition("symbol").sortWithinPartitions(
            "symbol", F.col("recent").isNull(), "ingest_us", F.col("event_us").asc_nulls_last(), "uuid"
        )
        decided = ordered.mapInArrow(_admission_scan(max_requests, window_us, int(lateness_seconds * 1_000_000)), ADMISSION_SCAN).persist()
        sinks.write_batch(decided.where("recent is null").select(
            "uuid", "symbol", F.timestamp_micros("event_us").alias("event_time"), "admitted"
        ), f"{out_dir}/decisions", batch_id)
        sinks.write_batch(decided.where("recent is not null").select("symbol", "event_us", "recent"), state_dir, batch_id)
        decided.unpersist()

    return _start(writes_stream, handle, checkpoint, trigger, name)


# ---------------------------------------------------------------- windowed average

WINDOW_SECONDS = 15
WATERMARK_SECONDS = 15


def _per_ingest_watermarks(batch: DataFrame, previous_max_us) -> DataFrame:
    """For each ingest batch in ``batch``: the watermark left by all earlier
    ingest batches (greatest trade time so far minus the delay).

    A running maximum over ingest batches, computed in two levels so no
    single task orders all of them: per hour of ingest time, then within
    each hour.
    """
    per_ingest = batch.groupBy("ingest_timestamp").agg(F.max(F.unix_micros("trade_timestamp")).alias("m"))
    per_ingest = per_ingest.withColumn("_hour", F.date_trunc("hour", "ingest_timestamp"))
    hours = per_ingest.groupBy("_hour").agg(F.max("m").alias("hm"))
    before_hour = hours.withColumn(
        "before_hour", F.max("hm").over(Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_hour", "before_hour")
    w = Window.partitionBy("_hour").orderBy("ingest_timestamp").rowsBetween(Window.unboundedPreceding, -1)
    within = per_ingest.withColumn("before_in_hour", F.max("m").over(w)).join(before_hour, "_hour")
    seen = F.greatest(F.col("before_hour"), F.col("before_in_hour"),
                      F.lit(previous_max_us).cast("long") if previous_max_us is not None else F.lit(None).cast("long"))
    return within.select("ingest_timestamp", (seen - WATERMARK_SECONDS * 1_000_000).alias("wm_before_us"))


def window_average_stream(writes_stream: DataFrame, out_dir: str, checkpoint: str,
                          trigger: dict | None = None, name: str | None = None) -> StreamingQuery:
    """15-second averages with a 15-second watermark, emitted once in append mode.

    After every ingest batch the watermark becomes the greatest trade time
    seen minus 15 s. A write is dropped when its window ends at or before
    the watermark left by the earlier ingest batches; a window is emitted
    when its end is at or before the watermark, and its state is dropped.
    Open windows (partial sums and counts) and the greatest trade time are
    kept as versioned state next to the checkpoint, keyed by micro-batch,
    so a retried micro-batch starts from the same state.
    """
    spark = writes_stream.sparkSession
    state_dir = f"{out_dir}/state"
    length_us = WINDOW_SECONDS * 1_000_000

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.select("symbol", "ingest_timestamp", "trade_timestamp", "price", "volume").persist()
        prev_state = _state_before(spark, state_dir, batch_id)
        prev_open = None
        prev_max = None
        if prev_state is not None:
            prev_state = prev_state.cache()
            marks = prev_state.where(F.col("kind") == "mark").select("max_us").first()
            prev_max = marks[0] if marks else None
            prev_open = prev_state.where(F.col("kind") == "open")
        marks = _per_ingest_watermarks(batch, prev_max)
        start_us = F.unix_micros("trade_timestamp") - F.pmod(F.unix_micros("trade_timestamp"), F.lit(length_us))
        rows = batch.select("symbol", "ingest_timestamp", "trade_timestamp",
                            price_volume().alias("pv"), start_us.alias("start_us"))
        kept = rows.join(marks, "ingest_timestamp").where(
            F.col("wm_before_us").isNull() | (F.col("start_us") + length_us > F.col("wm_before_us"))
        )
        partial = kept.groupBy("symbol", "start_us").agg(F.sum("pv").alias("s"), F.count(F.lit(1)).alias("n"))
        if prev_open is not None:
            partial = partial.unionByName(prev_open.select("symbol", "start_us", "s", "n")).groupBy(
                "symbol", "start_us").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        batch_max = batch.agg(F.max(F.unix_micros("trade_timestamp"))).first()[0]
        seen = [v for v in (prev_max, batch_max) if v is not None]
        new_max = max(seen) if seen else None
        wm_after = None if new_max is None else new_max - WATERMARK_SECONDS * 1_000_000
        partial = partial.cache()
        closed = partial.where(F.lit(wm_after).isNotNull() & (F.col("start_us") + length_us <= F.lit(wm_after)))
        emitted = closed.select(
            "symbol",
            F.timestamp_micros("start_us").alias("window_start"),
            F.timestamp_micros(F.col("start_us") + length_us).alias("window_end"),
            F.col("n").alias("kept"),
            (F.col("s") / F.col("n")).alias("price_volume_multiply"),
        )
        sinks.write_batch(emitted, f"{out_dir}/windows", batch_id)
        still_open = partial.where(F.lit(wm_after).isNull() | (F.col("start_us") + length_us > F.lit(wm_after)))
        state = still_open.select(F.lit("open").alias("kind"), "symbol", "start_us", "s", "n",
                                  F.lit(None).cast("long").alias("max_us")).unionByName(
            spark.createDataFrame([("mark", None, None, None, None, new_max)],
                                  "kind string, symbol string, start_us long, s double, n long, max_us long"))
        sinks.write_batch(state, state_dir, batch_id)
        partial.unpersist()
        batch.unpersist()
        if prev_state is not None:
            prev_state.unpersist()

    return _start(writes_stream, handle, checkpoint, trigger, name)


def emitted_windows(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Windows emitted so far (each exactly once), with their window id."""
    rows = sinks.read_batches(spark, f"{out_dir}/windows")
    if rows is None:
        return None
    return rows.select("symbol", "window_start", "window_end", "kept", "price_volume_multiply").withColumn(
        "uuid", window_uuid()
    )
