"""Per-key admission in event time: at most ``max_requests`` admitted events
in any window of ``window_seconds``; refused events use no quota.

Each decision depends on the earlier decisions of the same key, so a plain
windowed count is wrong. Events are first counted per (key, time), and only
these counts are scanned in order of time. A key's history is cut wherever it has no event for a whole
window, since its quota is unused then, and the stretches between are scanned in parallel. The scan
holds at most ``max_requests`` times, and while a key's quota is used up it jumps to
the time at which the next event can be admitted. What it finds, the number of admitted events at
each time, then goes back to the events, which are spread by (key, time), so a
busy key's rows never meet in one task.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.session import ship_package

MAX_REQUESTS = 30
WINDOW_SECONDS = 60


def admit(times, recent: deque, max_requests: int, window_us: int) -> list[bool]:
    """Decide a run of one key's events in order; ``recent`` is updated in place."""
    out = []
    for t in times:
        while recent and t - recent[0] >= window_us:
            recent.popleft()
        if len(recent) < max_requests:
            recent.append(t)
            out.append(True)
        else:
            out.append(False)
    return out


def admitted_counts(times: np.ndarray, counts: np.ndarray, recent: deque, max_requests: int, window_us: int) -> np.ndarray:
    """How many of the ``counts`` events at each of one key's ascending ``times`` are
    admitted; ``recent`` is updated in place."""
    out = np.zeros(len(times), np.int64)
    i = 0
    while i < len(times):
        t = int(times[i])
        while recent and t - recent[0] >= window_us:
            recent.popleft()
        out[i] = min(int(counts[i]), max_requests - len(recent))
        recent.extend([t] * int(out[i]))
        full = recent and len(recent) >= max_requests
        i = max(i + 1, int(np.searchsorted(times, recent[0] + window_us))) if full else i + 1
    return out


def _scan(max_requests: int, window_us: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, recent = None, deque()
        for batch in batches:
            times, counts = (batch.column(c).to_numpy() for c in ("t", "events"))
            admitted, start = np.zeros(len(times), np.int64), 0
            runs = pc.run_end_encode(batch.column("key"))
            for key, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                if key != current:
                    current, recent = key, deque()
                admitted[start:end] = admitted_counts(times[start:end], counts[start:end], recent, max_requests, window_us)
                start = end
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("t"), pa.array(admitted)], ["key", "t", "quota"])

    return run


def stretches(counts: DataFrame, window_us: int) -> DataFrame:
    """``counts`` (key, t, events) with ``stretch``: changes where a key has no event for a whole window.

    Events within one window's length of time leave no such gap, so gaps are found between the first and the last
    event of each length, of which a busy key has far fewer than events.
    """
    length = F.floor(F.col("t") / window_us)
    spans = counts.groupBy(F.struct("key", length.alias("length")).alias("_span")).agg(F.min("t").alias("first"), F.max("t").alias("last"))
    before = Window.partitionBy("_span.key").orderBy("_span.length")
    starts = F.coalesce(F.col("first") - F.lag("last").over(before) >= window_us, F.lit(True))
    spans = spans.withColumn("_start", F.when(starts, F.col("_span.length")))
    spans = spans.select("_span", F.max("_start").over(before.rowsBetween(Window.unboundedPreceding, 0)).alias("stretch"))
    return counts.withColumn("_span", F.struct("key", length.alias("length"))).join(spans, "_span").drop("_span")


def rate_limit(events: DataFrame, key: str = "symbol", time_col: str = "trade_timestamp",
               tie_breaker: str = "uuid", max_requests: int = MAX_REQUESTS,
               window_seconds: float = WINDOW_SECONDS) -> DataFrame:
    """Add ``admitted`` to every event; events are taken per key in order of
    (time, tie breaker).

    Events with a null key share one quota. An event without a time is refused.
    """
    ship_package()
    # Structs are equal when their fields are, nulls included, so null keys join like any other.
    staged = events.withColumn("_at", F.struct(F.col(key).alias("key"), F.unix_micros(time_col).alias("t")))
    counts = staged.where("_at.t is not null").groupBy("_at").agg(F.count("*").alias("events")).select("_at.*", "events")
    window_us = int(round(window_seconds * 1_000_000))
    quotas = stretches(counts, window_us).repartition("key", "stretch").sortWithinPartitions("key", "t").mapInArrow(
        _scan(max_requests, window_us),
        f"key {events.schema[key].dataType.simpleString()}, t long, quota long",
    ).where("quota > 0").select(F.struct("key", "t").alias("_at"), "quota")
    place = F.row_number().over(Window.partitionBy("_at").orderBy(tie_breaker))
    return staged.withColumn("_place", place).join(quotas, "_at", "left").withColumn(
        "admitted", F.coalesce(F.col("_place") <= F.col("quota"), F.lit(False))
    ).drop("_at", "_place", "quota")


def admission_summary(decisions: DataFrame, key: str = "symbol") -> DataFrame:
    """Per key: events, admitted and refused."""
    return decisions.groupBy(key).agg(
        F.count(F.lit(1)).alias("events"), F.count_if("admitted").alias("admitted")
    ).select(key, "events", "admitted", (F.col("events") - F.col("admitted")).alias("refused"))
