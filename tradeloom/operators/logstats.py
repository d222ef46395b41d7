"""Health reports over the landed message log and the feed frames:
progress per partition, offset gaps, repeated landings and repeated payloads.

No report sorts a whole log partition (or symbol) in one task: gaps are
found within fixed value ranges and then across range boundaries, and repeated
payloads are grouped by a digest before the (few) candidates are compared
byte for byte.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import lag_ms

PART = ["topic", "partition"]
# Offsets are split into ranges of this many for the gap search.
OFFSET_RANGE = 1 << 20


def log_progress(log: DataFrame) -> DataFrame:
    """Per (topic, partition): records, rows, offset bounds and time bounds."""
    per_record = log.groupBy(*PART, "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1")
    )
    return per_record.groupBy(*PART).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n").alias("rows"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min("t0").alias("first_time"),
        F.max("t1").alias("last_time"),
    )


def neighbour_gaps(values: DataFrame, groups: list[str], value: str, bucket_width: int, keep) -> DataFrame:
    """Pairs of consecutive distinct ``value``s per group, (``lo``, ``hi``), kept
    where ``keep(lo, hi)`` holds.

    Values are cut into buckets of ``bucket_width`` so no task has to order a
    whole group: neighbours are found within each bucket, then across the
    borders of consecutive non-empty buckets (one row per bucket).
    """
    distinct = values.select(*groups, value).distinct().withColumn(
        "_bucket", F.floor(F.col(value) / bucket_width)
    )
    w = Window.partitionBy(*groups, "_bucket").orderBy(value)
    inner = distinct.withColumn("_next", F.lead(value).over(w)).where(F.col("_next").isNotNull()).select(
        *groups, F.col(value).alias("lo"), F.col("_next").alias("hi")
    )
    bounds = distinct.groupBy(*groups, "_bucket").agg(F.min(value).alias("_min"), F.max(value).alias("_max"))
    wb = Window.partitionBy(*groups).orderBy("_bucket")
    outer = bounds.withColumn("_next_min", F.lead("_min").over(wb)).where(F.col("_next_min").isNotNull()).select(
        *groups, F.col("_max").alias("lo"), F.col("_next_min").alias("hi")
    )
    pairs = inner.unionByName(outer)
    return pairs.where(keep(F.col("lo"), F.col("hi")))


def log_offset_gaps(log: DataFrame, offset_range: int = OFFSET_RANGE) -> DataFrame:
    """Maximal runs of missing offsets strictly inside each partition's span."""
    gaps = neighbour_gaps(log, PART, "offset", offset_range, lambda lo, hi: hi > lo + 1)
    return gaps.select(*PART, (F.col("lo") + 1).alias("gap_start"), (F.col("hi") - 1).alias("gap_end"),
                       (F.col("hi") - F.col("lo") - 1).alias("missing"))


def trade_gaps(writes: DataFrame, min_gap_ms: int = 300_000, bucket_ms: int = 3_600_000) -> DataFrame:
    """Per symbol, stretches of trade time longer than ``min_gap_ms`` with no
    stored trade: the trade times around the silence and its length."""
    times = writes.select("symbol", F.unix_millis("trade_timestamp").alias("t"))
    gaps = neighbour_gaps(times, ["symbol"], "t", bucket_ms, lambda lo, hi: hi - lo > min_gap_ms)
    return gaps.select(
        "symbol", F.timestamp_millis("lo").alias("last_before"), F.timestamp_millis("hi").alias("first_after"),
        (F.col("hi") - F.col("lo")).alias("gap_ms"),
    )


def redelivered_log_rows(log: DataFrame) -> DataFrame:
    """Records landed more than once, with their number of copies."""
    return log.groupBy(*PART, "offset").agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def repeated_values(records: DataFrame, value: str, order: list[str], ident: list[str]) -> DataFrame:
    """Rows whose ``value`` repeats that of an earlier row, with the earliest row's ids.

    Rows are grouped by a 256-bit digest and length first, which shuffles
    only small keys; the candidates that share a digest are then compared
    byte for byte, so the grouping is exact. The earliest row of a group is
    found by aggregation, never by collecting a group, so a value that
    repeats millions of times (such as an empty payload) stays cheap.
    """
    keyed = records.withColumn("_h", F.sha2(F.col(value).cast("binary"), 256)).withColumn(
        "_len", F.length(F.col(value).cast("binary"))
    )
    repeated = keyed.groupBy("_h", "_len").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2)
    candidates = keyed.join(repeated.select("_h", "_len"), ["_h", "_len"], "left_semi")
    first = candidates.groupBy("_h", "_len", value).agg(
        F.min(F.struct(*order)).alias("_first"), F.count(F.lit(1)).alias("_m")
    ).where(F.col("_m") >= 2)
    joined = candidates.join(first, ["_h", "_len", value])
    is_first = F.struct(*order) == F.col("_first")
    return joined.where(~is_first).select(*ident, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in order])


def duplicate_messages(records: DataFrame) -> DataFrame:
    """Trade-topic records whose payload bytes repeat an earlier record's."""
    present = records.where(F.col("value").isNotNull()).select("partition", "offset", "timestamp", "value")
    dups = repeated_values(present, "value", ["timestamp", "partition", "offset"], ["partition", "offset"])
    return dups.select(
        "partition", "offset",
        F.col("first_partition").alias("original_partition"),
        F.col("first_offset").alias("original_offset"),
    )


def duplicate_frames(frames: DataFrame) -> DataFrame:
    """Trade frames delivered again with byte-identical text, and the delay
    since the first delivery."""
    dups = repeated_values(frames, "raw", ["received_at", "frame_id"], ["frame_id", "received_at"])
    return dups.select(
        "frame_id",
        F.col("first_frame_id"),
        lag_ms("received_at", "first_received_at").alias("delay_ms"),
    )
