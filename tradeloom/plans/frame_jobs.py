"""Jobs over the landed feed frames (``ws_frames``): what gets published,
what is quarantined, what the trades table would hold, and redeliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions import json_values as J
from tradeloom.functions.columns import conditions_json, epoch_ms_to_timestamp
from tradeloom.operators import envelopes, logstats, payloads, trades
from tradeloom.session import allow_duplicate_json_keys
from tradeloom.sources import tables


def read_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed frames under their declared schema, text byte for byte."""
    return tables.frames(spark, tables_dir).select("frame_id", "received_at", "raw")


def frames_to_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.spread(read_frames(spark, tables_dir))


def published_envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_duplicate_json_keys(spark)
    return envelopes.conform_envelopes(frames_to_parse(spark, tables_dir))


def publish_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published frame as one bare Avro datum."""
    env = published_envelopes(spark, tables_dir).select("frame_id", "data", "type")
    return payloads.encode_avro(env)


def frame_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that are not published, with the stage that stopped each."""
    allow_duplicate_json_keys(spark)
    return envelopes.frame_quarantine(frames_to_parse(spark, tables_dir))


def frames_table_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed trades table after the feed: the latest frame wins each key."""
    env = published_envelopes(spark, tables_dir)
    wire = trades.flatten_trades(env, keys=("frame_id",), carry=("received_at",))
    order = F.struct("received_at", "frame_id", "pos")
    best = F.max_by(F.struct("frame_id", "pos", "p", "v", "c"), order).alias("w")
    return wire.groupBy(F.col("s").alias("symbol"), "t").agg(best).select(
        "symbol",
        epoch_ms_to_timestamp("t").alias("trade_timestamp"),
        "w.frame_id", "w.pos",
        F.col("w.p").alias("price"),
        F.col("w.v").alias("volume"),
        conditions_json("w.c").alias("trade_conditions"),
    )


def duplicate_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade frames delivered again with the same text, and the first delivery."""
    allow_duplicate_json_keys(spark)
    parsed = envelopes.parse_frames(frames_to_parse(spark, tables_dir))
    trade_frames = parsed.where(J.has_field("doc", "data")).drop("doc")
    return logstats.duplicate_frames(trade_frames)
