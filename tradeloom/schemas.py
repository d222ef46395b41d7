"""Schemas of the trade feed, its message log and the stored tables.

Everything here is fixed: nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names of the message log.
TRADE_TOPIC = "ticks.trades"
HEARTBEAT_TOPIC = "ticks.heartbeat"

# Avro schema of one published message: an array of trades, then the message type.
# Field order and union branch order are part of the wire format.
TRADE_MESSAGE_AVSC = """
{
  "type": "record",
  "name": "message",
  "fields": [
    {"name": "data", "type": {"type": "array", "items": {
      "type": "record",
      "name": "trade",
      "fields": [
        {"name": "c", "type": [{"type": "array", "items": ["null", "string"]}, "null"]},
        {"name": "p", "type": "double"},
        {"name": "s", "type": "string"},
        {"name": "t", "type": "long"},
        {"name": "v", "type": "double"}
      ]}}},
    {"name": "type", "type": "string"}
  ]
}
"""

WIRE_TRADE = T.StructType(
    [
        T.StructField("c", T.ArrayType(T.StringType(), True), True),
        T.StructField("p", T.DoubleType(), True),
        T.StructField("s", T.StringType(), True),
        T.StructField("t", T.LongType(), True),
        T.StructField("v", T.DoubleType(), True),
    ]
)

TRADE_DATA = T.ArrayType(WIRE_TRADE, True)

ENVELOPE = T.StructType(
    [
        T.StructField("data", TRADE_DATA, True),
        T.StructField("type", T.StringType(), True),
    ]
)

# Landed feed frames.
FRAMES = T.StructType(
    [
        T.StructField("frame_id", T.LongType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("raw", T.StringType(), True),
    ]
)

# Records of the message log, in the column layout of Spark's Kafka source.
LOG = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

# Rows of the trades table, one per write.
TRADES = T.StructType(
    [
        T.StructField("uuid", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("trade_conditions", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("trade_timestamp", T.TimestampType(), True),
        T.StructField("ingest_timestamp", T.TimestampType(), True),
    ]
)

# Stored 15-second price x volume averages.
AVERAGES = T.StructType(
    [
        T.StructField("uuid", T.StringType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("price_volume_multiply", T.DoubleType(), True),
        T.StructField("ingest_timestamp", T.TimestampType(), True),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), True),
    ]
)

# Trades as the standalone consumer types them.
CONSUMER_TRADE = T.StructType(
    [
        T.StructField("symbol", T.StringType(), True),
        T.StructField("price", T.DoubleType(), True),
        T.StructField("volume", T.DoubleType(), True),
        T.StructField("timestamp", T.LongType(), True),
        T.StructField("conditions", T.ArrayType(T.StringType(), True), True),
    ]
)

TABLE_SCHEMAS = {
    "ws_frames": FRAMES,
    "trade_log": LOG,
    "landed_trades": TRADES,
    "pv_averages": AVERAGES,
    "watchlist": WATCHLIST,
}
