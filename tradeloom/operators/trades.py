"""From decoded messages to rows of the trades table.

Each step is a narrow projection or a ``posexplode``; nothing here shuffles,
so a whole ingest stays one pipelined stage.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom import schemas
from tradeloom.functions.columns import (conditions_from_json, conditions_json, epoch_ms_to_timestamp, is_conditions_text, key_uuid,
                                         timestamp_to_epoch_ms)

TRADE_ROW_COLUMNS = [
    "partition", "offset", "pos", "uuid", "symbol", "trade_conditions",
    "price", "volume", "trade_timestamp", "ingest_timestamp",
]


def flatten_trades(messages: DataFrame, keys=("partition", "offset"), carry=()) -> DataFrame:
    """One row per element of ``data``; ``pos`` is its 0-based index.

    An empty array gives no rows and ``type`` is dropped.
    """
    cols = list(keys) + list(carry)
    return messages.select(*cols, F.posexplode("data").alias("pos", "trade")).select(
        *cols, F.col("pos").cast("int").alias("pos"), "trade.c", "trade.p", "trade.s", "trade.t", "trade.v"
    )


def rename_trade_columns(wire: DataFrame) -> DataFrame:
    """Wire names to stored names; epoch milliseconds become a timestamp."""
    others = [c for c in wire.columns if c not in ("c", "p", "s", "t", "v")]
    return wire.select(
        *others,
        F.col("s").alias("symbol"),
        conditions_json("c").alias("trade_conditions"),
        F.col("p").alias("price"),
        F.col("v").alias("volume"),
        epoch_ms_to_timestamp("t").alias("trade_timestamp"),
    )


def stamp_ingest_time(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Processing time, one value per query (so one per micro-batch on a stream)."""
    value = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumn("ingest_timestamp", value)


def assign_trade_id(df: DataFrame, topic: str = schemas.TRADE_TOPIC) -> DataFrame:
    """A deterministic UUID per trade, from its log position.

    Reruns, replays and a batch backfill give a trade the same id, so a
    retried write cannot create a second id for one trade.
    """
    return df.withColumn("uuid", key_uuid(F.lit(topic), "partition", "offset", "pos"))


def _writable() -> F.Column:
    """Whether a stored trade can be a message: readable conditions and no other value missing."""
    present = [F.col(c).isNotNull() for c in ("price", "symbol", "trade_timestamp", "volume")]
    return is_conditions_text("trade_conditions") & present[0] & present[1] & present[2] & present[3]


def trade_messages(stored: DataFrame) -> DataFrame:
    """Stored trades as messages of one trade each (uuid, data, type): the way back from table to log.

    Times are rounded down to milliseconds. Trades that no message can hold are left to ``unpublishable_trades``.
    """
    trade = F.struct(conditions_from_json("trade_conditions").alias("c"), F.col("price").alias("p"), F.col("symbol").alias("s"),
                     timestamp_to_epoch_ms("trade_timestamp").alias("t"), F.col("volume").alias("v"))
    return stored.where(_writable()).select("uuid", F.array(trade).alias("data"), F.lit("trade").alias("type"))


def unpublishable_trades(stored: DataFrame) -> DataFrame:
    """Stored trades that ``trade_messages`` leaves out."""
    return stored.where(~_writable())


def ingest_rows(messages: DataFrame, now: datetime | None = None,
                topic: str = schemas.TRADE_TOPIC) -> DataFrame:
    """Decoded messages to trades-table rows keyed by (partition, offset, pos)."""
    rows = rename_trade_columns(flatten_trades(messages))
    rows = stamp_ingest_time(assign_trade_id(rows, topic), now)
    return rows.select(*TRADE_ROW_COLUMNS)
