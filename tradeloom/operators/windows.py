"""15-second price x volume averages per symbol.

Windows are aligned to the Unix epoch and hold trades by trade time. The
grouping key is (symbol, window), so a hot symbol spreads over many groups,
and the mean is computed from partial sums and counts combined map-side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.functions.columns import key_uuid, price_volume, timestamp_to_epoch_ms

WINDOW = "15 seconds"


def window_uuid(symbol="symbol", window_start="window_start") -> F.Column:
    """Id of one symbol's window, determined by (symbol, window start) alone."""
    return key_uuid(F.col(symbol) if isinstance(symbol, str) else symbol,
                    timestamp_to_epoch_ms(window_start))


def window_means(trades: DataFrame, length: str = WINDOW, slide: str | None = None,
                 time_col: str = "trade_timestamp", count_name: str = "trades") -> DataFrame:
    """Mean of price x volume and row count per (symbol, window)."""
    w = F.window(time_col, length, slide) if slide else F.window(time_col, length)
    return trades.groupBy("symbol", w.alias("w")).agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(price_volume()).alias("price_volume_multiply"),
    ).select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        count_name,
        "price_volume_multiply",
    )


def running_average_15s(trades: DataFrame, now: datetime | None = None, watermark: str | None = None) -> DataFrame:
    """Tumbling 15-second averages in the stored averages layout.

    The input is every trade write, before key resolution: replays and
    colliding writes all count. On a stream, ``watermark`` (such as ``15 seconds``) sets how far behind
    the latest trade a trade may come: later ones are dropped, and a window appears once it can no
    longer change.
    """
    if watermark:
        trades = trades.withWatermark("trade_timestamp", watermark)
    stamp = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    means = window_means(trades)
    return means.select(
        window_uuid().alias("uuid"), "symbol", "window_start", "window_end",
        "price_volume_multiply", stamp.alias("ingest_timestamp"),
    )


def sliding_average_15s(trades: DataFrame, length: str = WINDOW, slide: str = "5 seconds") -> DataFrame:
    """Overlapping windows: each trade counts in length / slide windows."""
    return window_means(trades, length, slide)


def averages_with_ids(means: DataFrame) -> DataFrame:
    """Add the window id to per-window means."""
    return means.select(window_uuid().alias("uuid"), *means.columns)


def candles(trades: DataFrame, length: str = "1 minute") -> DataFrame:
    """Open, high, low and close price, volume and number of trades per symbol and ``length`` of trade time.

    ``trades`` holds one row per symbol and trade time, so the first and the last trade of a candle are
    unique. NaN counts as greater than any number.
    """
    return trades.groupBy("symbol", F.window("trade_timestamp", length)["start"].alias("candle_start")).agg(
        F.min_by("price", "trade_timestamp").alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", "trade_timestamp").alias("close"), F.sum("volume").alias("volume"), F.count("*").alias("trades"),
    )
