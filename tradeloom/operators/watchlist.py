"""Subscriptions: keep the trades of watched symbols and report coverage.

Symbols match exactly, so a lower-cased or padded request only matches
trades spelled the same way. A symbol requested twice keeps each trade once
because the match is a semi join on the distinct requested symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.operators.joins import BROADCAST_ROW_LIMIT, semi_join


def subscribed_symbols(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("symbol").where(F.col("symbol").isNotNull()).distinct()


def watchlist_filter(trades: DataFrame, watchlist: DataFrame,
                     check_rows: int | None = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Trades of subscribed symbols; works for batch and stream-static joins."""
    return semi_join(trades, subscribed_symbols(watchlist), ["symbol"], check_rows=check_rows)


def watchlist_coverage(watchlist: DataFrame, trades: DataFrame) -> DataFrame:
    """Per requested symbol: requests, first request, stored trades and the last one."""
    requests = watchlist.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("requests"), F.min("requested_at").alias("first_requested")
    )
    watched = watchlist_filter(trades.select("symbol", "trade_timestamp"), watchlist)
    counts = watched.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("trades"), F.max("trade_timestamp").alias("last_trade")
    )
    return requests.join(counts, "symbol", "left").select(
        "symbol", "requests", "first_requested",
        F.coalesce(F.col("trades"), F.lit(0)).cast("long").alias("trades"), "last_trade",
    )
