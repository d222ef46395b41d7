"""Reads the keyed tables serve: newest trades, time ranges, id lookups and
the stored 15-second averages.

Symbol and time filters are on grouping keys of the key resolution, so
Catalyst pushes them below the aggregation into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import canonical_uuid
from tradeloom.operators import keyed
from tradeloom.operators.joins import semi_join
from tradeloom.operators.ranking import global_row_number

# Column of canonical ids in tables that are stored for searches by id.
ID_KEY = "uuid_key"


def latest_trades(resolved: DataFrame, symbol: str, n: int = 100) -> DataFrame:
    """A symbol's ``n`` newest trades, rank 1 the newest (a pre-sorted top-k)."""
    rows = resolved.where(F.col("symbol") == F.lit(symbol))
    top = rows.orderBy(F.col("trade_timestamp").desc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("trade_timestamp").desc())).cast("int")
    return top.select(rank.alias("rank"), *keyed.TABLE_COLUMNS)


def latest_trades_all_symbols(resolved: DataFrame, n: int = 10) -> DataFrame:
    """For every symbol its ``n`` newest trades.

    ``row_number() <= n`` lets Spark insert a per-partition group limit
    before the shuffle, so a hot symbol sends only ``n`` rows per task.
    """
    w = Window.partitionBy("symbol").orderBy(F.col("trade_timestamp").desc())
    ranked = resolved.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("rank") <= n).select(
        "symbol", "rank", "trade_timestamp", "uuid", "price", "volume"
    )


def trades_between(resolved: DataFrame, symbol: str, start: datetime, end: datetime) -> DataFrame:
    """A symbol's trades with start <= trade_timestamp < end."""
    return resolved.where(
        (F.col("symbol") == F.lit(symbol))
        & (F.col("trade_timestamp") >= F.lit(start).cast("timestamp"))
        & (F.col("trade_timestamp") < F.lit(end).cast("timestamp"))
    ).select(*keyed.TABLE_COLUMNS)


def id_list(spark, ids) -> DataFrame:
    """Ids to look up, canonical and distinct; text that is not a UUID is dropped.

    ``ids`` may be a Python list or a one-column DataFrame of any size.
    """
    if isinstance(ids, DataFrame):
        frame = ids.select(F.col(ids.columns[0]).cast("string").alias("id"))
    else:
        frame = spark.createDataFrame([(str(i) if i is not None else None,) for i in ids], "id string")
    return frame.select(canonical_uuid("id").alias("key")).where(F.col("key").isNotNull()).distinct()


def rows_with_ids(table: DataFrame, ids: list[str]) -> DataFrame:
    """Rows of a table stored by ``writers.write_searchable`` that have one of a few ``ids``.

    The ids become part of the scan's filter, so row groups without them are not read.
    Text that is not a UUID finds nothing. Long lists belong in ``writes_with_ids``, which joins.
    """
    wanted = F.lit(False)
    for one in ids:
        wanted = wanted | (F.col(ID_KEY) == canonical_uuid(F.lit(one)))
    return table.where(wanted).drop(ID_KEY)


def writes_with_ids(writes: DataFrame, keys: DataFrame) -> DataFrame:
    """Writes whose id is among ``keys``, compared as UUIDs."""
    tagged = writes.withColumn("_key", canonical_uuid("uuid"))
    return semi_join(tagged, keys.withColumnRenamed("key", "_key"), ["_key"]).drop("_key")


def trade_history_by_id(writes: DataFrame, keys: DataFrame) -> DataFrame:
    """Every write with a matching id, and whether it still stands.

    Only keys touched by a matching write are resolved: the hits are found
    first, then the writes of their keys are ranked.
    """
    hits = writes_with_ids(writes, keys)
    touched = hits.select(*keyed.KEY).distinct()
    contenders = semi_join(writes, touched, list(keyed.KEY))
    marked = keyed.mark_winners(contenders)
    found = semi_join(marked.withColumn("_key", canonical_uuid("uuid")),
                      keys.withColumnRenamed("key", "_key"), ["_key"])
    return found.select("uuid", "symbol", "trade_timestamp", "price", "volume", "ingest_timestamp", "current")


def trade_by_id(writes: DataFrame, keys: DataFrame) -> DataFrame:
    """Matching writes that still stand in the keyed table; overwritten ids miss."""
    hits = writes_with_ids(writes, keys)
    touched = hits.select(*keyed.KEY).distinct()
    contenders = semi_join(writes, touched, list(keyed.KEY))
    resolved = keyed.latest_per_key(contenders)
    found = semi_join(resolved.withColumn("_key", canonical_uuid("uuid")),
                      keys.withColumnRenamed("key", "_key"), ["_key"])
    return found.select("uuid", "symbol", "trade_timestamp", "trade_conditions", "price", "volume",
                        "ingest_timestamp")


AVERAGE_COLUMNS = ["uuid", "symbol", "price_volume_multiply", "ingest_timestamp"]


def averages_by_symbol(averages: DataFrame, symbol: str) -> DataFrame:
    """A symbol's stored averages, newest write first (ties by id).

    The rank is computed over range partitions, so a symbol's whole history
    never has to fit one task.
    """
    rows = averages.where(F.col("symbol") == F.lit(symbol)).select(*AVERAGE_COLUMNS)
    ranked = global_row_number(rows, [F.col("ingest_timestamp").desc(), F.col("uuid").asc()])
    return ranked.select("rank", *AVERAGE_COLUMNS)


def averages_by_uuid(averages: DataFrame, window_id: str) -> DataFrame:
    """All stored values of one window, newest first."""
    key = canonical_uuid(F.lit(window_id))
    rows = averages.where(canonical_uuid("uuid") == key).select(*AVERAGE_COLUMNS)
    ranked = global_row_number(rows, [F.col("ingest_timestamp").desc()])
    return ranked.select("rank", *AVERAGE_COLUMNS)


def averages_lookup(averages: DataFrame, symbol: str | None = None, window_id: str | None = None) -> DataFrame:
    """Stored averages by symbol, or by window id, newest write first."""
    if window_id is not None:
        return averages_by_uuid(averages, window_id)
    if symbol is not None:
        return averages_by_symbol(averages, symbol)
    raise ValueError("give a symbol or a window id")


def averages_latest_per_uuid(averages: DataFrame) -> DataFrame:
    """The newest write of every window, with its write count."""
    return averages.groupBy("uuid").agg(
        F.max_by(F.struct("symbol", "price_volume_multiply", "ingest_timestamp"), "ingest_timestamp").alias("w"),
        F.count(F.lit(1)).alias("writes"),
    ).select("uuid", "w.symbol", "w.price_volume_multiply", "w.ingest_timestamp", "writes")


def latest_average_per_symbol(averages: DataFrame) -> DataFrame:
    """Each symbol's most recently written average."""
    order: Column = F.struct("ingest_timestamp", F.lower("uuid"))
    return averages.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max_by(F.struct("uuid", "price_volume_multiply", "ingest_timestamp"), order).alias("w")
    ).select("symbol", "w.uuid", "w.price_volume_multiply", "w.ingest_timestamp")


def averages_rollup(averages: DataFrame) -> DataFrame:
    """Per symbol and hour of the newest write: how many windows have their
    current value there, the mean of those values (nulls ignored) and how
    many writes they took. A dashboard's hourly view of the stored averages."""
    current = averages_latest_per_uuid(averages).where(F.col("symbol").isNotNull())
    return current.groupBy("symbol", F.date_trunc("hour", "ingest_timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("windows"),
        F.avg("price_volume_multiply").alias("mean_price_volume"),
        F.sum("writes").alias("writes"),
    )
