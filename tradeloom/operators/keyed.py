"""Key resolution of the trades table.

The stored table is keyed by ``(symbol, trade_timestamp)`` and a later write
replaces an earlier one, while the landed history keeps every write. These
operators resolve the history into what the keyed table holds, and report
what the overwrites cost.

All of them group on the full key (or a finer one), so one hot symbol is
spread over many keys, and partial aggregation runs before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("symbol", "trade_timestamp")

TABLE_COLUMNS = ["symbol", "trade_timestamp", "uuid", "trade_conditions", "price", "volume", "ingest_timestamp"]


def write_order() -> Column:
    """Which of two writes of one key is later: ingest time, then id as lower-case text."""
    return F.struct(F.col("ingest_timestamp"), F.lower(F.col("uuid")))


def latest_per_key(writes: DataFrame, order: Column | None = None, key=KEY,
                   columns=TABLE_COLUMNS) -> DataFrame:
    """One row per key, taken whole from the latest write."""
    order = write_order() if order is None else order
    rest = [c for c in columns if c not in key]
    winner = F.max_by(F.struct(*rest), order).alias("w")
    return writes.groupBy(*key).agg(winner).select(*key, *[F.col(f"w.{c}").alias(c) for c in rest]).select(*columns)


def mark_winners(writes: DataFrame, order: Column | None = None, key=KEY) -> DataFrame:
    """Add ``winner_uuid`` and ``current`` (this write stands in the keyed table).

    One shuffle on the key; the window needs no ordering, only the maximum.
    """
    order = write_order() if order is None else order
    w = Window.partitionBy(*key)
    best = F.max(F.struct(order.alias("o"), F.col("uuid").alias("u"))).over(w)
    return writes.withColumn("_best", best).withColumn("winner_uuid", F.col("_best.u")).withColumn(
        "current", F.col("uuid") == F.col("winner_uuid")
    ).drop("_best")


def overwritten_writes(writes: DataFrame) -> DataFrame:
    """Writes the keyed table has lost to a later write of the same key."""
    return mark_winners(writes).where(~F.col("current")).select(
        "uuid", "symbol", "trade_timestamp", "price", "volume", "ingest_timestamp", "winner_uuid"
    )


def key_collisions(writes: DataFrame) -> DataFrame:
    """Per symbol: writes, distinct keys, keys written twice or more, writes lost."""
    per_key = writes.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("symbol").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.count_if(F.col("n") >= 2).alias("colliding_keys"),
    ).select("symbol", "rows", "keys", "colliding_keys", (F.col("rows") - F.col("keys")).alias("lost"))


def replayed_trades(writes: DataFrame) -> DataFrame:
    """Trade content written more than once under different ids and times."""
    content = ["symbol", "trade_timestamp", "price", "volume", "trade_conditions"]
    grouped = writes.groupBy(*content).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("ingest_timestamp").alias("first_ingest"),
        F.max("ingest_timestamp").alias("last_ingest"),
        F.min(F.struct("ingest_timestamp", "uuid")).alias("_first"),
    )
    return grouped.where(F.col("copies") >= 2).select(
        *content, "copies", "first_ingest", "last_ingest", F.col("_first.uuid").alias("first_uuid")
    )


def differences(expected: DataFrame, stored: DataFrame, values: list[str], key=KEY) -> DataFrame:
    """Rows of ``expected`` whose key ``stored`` lacks, or holds with other ``values``.

    Adds ``status`` (``missing`` or ``different``) and the stored values as ``stored_<name>``. Nulls equal nulls and NaN
    equals NaN, in keys too. Both tables have one row per key.
    """
    held = stored.select(*[F.col(k).alias(f"_{k}") for k in key], *[F.col(v).alias(f"stored_{v}") for v in values], F.lit(True).alias("_held"))
    same_key, same = F.lit(True), F.lit(True)
    for k in key:
        same_key = same_key & F.col(k).eqNullSafe(F.col(f"_{k}"))
    for v in values:
        same = same & F.col(v).eqNullSafe(F.col(f"stored_{v}"))
    met = expected.join(held, same_key, "left")
    status = F.when(F.col("_held").isNull(), "missing").when(~same, "different")
    return met.withColumn("status", status).where("status IS NOT NULL").select(*expected.columns, "status", *[f"stored_{v}" for v in values])


def upsert(table: DataFrame, new_rows: DataFrame, new_order: Column) -> DataFrame:
    """Merge new writes into a keyed table (one row per key already).

    Any new row replaces the stored row of its key; ``new_order`` ranks new
    rows of one key against each other.
    """
    newest = latest_per_key(new_rows, order=new_order)
    both = table.select(*TABLE_COLUMNS, F.lit(0).alias("_gen")).unionByName(
        newest.select(*TABLE_COLUMNS, F.lit(1).alias("_gen"))
    )
    return latest_per_key(both, order=F.col("_gen"))


def merge_writes(old_writes: DataFrame, new_rows: DataFrame, new_order: Column) -> DataFrame:
    """``upsert`` of new writes into the table that ``old_writes`` resolve to,
    in one aggregation (one shuffle) instead of three.

    Every row carries (generation, old order, new order): a new row beats
    every old row, and within a generation only that generation's order is
    set, so one ``max_by`` per key picks the same winner as resolving both
    sides first.
    """
    old_order = write_order()
    old = old_writes.select(
        *TABLE_COLUMNS,
        F.struct(F.lit(0).alias("gen"), old_order.alias("old"),
                 F.lit(None).cast(new_rows.select(new_order.alias("o")).schema["o"].dataType).alias("new")
                 ).alias("_rank"),
    )
    new = new_rows.select(
        *TABLE_COLUMNS,
        F.struct(F.lit(1).alias("gen"), F.lit(None).cast(old_writes.select(old_order.alias("o")).schema["o"].dataType)
                 .alias("old"), new_order.alias("new")).alias("_rank"),
    )
    return latest_per_key(old.unionByName(new), order=F.col("_rank"))
