"""As-of join: each row beside the latest row of another table at or before its time.

Both tables are cut into stretches of time per key. Within a stretch one ordered pass
carries the latest match along; what a stretch inherits from earlier ones comes from a
summary with one row per stretch. A busy key is so spread over as many tasks as it has
stretches, and no row is compared with more than its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STRETCH_SECONDS = 3600


def latest_before(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  tie: Column, name: str = "match", stretch_seconds: int = STRETCH_SECONDS) -> DataFrame:
    """``left`` with a struct ``name``: the row of ``right`` with the same ``key`` and the greatest
    ``right_time`` at or before ``left_time``.

    Among rows of ``right`` with one time the greatest ``tie`` counts. Every row of ``left`` stays;
    where nothing matches, or its key or time is null, the struct is null.
    """
    stretch = lambda time: F.floor(F.unix_micros(time) / (stretch_seconds * 1_000_000))
    found = right.where(F.col(key).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(key).alias("_key"), F.col(right_time).alias("_time"), tie.alias("_tie"), F.struct("*").alias("_found")
    )
    asked = left.select(F.col(key).alias("_key"), F.col(left_time).alias("_time"), F.struct("*").alias("_row"))
    both = asked.unionByName(found, allowMissingColumns=True).withColumn("_stretch", stretch("_time"))

    last = F.max_by("_found", F.when(F.col("_found").isNotNull(), F.struct("_time", "_tie")))
    earlier = Window.partitionBy("_key").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    inherited = both.groupBy("_key", "_stretch").agg(last.alias("_last")).select(
        F.col("_key").alias("_k"), F.col("_stretch").alias("_s"), F.last("_last", ignorenulls=True).over(earlier).alias("_before")
    ).where("_before IS NOT NULL")

    # At equal times the rows to be found come first, the greatest of them last.
    order = Window.partitionBy("_key", "_stretch").orderBy("_time", F.col("_row").isNotNull(), "_tie").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    passed = both.withColumn("_here", F.last("_found", ignorenulls=True).over(order)).where("_row IS NOT NULL")
    matched = passed.join(inherited, (F.col("_key") == F.col("_k")) & (F.col("_stretch") == F.col("_s")), "left")
    usable = F.col("_key").isNotNull() & F.col("_time").isNotNull()
    return matched.select("_row.*", F.when(usable, F.coalesce("_here", "_before")).alias(name))


def trades_with_average(trades: DataFrame, averages: DataFrame) -> DataFrame:
    """Each trade beside the stored average that was current for its symbol when it was traded."""
    joined = latest_before(trades, averages, "symbol", "trade_timestamp", "ingest_timestamp", F.lower("uuid"))
    return joined.select(
        "uuid", "symbol", "trade_timestamp", (F.col("price") * F.col("volume")).alias("price_volume"),
        F.col("match.uuid").alias("average_uuid"), "match.price_volume_multiply",
        F.col("match.ingest_timestamp").alias("average_written"),
    )
