"""Places of rows within ordered groups, where a single group may hold most of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.sources.sinks import materialize


def place_in_groups(rows: DataFrame, groups: list[str], order: list[str]) -> DataFrame:
    """Add ``place`` (0, 1, ... within each group, in ``order``) and ``group_rows`` to ``rows``.

    Rows are sorted in ranges over group and order together, so a large group is spread
    over many tasks. Rows that tie take places in a fixed but arbitrary order. Group
    columns must not be null; in ``order`` nulls come first.
    """
    keys = [*groups, *order, "_scanned"]
    ranges = rows.withColumn("_scanned", F.monotonically_increasing_id()).repartitionByRange(*keys).sortWithinPartitions(*keys)
    # The ids of written rows grow by one within a range, from a multiple of 2^33.
    ranges = materialize(ranges.drop("_scanned").withColumn("_at", F.monotonically_increasing_id()), "ranges")
    ranges = ranges.withColumn("_range", F.shiftright("_at", 33))
    parts = ranges.groupBy(*groups, "_range").agg(F.min("_at").alias("_first"), F.count("*").alias("_rows"))
    group = Window.partitionBy(*groups) if groups else Window.partitionBy(F.lit(0))
    earlier = F.sum("_rows").over(group.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select(*groups, "_range", (F.coalesce(earlier, F.lit(0)) - F.col("_first")).alias("_shift"),
                         F.sum("_rows").over(group).alias("group_rows"))
    return ranges.join(parts, [*groups, "_range"]).withColumn("place", F.col("_at") + F.col("_shift")).drop("_at", "_range", "_shift")
