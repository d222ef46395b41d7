"""Shards of nearly equal size whose groups of equal texts stay together.

Groups are packed by best-fit decreasing: the largest first, each into the bin
where it leaves the least room. Bins are held in order of the room left, in an
array searched by halving, which is a balanced search tree laid flat.

Only groups that matter on their own are packed one by one. Smaller ones are
first bundled by a hash of their text, so that the packing handles a bounded
number of items however many documents there are.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Hashable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.sources.sinks import materialize

# Groups above total / LARGE_GROUPS bytes are packed alone (so there are fewer than that); others in bundles.
LARGE_GROUPS = 4096
BUNDLES = 12288


def best_fit_decreasing(sizes: Sequence[tuple[int, Hashable]], capacity: int) -> list[list[Hashable]]:
    """Pack (size, name) items into as few bins of ``capacity`` as best fit finds.

    An item larger than the capacity gets a bin of its own.
    """
    bins: list[list[Hashable]] = []
    room: list[tuple[int, int]] = []
    for size, name in sorted(sizes, key=lambda item: (-item[0], str(item[1]))):
        at = bisect_left(room, (size, -1))
        if at < len(room):
            left, number = room.pop(at)
        else:
            left, number = max(capacity, size), len(bins)
            bins.append([])
        bins[number].append(name)
        insort(room, (left - size, number))
    return bins


def pack_into(sizes: Sequence[tuple[int, Hashable]], shards: int) -> list[list[Hashable]]:
    """Pack items into ``shards`` bins: the smallest capacity at which best fit needs no more.

    Items that exceed an equal share of what is left get a bin of their own
    first, so that one huge group does not unbalance the others.
    """
    rest = sorted(sizes, key=lambda item: (-item[0], str(item[1])))
    alone: list[list[Hashable]] = []
    total = sum(size for size, _ in rest)
    while rest and len(alone) < shards - 1 and rest[0][0] * (shards - len(alone)) >= total:
        total -= rest[0][0]
        alone.append([rest.pop(0)[1]])
    free = shards - len(alone)
    low, high = -(-total // free), max(total, 1)
    while low < high:
        middle = (low + high) // 2
        if len(best_fit_decreasing(rest, middle)) <= free:
            high = middle
        else:
            low = middle + 1
    packed = alone + best_fit_decreasing(rest, high)
    return packed + [[] for _ in range(shards - len(packed))]


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Assign every row of ``docs`` (doc_id, text) to a shard of nearly equal bytes.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text
    plus 8), ``text_crc32``, ``shard`` and ``slot`` (position in the shard, without
    gaps). Null texts count as empty; equal texts share a shard. Shards can
    be uneven only where one group of equal texts exceeds an equal share.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = materialize(docs.select(
        "doc_id", (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text).alias("digest"),
    ), "sizes")
    count, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()

    groups = rows.groupBy("digest").agg(F.sum("size").alias("size"))
    large = groups.where(F.col("size") > total / LARGE_GROUPS)
    bundle = F.pmod(F.xxhash64("digest"), F.lit(BUNDLES)).cast("string")
    large_items = [(r["size"], r["digest"]) for r in large.collect()]
    is_large = F.broadcast(spark.createDataFrame([(d,) for _, d in large_items], "digest string"))
    small = rows.join(is_large, "digest", "left_anti").groupBy(bundle.alias("item")).agg(F.sum("size").alias("size"))
    items = large_items + [(r["size"], r["item"]) for r in small.collect()]
    place = [(name, shard) for shard, names in enumerate(pack_into(items, shards)) for name in names]
    placed = spark.createDataFrame(place, "item string, shard int")

    own = placed.select(F.col("item").alias("digest"), F.col("shard").alias("own_shard"))
    together = placed.withColumnRenamed("shard", "bundle_shard")
    sharded = (
        rows.join(F.broadcast(own), "digest", "left").withColumn("item", bundle)
        .join(F.broadcast(together), "item", "left")
        .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "bundle_shard").alias("shard"))
    )
    return number_rows(sharded, "shard", ["doc_id", "text_crc32", "size"], count)


def number_rows(df: DataFrame, group: str, order: list[str], count: int) -> DataFrame:
    """Add ``slot``: positions from 0 without gaps within each group.

    A group is numbered in about sqrt(count) parts that tasks handle apart, each
    starting where the earlier parts end, so that no task holds a whole group.
    """
    parts = max(1, round(count**0.5))
    df = df.withColumn("part", F.pmod(F.xxhash64(*order), F.lit(parts)))
    sizes = df.groupBy(group, "part").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(group, "part").orderBy(*order)) - 1
    return df.withColumn("place", place).join(starts, [group, "part"]).select(
        *[c for c in df.columns if c != "part"], (F.col("start") + F.col("place")).cast("long").alias("slot")
    )
