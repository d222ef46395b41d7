"""Mix sources to target weights by weighted sampling without replacement.

Each document draws a key from a uniform hash of its id and its quality weight
(the Efraimidis-Spirakis method: order by ``u ** (1 / weight)``, largest first).
A source first gives whole passes over all its documents; the rest of its target
is filled with documents in key order. The key at which a source's budget runs
out is all that has to be known to decide on a document, so texts never move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.text import word_count
from tradeloom.sources.sinks import materialize

# The keys of a source are first summed in this many ranges; only the range where the budget ends is sorted.
KEY_RANGES = 1024
# Keys of texts with the least weight crowd near 1; ranges are cut so that no weight fills one.
LEAST_WEIGHT = 0.25


def quality_weight(text: Column, words: Column) -> Column:
    """1 for texts that look like prose by their length and mean word length, else a quarter."""
    mean = F.char_length(F.coalesce(text, F.lit(""))) / F.greatest(words, F.lit(1))
    return F.when((words >= 50) & mean.between(3, 12), 1.0).otherwise(LEAST_WEIGHT)


def source_targets(sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = (3, 1, 2),
                   share: float = 1.5, most_repeats: float = 2.0) -> dict[str | None, float]:
    """Words to take from each source.

    Sources in code-point order, null last, have the ``weights`` in turn and divide
    ``share`` times all words. None gives more than ``most_repeats`` times its own
    words; what that leaves over is divided among the others again.
    """
    ordered = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    open_ = {name: (weights[i % len(weights)], most_repeats * size) for i, (name, size) in enumerate(ordered)}
    left = share * sum(size for _, size in ordered)
    targets: dict[str | None, float] = {}
    while open_:
        unit = left / sum(weight for weight, _ in open_.values())
        full = [name for name, (weight, most) in open_.items() if weight * unit >= most]
        if not full:
            return targets | {name: weight * unit for name, (weight, _) in open_.items()}
        for name in full:
            targets[name] = open_.pop(name)[1]
            left -= targets[name]
    return targets


ADDED = ("mix_size", "mix_source_size", "mix_target", "mix_copies")


def plan_mix(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """``docs`` (doc_id, text, source) with columns that say how often the mix takes each row.

    Adds ``mix_size`` (words), ``mix_source_size`` and ``mix_target`` (both of the
    source) and ``mix_copies``; columns of these names are replaced. ``targets`` are those of ``source_targets``.
    """
    return planned_rows(docs, seed, **targets).select(*[f"row.`{c}`" for c in docs.columns if c not in ADDED], *ADDED)


def planned_rows(docs: DataFrame, seed: int, weights: Sequence[float] = (3, 1, 2), share: float = 1.5) -> DataFrame:
    """Each row of ``docs`` as a struct ``row``, beside the columns that ``plan_mix`` adds.

    The taken words of a source miss its target by at
    most half of one document. Rows with the same id and text are taken alike,
    and a rerun takes the same documents. Texts without words are taken with the
    whole passes only. The driver holds one row per source.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("row.text"), F.lit(""))
    hashed = F.pmod(F.xxhash64(F.lit(seed), F.col("row.doc_id"), F.crc32(text.cast("binary"))), F.lit(1 << 52))
    keyed = docs.select(F.struct("*").alias("row")).withColumn("mix_size", word_count(F.col("row.text"))).withColumn(
        "mix_key", 1 - F.pow((hashed + 0.5) / float(1 << 52), 1 / quality_weight(text, F.col("mix_size")))
    ).withColumn("mix_range", F.floor((1 - F.pow(1 - F.col("mix_key"), LEAST_WEIGHT)) * KEY_RANGES))
    narrow = materialize(keyed.select(F.col("row.source").alias("name"), "mix_size", "mix_key", "mix_range"), "mix-keys")

    ranges = narrow.groupBy("name", "mix_range").agg(F.sum("mix_size").alias("words"))
    sizes = [(r["name"], r["size"]) for r in ranges.groupBy("name").agg(F.sum("words").alias("size")).collect()]
    targets = source_targets(sizes, weights, share)
    budgets = []
    for name, size in sizes:
        passes = int(targets[name] // size) if size else 1
        budgets.append((name, size, float(targets[name]), passes, float(targets[name] - passes * size)))
    budget = F.broadcast(spark.createDataFrame(
        budgets, "budget_name string, mix_source_size long, mix_target double, passes int, rest double"
    ))

    # The range of keys in which each source's budget ends, and the last document taken there.
    in_order = Window.partitionBy("name").orderBy("mix_range")
    last = ranges.withColumn("before", F.sum("words").over(in_order) - F.col("words")).join(
        budget, F.col("name").eqNullSafe(F.col("budget_name"))
    ).where("before <= rest and rest < before + words").select(
        F.col("name").alias("last_name"), F.col("mix_range").alias("last_range"), "before", "rest"
    )
    by_key = Window.partitionBy("last_name").orderBy("mix_key").rowsBetween(Window.unboundedPreceding, 0)
    inside = narrow.join(
        F.broadcast(last), F.col("name").eqNullSafe(F.col("last_name")) & (F.col("mix_range") == F.col("last_range"))
    ).withColumn("after", F.col("before") + F.sum("mix_size").over(by_key))
    ends = inside.groupBy("last_name", "last_range").agg(
        F.max(F.when(F.col("after") - F.col("mix_size") / 2 <= F.col("rest"), F.col("mix_key"))).alias("last_key")
    )
    ends = spark.createDataFrame(ends.collect(), "last_name string, last_range long, last_key double")

    taken = (F.col("mix_range") < F.col("last_range")) | (
        (F.col("mix_range") == F.col("last_range")) & (F.col("mix_key") <= F.col("last_key"))
    )
    return (
        keyed.join(budget, F.col("row.source").eqNullSafe(F.col("budget_name")))
        .join(F.broadcast(ends), F.col("row.source").eqNullSafe(F.col("last_name")), "left")
        .withColumn("mix_copies", F.col("passes") + F.coalesce(taken.cast("int"), F.lit(0)))
        .select("row", *ADDED)
    )


def mix_sources(docs: DataFrame, seed: int = 0, **targets) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as the mix takes it, columns unchanged."""
    planned = planned_rows(docs, seed, **targets).where("mix_copies > 0")
    return planned.select("row", F.explode(F.sequence(F.lit(1), F.col("mix_copies")))).select("row.*")
