"""A Merkle manifest of a dataset: one digest that fixes every row, and proofs for single rows.

Rows are leaves of one tree per group, and the roots of these trees are leaves of a top tree.
Every node above the leaves is stored as a record from its digest to its children's
digests. Proofs come from descending that graph from the root: each record opened hands the children that a request does
not follow to its path, and the path read backwards leads from the leaf to the root.
Requests that share a way down descend it together.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.order import place_in_groups
from tradeloom.sources.sinks import materialize

FANOUT = 16


def joined_digest(digests: Column) -> Column:
    """SHA-256 of digests written one after the other as hexadecimal text."""
    return F.sha2(F.array_join(digests, ""), 256)


def row_digest(*fields: Column) -> Column:
    """SHA-256 of a row: each field is ``-`` if null, else its UTF-8 length, a colon and its text."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


@dataclass
class Tree:
    """Trees grown together. ``levels[h]`` holds the nodes of height ``h`` (tree, place, digest), with
    their ``children`` for ``h`` above 0; ``tops`` has each tree's root (tree, digest, height)."""

    levels: list[DataFrame]
    tops: DataFrame


@dataclass
class Manifest:
    """``leaves`` has (tree, place, leaf) and the carried columns of every row."""

    leaves: DataFrame
    groups: Tree
    top: Tree
    root: str | None


def grow(nodes: DataFrame) -> Tree:
    """Hash runs of ``FANOUT`` neighbours (tree, place, digest, group_rows) until each tree has one node left."""
    size = nodes.agg(F.max("group_rows")).first()[0] or 0
    levels, top = [nodes], lambda h: levels[h].where("group_rows = 1").select("tree", "digest", F.lit(h).alias("height"))
    tops = top(0)
    while size > 1:
        runs = levels[-1].where("group_rows > 1").groupBy("tree", F.floor(F.col("place") / FANOUT).alias("place")).agg(
            F.array_sort(F.collect_list(F.struct("place", "digest")))["digest"].alias("children"),
            F.ceil(F.first("group_rows") / FANOUT).alias("group_rows"),
        )
        levels.append(materialize(runs.withColumn("digest", joined_digest(F.col("children"))), "manifest-level"))
        tops = tops.unionByName(top(len(levels) - 1))
        size = -(-size // FANOUT)
    return Tree(levels, tops)


def build_manifest(rows: DataFrame, leaf: Column, group: str, order: str, carry: tuple[str, ...] = ()) -> Manifest:
    """The manifest of ``rows``, whose leaves are the digests ``leaf``.

    There is one tree per value of ``group`` (null first, then by UTF-8 bytes), with leaves in the order of the
    column ``order`` (null first); rows that tie there are ordered by digest, and repeated rows
    are leaves of their own. ``carry`` names columns to keep beside each leaf. An empty
    table has no root.
    """
    # A prefix keeps the order of groups and tells a null group from an empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    kept = [F.col(c).alias(f"kept_{i}") for i, c in enumerate(carry)]
    leaves = materialize(rows.select(tree.alias("tree"), F.col(order).alias("rank_by"), leaf.alias("digest"), *kept), "leaves")
    leaves = materialize(place_in_groups(leaves, ["tree"], ["rank_by", "digest"]), "placed-leaves")
    groups = grow(leaves.select("tree", "place", "digest", "group_rows"))
    roots = place_in_groups(groups.tops.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["tree"], ["name"])
    top = grow(materialize(roots, "group-roots"))
    root = top.tops.first()
    leaves = leaves.select("tree", "place", F.col("digest").alias("leaf"), *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(carry)])
    return Manifest(leaves, groups, top, root and root["digest"])


def siblings(children: str, position: Column) -> Column:
    """What lies left and right of one child, as one step of a path."""
    before = F.array_join(F.slice(children, 1, position), "")
    after = F.array_join(F.slice(children, position + 2, FANOUT), "")
    return F.struct(before.alias("left"), after.alias("right"))


def open_records(here: DataFrame, level: DataFrame) -> DataFrame:
    """Look up the ``children`` of each node by its digest."""
    return here.join(level.select("digest", "children").dropDuplicates(["digest"]), "digest")


def descend(tree: Tree, starts: DataFrame, wanted: DataFrame | None, stop: int) -> DataFrame:
    """Follow ``starts`` (tree, digest, height, path, subroot) down to the nodes of height ``stop``.

    ``wanted`` (tree, place) are the leaves asked for; without it all are. Returns (tree, place, digest, path, subroot).
    """
    here = None
    for height in range(len(tree.levels) - 1, stop - 1, -1):
        entering = starts.where(F.col("height") == height).select("tree", F.lit(0).cast("long").alias("place"), "digest", "path", "subroot")
        here = entering if here is None else here.unionByName(entering)
        if height == stop:
            break
        opened = open_records(here, tree.levels[height]).select("*", F.posexplode("children").alias("digit", "child"))
        here = opened.select("tree", (F.col("place") * FANOUT + F.col("digit")).alias("place"), F.col("child").alias("digest"),
                             F.array_append("path", siblings("children", F.col("digit"))).alias("path"), "subroot")
        if wanted is not None:
            asked = wanted.select("tree", F.floor(F.col("place") / FANOUT ** (height - 1)).alias("place")).distinct()
            here = here.join(asked, ["tree", "place"], "left_semi")
    return here


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Proofs for ``requests``, some rows of ``manifest.leaves``, or for every leaf.

    Adds ``subroot`` (the root of the leaf's group), ``root`` and ``path``: from the leaf upward, the
    digests left and right of the way at each level. Fold or hash the path in the same step,
    since it is much larger than its row.
    """
    leaves = manifest.leaves if requests is None else requests
    wanted = None if requests is None else requests.select("tree", "place").distinct()
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    top = manifest.top
    ways = descend(top, top.tops.select("*", no_path.alias("path"), F.lit(None).cast("string").alias("subroot")), None, 0)
    names = top.levels[0].select("place", F.col("name").alias("tree"))
    starts = ways.drop("tree").join(names, "place").join(manifest.groups.tops.select("tree", "height"), "tree")
    starts = starts.select("tree", "digest", "height", "path", F.col("digest").alias("subroot"))

    lone = starts.where("height = 0").select("tree", F.lit(0).cast("long").alias("run"), "subroot", "path",
                                               F.lit(None).cast("array<string>").alias("children"))
    runs = lone
    if len(manifest.groups.levels) > 1:
        reached = descend(manifest.groups, starts, wanted, 1)
        reached = open_records(reached, manifest.groups.levels[1])
        runs = lone.unionByName(reached.select("tree", F.col("place").alias("run"), "subroot", "path", "children"))
    last = F.when(F.col("children").isNull(), F.col("path")).otherwise(
        F.array_append("path", siblings("children", (F.col("place") % FANOUT).cast("int"))))
    found = leaves.withColumn("run", F.floor(F.col("place") / FANOUT)).join(runs, ["tree", "run"])
    return found.select(*leaves.columns, "subroot", F.lit(manifest.root).alias("root"), F.reverse(last).alias("path"))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, level by level from the leaf, left to right."""
    return joined_digest(F.transform(path, lambda step: F.concat(step["left"], step["right"])))


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to; it differs from the manifest's root if the row was changed."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))
