"""The tree of shared openings of conversations, with totals over every subtree.

A node is a distinct sequence of first turns. Nodes that the same conversations pass form a chain, which
is kept as one link, named by its smallest conversation and their number. Totals are
rolled up by centroid decomposition of the links' parent edges. A component's centroid is the last node on the
way down that still holds the same power of two of conversations as its top; whatever hangs off the path
between them holds less, and is solved first. The totals of these parts are then added along the path from the
centroid up to the top. Components that fit in a task are solved there, and larger ones in later passes
over what is left of them, so no pass holds a large tree and their number grows with the logarithm of its size.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.exact_duplicates import join_groups
from tradeloom.llm.order import place_in_groups
from tradeloom.session import ship_package
from tradeloom.sources.sinks import materialize

BLOCK_TURNS = 4_096
# Components of up to this many conversations are solved in the first pass, and of GROWTH times more in each later one.
SMALL_TREE = 16_384
GROWTH = 256
LINKS_PER_TASK = 50_000
LINK = ["first_id", "n_convs"]


def openings(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Every first ``depth`` turns of each conversation: a 128-bit key (a, b) of the sequence, the code points of its
    last text (``chars``) and of all its texts (``upto``). Depth 0 is the empty opening of all ``ids``."""
    said = turns.where("conv_id IS NOT NULL").select("conv_id", "turn", *[
        F.xxhash64(F.lit(seed), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias(name) for seed, name in ((1, "a"), (2, "b"))
    ], F.coalesce(F.char_length("text"), F.lit(0)).cast("long").alias("chars"))
    placed = place_in_groups(said, ["conv_id"], ["turn", "a", "b"]).select(
        "conv_id", F.floor(F.col("place") / BLOCK_TURNS).alias("block"), (F.col("place") + 1).alias("depth"), "chars",
        F.xxhash64("place", "a").alias("a"), F.xxhash64("place", "b").alias("b"),
    )
    # Long conversations are summed block by block.
    sums = lambda over: [F.bit_xor("a").over(over).alias("a"), F.bit_xor("b").over(over).alias("b"), F.sum("chars").over(over).alias("upto")]
    within = placed.select("conv_id", "block", "depth", "chars",
                           *sums(Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)))
    totals = placed.groupBy("conv_id", "block").agg(F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("chars").alias("chars"))
    before = totals.select("conv_id", "block", *sums(
        Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    )).where("block > 0").select("conv_id", "block", F.col("a").alias("a0"), F.col("b").alias("b0"), F.col("upto").alias("upto0"))
    none = F.lit(0).cast("long")
    found = within.join(before, ["conv_id", "block"], "left").select(
        "conv_id", "depth", F.col("a").bitwiseXOR(F.coalesce("a0", none)).alias("a"), F.col("b").bitwiseXOR(F.coalesce("b0", none)).alias("b"),
        "chars", (F.col("upto") + F.coalesce("upto0", none)).alias("upto"),
    )
    return found.unionByName(ids.select("conv_id", *[none.alias(c) for c in ("depth", "a", "b", "chars", "upto")]))


def sum_subtrees(links: pd.DataFrame) -> pd.DataFrame:
    """Add up ``leaves`` and ``saved`` over the subtree of each link; parents outside ``links`` are left out."""
    links = links.reset_index(drop=True)
    places = links[LINK].assign(place=np.arange(len(links)))
    above = links[["above_id", "above_convs"]].merge(places, "left", left_on=["above_id", "above_convs"], right_on=LINK)["place"]
    own = np.arange(len(links))
    parent = np.where(above.isna(), own, above.fillna(0)).astype(np.int64)
    size = links["n_convs"].to_numpy()
    order = np.frexp(size.astype(np.float64))[1]

    top = np.where(order[parent] == order, parent, own)
    while (top[top] != top).any():
        top = top[top]
    totals = links[["leaves", "saved"]].to_numpy(np.int64, copy=True)
    by_path = np.lexsort((size, top, order))
    for at in np.split(by_path, np.flatnonzero(np.diff(order[by_path])) + 1):
        starts = np.flatnonzero(np.diff(top[at], prepend=-1))
        along = np.cumsum(totals[at], axis=0)
        base = np.vstack([np.zeros((1, 2), np.int64), along])[starts]
        totals[at] = along - np.repeat(base, np.diff(starts, append=len(at)), axis=0)
        ends = at[(top[at] == at) & (parent[at] != at)]
        np.add.at(totals, parent[ends], totals[ends])
    return links[LINK + ["above_id", "above_convs"]].assign(leaves=totals[:, 0], saved=totals[:, 1])


def roll_up(links: DataFrame, ways: DataFrame) -> DataFrame:
    """Subtree totals of ``links`` (first_id, n_convs, above_id, above_convs, leaves, saved).

    ``ways`` (conv_id, depth, first_id, n_convs) has the link of each opening of every conversation.
    """
    size = links.agg(F.max("n_convs")).first()[0] or 0
    bounds = [SMALL_TREE]
    while bounds[-1] < size:
        bounds.append(bounds[-1] * GROWTH)
    # The first link on a conversation's way that is small enough is the top of its component.
    tops = ways.groupBy(F.col("conv_id").alias("first_id")).agg(*[
        F.min_by(F.xxhash64("first_id", "n_convs"), F.when(F.col("n_convs") <= bound, F.col("depth"))).alias(f"top_{i}")
        for i, bound in enumerate(bounds)
    ])
    links = materialize(links.join(tops, "first_id"), "links")
    solved, low = [], 0
    for i, bound in enumerate(bounds):
        here = links.where((F.col("n_convs") > low) & (F.col("n_convs") <= bound))
        for part in solved:
            inner = (F.col("above_convs") > low) & (F.col("above_convs") <= bound)
            hanging = part.where(inner).groupBy(F.col("above_id").alias("first_id"), F.col("above_convs").alias("n_convs")).agg(
                F.sum("leaves").alias("more_leaves"), F.sum("saved").alias("more_saved"))
            here = here.join(hanging, LINK, "left").withColumns({
                c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0)) for c in ("leaves", "saved")}).drop("more_leaves", "more_saved")
        tasks = 1 + here.count() // LINKS_PER_TASK
        totals = here.groupBy(F.pmod(f"top_{i}", F.lit(tasks)).alias("task")).applyInPandas(
            lambda rows: sum_subtrees(rows), "first_id long, n_convs long, above_id long, above_convs long, leaves long, saved long")
        solved.append(materialize(totals, "subtree-totals"))
        low = bound
    out = solved[0]
    for part in solved[1:]:
        out = out.unionByName(part)
    return out.select(*LINK, "leaves", "saved")


def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted (first_id, n_convs, conv_id) to pieces of text that hold the ids of one link each."""
    for batch in batches:
        first, size, ids = (batch.column(i).to_numpy() for i in range(3))
        starts = np.flatnonzero((np.diff(first, prepend=first[:1] - 1) != 0) | (np.diff(size, prepend=size[:1]) != 0))
        ends = np.append(starts[1:], len(ids))
        texts = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, ends)]
        yield pa.RecordBatch.from_arrays([pa.array(first[starts]), pa.array(size[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())],
                                         [*LINK, "conv_id", "ids"])


def hash_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest per link of its pieces in order; only the digest in progress is held."""
    link, digest = None, None
    pack = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.string())],
        [*LINK, "ends_sha256"])
    for batch in batches:
        done = []
        for first, size, ids in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3))):
            if link == (first, size):
                digest.update(b"," + ids.encode())
                continue
            if link:
                done.append((*link, digest.hexdigest()))
            link, digest = (first, size), hashlib.sha256(ids.encode())
        yield pack(done)
    if link:
        yield pack([(*link, digest.hexdigest())])


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end in each link, in ascending order and joined by commas.

    A digest needs its input in sequence, so the many ids of a common conversation are first written as text by many
    tasks; one task then only hashes that text as it streams by.
    """
    order = [*LINK, "conv_id"]
    pieces = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        join_ids, "first_id long, n_convs long, conv_id long, ids string")
    return pieces.repartition(*LINK).sortWithinPartitions(*order).mapInArrow(hash_pieces, "first_id long, n_convs long, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The tree of shared openings of conversations in ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first; where turns tie, a fixed order by content decides. Null roles and
    texts count as empty, and rows without ``conv_id`` belong to no conversation. ``ids`` may name
    all conversations, so that those without turns count too. Ids are whole numbers. Returns a row per node:

    - ``conv_id``: the smallest conversation that starts with it; with ``depth``, its number of turns, this names the node
    - ``parent_conv_id``: the parent's ``conv_id``; null for the root
    - ``n_convs``, ``n_children``: conversations that start with it, and nodes one turn longer
    - ``n_leaves``: nodes without children in its subtree, itself included
    - ``saved_tokens``: code points that storing shared turns once saves in its subtree
    - ``ends_sha256``: digest of the ids of conversations that end here, ascending, joined by commas
    """
    ship_package()
    ids = turns.select("conv_id") if ids is None else ids.select("conv_id").unionByName(turns.select("conv_id"))
    ids = ids.where("conv_id IS NOT NULL").distinct()
    key = ["depth", "a", "b"]
    shared = materialize(openings(turns, ids), "openings")
    nodes = materialize(shared.groupBy(*key).agg(
        F.min("conv_id").alias("first_id"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"), F.first("upto").alias("upto")
    ), "nodes")
    ways = materialize(join_groups(shared.select("conv_id", *key), nodes.select(*key, *LINK), key, "n_convs").select("conv_id", "depth", *LINK), "ways")

    above = ways.select(F.col("conv_id").alias("first_id"), (F.col("depth") + 1).alias("depth"),
                        F.col("first_id").alias("above_id"), F.col("n_convs").alias("above_convs"))
    nodes = materialize(nodes.drop("a", "b").join(above, ["first_id", "depth"], "left"), "linked-nodes")
    links = nodes.groupBy(*LINK).agg(
        F.count("*").alias("nodes"), F.max("depth").alias("bottom"), F.min(F.col("upto") - F.col("chars")).alias("before"),
        F.max("upto").alias("after"), F.min_by(F.struct("above_id", "above_convs"), "depth").alias("above"),
    ).select("*", "above.*").drop("above")
    below = links.where("above_id IS NOT NULL").groupBy(F.col("above_id").alias("first_id"), F.col("above_convs").alias("n_convs")).agg(
        F.count("*").alias("branches"))
    links = materialize(links.join(below, LINK, "left").fillna(0, ["branches"]), "chains")
    totals = roll_up(links.select(*LINK, "above_id", "above_convs", (F.col("branches") == 0).cast("long").alias("leaves"),
                                  ((F.col("n_convs") - 1) * (F.col("after") - F.col("before"))).alias("saved")), ways)
    last = ways.groupBy("conv_id").agg(F.max_by(F.struct(*LINK), "depth").alias("last")).select("conv_id", "last.*")
    links = links.drop("above_id", "above_convs", "after").join(totals, LINK).join(digest_ends(last), LINK, "left")

    at_end = F.col("depth") == F.col("bottom")
    return join_groups(nodes, materialize(links, "link-totals"), LINK, "nodes").select(
        F.col("first_id").alias("conv_id"), "depth", F.col("above_id").alias("parent_conv_id"), "n_convs",
        F.when(at_end, F.col("branches")).otherwise(1).alias("n_children"), F.col("leaves").alias("n_leaves"),
        (F.col("saved") - (F.col("n_convs") - 1) * (F.col("upto") - F.col("chars") - F.col("before"))).alias("saved_tokens"),
        F.when(at_end & F.col("ends_sha256").isNotNull(), F.col("ends_sha256")).otherwise(F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
