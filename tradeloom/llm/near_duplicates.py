"""Near-duplicate documents by order-sensitive MinHash and banded alignment.

Each sketch of a document takes the two word 5-grams with the smallest hashes, where a
repeated 5-gram counts as a new one at each occurrence, and keeps them in text order.
Documents that share a sketch are compared with a few documents of that
bucket rather than with each other, so work grows with the number of documents. A pair
is linked if it shares enough 5-grams and a banded alignment of its words finds few edits.
Linked documents form classes. Where a bucket still holds several classes, its documents are
looked up by their rarest 5-grams, and every pair that can be similar enough is compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.exact_duplicates import join_groups
from tradeloom.llm.text import in_slices, release_memory, split_words
from tradeloom.session import new_run_dir
from tradeloom.sources.sinks import materialize

SHINGLE = 5
SKETCHES = 10
RUN = 4
SIMILARITY = 0.8

# Pairs are aligned together while their padded texts hold at most this many words.
ALIGNED_WORDS = 1 << 20

# 5-grams are counted in this many slots (a power of two) to tell rare ones from common ones.
SLOT_BITS = 22
# Texts with a rare 5-gram in common are compared in tiles of this many by this many.
TILE = 1000
TILE_ROWS = 5000
# Places of a text's parity, for texts of up to so many 5-grams. Unlike texts differ in about half
# the places, which tells them apart only while that is more than similar texts may differ in.
# No text has the two narrowest ones: wider parities are folded to them to rule out most pairs quickly.
PARITY_BITS = (128, 256, 512, 1024, 2048)
PARITY_GRAMS = (0, 0, 400, 1200, 4600)

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * MIX
    return x ^ (x >> np.uint64(29))


def shingles(words: np.ndarray) -> np.ndarray:
    """Hash of the ``SHINGLE`` words that start at each position of a flat run of word hashes."""
    out = np.zeros(max(len(words) - SHINGLE + 1, 0), np.uint64)
    for k in range(SHINGLE):
        out = mixed(out + words[k:len(words) - SHINGLE + 1 + k])
    return out


def sketch(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``SKETCHES`` values for each text, given the hashes of all texts' words in turn.

    Texts shorter than a 5-gram count as one 5-gram, and texts without words get zeros.
    """
    first = np.cumsum(counts) - counts
    grams = np.maximum(counts - SHINGLE + 1, np.minimum(counts, 1))
    doc = np.repeat(np.arange(len(counts)), grams)
    begin = np.cumsum(grams) - grams
    at = np.arange(len(doc)) - np.repeat(begin, grams) + np.repeat(first, grams)
    padded = np.concatenate([words, np.zeros(SHINGLE, np.uint64)])
    whole = shingles(padded)
    values = whole[at]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        short = np.concatenate([words[first[i]:first[i] + counts[i]], np.zeros(SHINGLE - counts[i], np.uint64)])
        values[begin[i]] = shingles(short)[0]

    # Number repeated 5-grams of a text by occurrence.
    own = mixed(values + doc.astype(np.uint64) * np.uint64(0xD1B54A32D192ED03))
    order = np.argsort(own, kind="stable")
    run = np.flatnonzero(np.diff(own[order], prepend=own[order][:1] + np.uint64(1))) if len(own) else np.zeros(0, np.int64)
    occurrence = np.empty(len(own), np.uint64)
    occurrence[order] = np.arange(len(own)) - np.repeat(run, np.diff(run, append=len(own)))
    values = mixed(values + occurrence * np.uint64(0x8CB92BA72F3D8DD7))

    out = np.zeros((len(counts), SKETCHES), np.int64)
    filled = np.flatnonzero(grams > 0)
    if not len(filled):
        return out
    starts, sizes = begin[filled], grams[filled]
    largest = np.uint64(2**64 - 1)
    for s in range(SKETCHES):
        rank = mixed(values ^ (np.uint64((s + 1) * 0xA0761D6478BD642F % 2**64)))
        places, lowest = [], []
        for _ in range(2):
            low = np.minimum.reduceat(rank, starts)
            hit = np.flatnonzero(rank == np.repeat(low, sizes))
            place = hit[np.searchsorted(hit, starts)]
            places.append(place)
            lowest.append(low)
            rank[place] = largest
        swap = places[0] > places[1]
        one, two = np.where(swap, lowest[1], lowest[0]), np.where(swap, lowest[0], lowest[1])
        out[filled, s] = mixed(mixed(one + np.uint64(s)) + two).view(np.int64)
    return out


def sketch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_key, text) to the text's identity, word codes and sketches."""
    row = TaskContext.get().partitionId() << 33
    for batch in in_slices(batches):
        counts, codes, distinct = split_words(batch.column("text"))
        hashes = pd.util.hash_array(np.array(distinct.to_pylist() + [""], object)[:-1], categorize=False)
        words = hashes[codes] if len(codes) else np.zeros(0, np.uint64)
        sketches = sketch(words, counts)
        short = (words & np.uint64(0xFFFF)).astype("<u2")
        ends = np.cumsum(counts)
        text = [hashlib.blake2b(words[e - n:e].tobytes(), digest_size=16).digest() for e, n in zip(ends, counts)]
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), batch.column("text_key"), pa.array(np.arange(row, row + len(counts))),
            pa.array(text, pa.binary()), pa.array([short[e - n:e].tobytes() for e, n in zip(ends, counts)], pa.binary()),
            pa.ListArray.from_arrays(np.arange(0, sketches.size + 1, SKETCHES, dtype=np.int32), pa.array(sketches.ravel())),
        ], ["doc_id", "text_key", "row", "same", "codes", "sketches"])
        row += len(counts)


def distinct_shingles(codes: np.ndarray) -> np.ndarray:
    """The distinct 5-grams of a text given as word codes."""
    return np.unique(shingles(np.concatenate([codes, np.zeros(max(0, SHINGLE - len(codes)), codes.dtype)]).astype(np.uint64)))


def shingle_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Share of common distinct 5-grams of two texts given as word codes."""
    first, second = distinct_shingles(a), distinct_shingles(b)
    both = len(np.intersect1d(first, second, assume_unique=True))
    return both / (len(first) + len(second) - both)


def within_band(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Edit distance of each pair of sequences, exact where it is at most ``band``.

    The rows of all pairs' alignment tables advance together, each restricted to
    ``band`` places on either side of the diagonal.
    """
    far = np.int32(1 << 29)
    sizes = np.array([[len(a), len(b)] for a, b in pairs]).reshape(-1, 2)
    rows, width = int(sizes[:, 0].max(initial=0)), 2 * band + 1
    left = np.full((len(pairs), rows), -1, np.int32)
    right = np.full((len(pairs), rows + width), -2, np.int32)
    for p, (a, b) in enumerate(pairs):
        left[p, :len(a)] = a
        usable = min(len(b), rows + band + 1)
        right[p, band:band + usable] = b[:usable]
    steps = np.arange(width, dtype=np.int32)
    column = steps - band
    cost = np.tile(np.where(column >= 0, column, far).astype(np.int32), (len(pairs), 1))
    last = sizes[:, 1] - sizes[:, 0] + band
    inside = (last >= 0) & (last < width)
    out = np.full(len(pairs), far)
    for i in range(rows + 1):
        if i:
            column = column + 1
            kept = cost + (left[:, i - 1:i] != right[:, i - 1:i - 1 + width])
            kept[:, :-1] = np.minimum(kept[:, :-1], cost[:, 1:] + 1)
            kept[:, column < 0] = far
            cost = np.minimum.accumulate(kept - steps, axis=1) + steps
        done = np.flatnonzero(inside & (sizes[:, 0] == i))
        out[done] = cost[done, last[done]]
    return out


def without_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sequences without what they share at the start and at the end."""
    for _ in range(2):
        size = min(len(a), len(b))
        differs = np.flatnonzero(a[:size] != b[:size])
        same = int(differs[0]) if len(differs) else size
        a, b = a[same:][::-1], b[same:][::-1]
    return a, b


def are_near(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float = SIMILARITY) -> np.ndarray:
    """For pairs of texts given as word codes: do they share at least ``similarity`` of
    their distinct 5-grams, and does aligning them leave at least that share of words in place?"""
    out = np.zeros(len(pairs), bool)
    open_ = []
    for p, (a, b) in enumerate(pairs):
        longer = max(len(a), len(b))
        limit = int(longer * (1 - similarity) + 1e-9)
        if abs(len(a) - len(b)) <= limit and shingle_similarity(a, b) >= similarity:
            open_.append((p, limit, *without_ends(a, b)))
    band = 8
    while open_:
        # Few pairs need a wide band; an alignment that fits a narrow one is final.
        open_.sort(key=lambda x: -len(x[2]))
        wider, start = [], 0
        while start < len(open_):
            # The first pair of a group is its longest, and all are padded to that length.
            part = open_[start:start + max(1, min(4096 // band, ALIGNED_WORDS // (len(open_[start][2]) + 1)))]
            start += len(part)
            for (p, limit, a, b), cost in zip(part, within_band([x[2:] for x in part], band)):
                if cost <= min(band, limit):
                    out[p] = True
                elif band < limit:
                    wider.append((p, limit, a, b))
        open_, band = wider, band * 4
    return out


def near_pairs(a: pa.Array, b: pa.Array) -> pa.Array:
    read = lambda codes: np.frombuffer(codes, "<u2")
    return pa.array(are_near([(read(x), read(y)) for x, y in zip(a.to_pylist(), b.to_pylist())]))


def connected(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); the root is the smallest node that it is linked with.

    Every pass hangs each node's neighbours below the smallest of them, first those above the
    node and then those below it, until nothing changes.
    """
    links = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        moved = links.join(lowest, "a")
        links = materialize(
            moved.where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a != b").distinct(), "links",
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def buckets(texts: DataFrame) -> DataFrame:
    """(row, key, size): the buckets that each of ``texts`` (row, sketches) shares with others.

    A bucket holds the texts with one sketch, or with up to ``RUN`` neighbouring ones, in
    common. Texts that only have a common passage meet in buckets of one sketch; closer
    ones also meet in finer buckets, apart from that crowd.
    """
    def shared(texts: DataFrame, runs: range) -> DataFrame:
        keys = [F.xxhash64(F.lit(i), *[F.col("sketches")[(i + k) % SKETCHES] for k in range(run)])
                for run in runs for i in range(SKETCHES)]
        members = texts.select("row", F.explode(F.array(*keys)).alias("key"))
        return members.join(members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1"), "key")

    coarse = materialize(shared(texts, range(1, 2)), "buckets")
    return coarse.unionByName(shared(texts.join(coarse.select("row").distinct(), "row"), range(2, RUN + 1)))


def candidate_pairs(members: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) of bucket ``members`` to compare.

    Each member is paired with up to four of its bucket: the texts that share most and
    fewest buckets with others, and two by chance. In a large family of edited copies the first is the text they
    were made from, or closest to it.
    """
    central = members.groupBy("row").agg(F.sum("size").alias("ties"))
    orders = (F.struct("ties", "row"), F.struct(F.xxhash64(F.lit(0), "row"), "row"))
    hubs = members.join(central, "row").groupBy("key").agg(
        F.array(*[end(order)["row"] for order in orders for end in (F.max, F.min)]).alias("hubs"), F.count("*").alias("size"),
    )
    met = join_groups(members.select("row", "key"), hubs, "key", "size")
    return met.select("row", F.explode("hubs").alias("hub")).where("row != hub").select(
        F.greatest("row", "hub").alias("a"), F.least("row", "hub").alias("b")
    ).distinct()


def shingle_sets(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 5-grams of each text in turn, and how many each has."""
    sets = [distinct_shingles(np.frombuffer(c, "<u2")) for c in codes.to_pylist()]
    return np.concatenate(sets), np.array([len(s) for s in sets])


def count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "codes", 1 << 19):
        grams, _ = shingle_sets(batch.column("codes"))
        slots, texts = np.unique(grams >> np.uint64(64 - SLOT_BITS), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(texts)], ["slot", "texts"])


def folded(parity: np.ndarray, bits: int) -> np.ndarray:
    """Parities (one per row, as bytes) over ``bits`` places."""
    return np.bitwise_xor.reduce(parity.reshape(len(parity), parity.shape[1] * 8 // bits, bits // 8), axis=1)


def rarest_shingles(load: np.ndarray, similarity: float = SIMILARITY):
    """List each text (row, root, codes) under its rarest 5-grams, by the number of texts in their slots.

    Two texts that share ``similarity`` of their 5-grams have one in common among the
    rarest of both, if each lists one more than it may lack. Each entry also tells which
    hash places an odd number of the text's 5-grams take, and which 5-gram the text is listed
    under just before (0 for none).
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "codes", 1 << 19):
            grams, sizes = shingle_sets(batch.column("codes"))
            text = np.repeat(np.arange(len(sizes)), sizes)
            places = PARITY_BITS[-1]
            odd = np.zeros(len(sizes) * places, np.uint8)
            np.bitwise_xor.at(odd, text * places + (grams % np.uint64(places)).astype(np.int64), np.uint8(1))
            parity = np.packbits(odd.reshape(-1, places), axis=1)

            texts = load[grams >> np.uint64(64 - SLOT_BITS)]
            order = np.lexsort((grams, texts, text))
            place = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            listed = sizes - np.ceil(sizes * similarity - 1e-9).astype(np.int64) + 1
            # A 5-gram that is alone in its slot leads to no other text.
            hit = order[(place < listed[text]) & (texts[order] > 0)]
            owner, gram = text[hit], grams[hit]
            before = np.append(np.uint64(0), gram)[:-1] * (np.diff(owner, prepend=-1) == 0)
            widths = [*(folded(parity, bits) for bits in PARITY_BITS), np.zeros((len(sizes), 0), np.uint8)]
            parities = pa.array([widths[k][i].tobytes() for i, k in enumerate(np.searchsorted(PARITY_GRAMS, sizes))], pa.binary())
            taken = pa.array(owner)
            yield pa.RecordBatch.from_arrays([
                pa.array(gram.view(np.int64)), batch.column("row").take(taken), batch.column("root").take(taken),
                pa.array(sizes[owner]), parities.take(taken), pa.array(before.astype(np.uint64).view(np.int64)),
            ], ["gram", "row", "root", "grams", "parity", "before"])

    return run


def similar_in_tiles(rows: pd.DataFrame) -> pd.DataFrame:
    """Pairs (a, b) of different classes in each tile whose 5-grams can be similar enough, with the
    classes' roots (low, high) and the share of 5-grams in which their parities differ (apart).

    Two texts that are also listed together under the 5-gram before meet there, so that a pair does not
    come back for every 5-gram of a passage that both have.
    Two sets differ in at least as many 5-grams as their parities do in places. The longest texts
    have no parity and are judged by their sizes alone.
    """
    rows = rows.sort_values(["gram", "low", "high"])
    row, root, grams, before, part, low, high = (
        rows[c].to_numpy() for c in ("row", "root", "grams", "before", "part", "low", "high")
    )
    width = np.searchsorted(PARITY_GRAMS, grams)
    parities = [np.zeros((len(rows), bits // 8), np.uint8) for bits in PARITY_BITS]
    for k, bits in enumerate(PARITY_BITS):
        own = np.frombuffer(b"".join(rows["parity"][width == k]), np.uint8).reshape(-1, bits // 8)
        for parity, fewer in zip(parities[:k + 1], PARITY_BITS):
            parity[width == k] = folded(own, fewer)
    parities = [parity.view(np.uint64) for parity in parities]
    tile = rows[["gram", "low", "high"]].to_numpy()
    begins = np.flatnonzero(np.append(True, (tile[1:] != tile[:-1]).any(axis=1)))
    found, shares = [np.zeros((0, 4), np.int64)], [np.zeros(0)]
    for begin, end in zip(begins, np.append(begins[1:], len(rows))):
        left = begin + np.flatnonzero(part[begin:end] == low[begin])
        right = begin + np.flatnonzero(part[begin:end] == high[begin])
        step = max(1, (1 << 16) // max(len(right), 1))
        for at in range(0, len(left), step):
            some = left[at:at + step]
            a, b = np.repeat(some, len(right)), np.tile(right, len(some))
            fits = (root[a] != root[b]) & (np.minimum(grams[a], grams[b]) >= SIMILARITY * np.maximum(grams[a], grams[b]) - 1e-9)
            fits &= (before[a] != before[b]) | (before[a] == 0)
            if low[begin] == high[begin]:
                fits &= a < b
            a, b = a[fits], b[fits]
            share = np.zeros(len(a))
            for k, parity in enumerate(parities):
                apart = np.bitwise_count(parity[a] ^ parity[b]).sum(axis=1, dtype=np.int64)
                fits = apart <= (grams[a] + grams[b]) * (1 - SIMILARITY) / (1 + SIMILARITY) + 1e-9
                beyond = (np.minimum(width[a], width[b]) < k) | (np.maximum(width[a], width[b]) == len(PARITY_BITS))
                share = np.where(beyond, share, apart / (grams[a] + grams[b]))
                fits |= beyond
                a, b, share = a[fits], b[fits], share[fits]
            found.append(np.stack([row[a], row[b], root[a], root[b]], axis=1))
            shares.append(share)
    pairs = np.concatenate(found)
    one, two = pairs[:, :2], pairs[:, 2:]
    return pd.DataFrame({"a": one.max(axis=1), "b": one.min(axis=1), "low": two.min(axis=1), "high": two.max(axis=1),
                         "apart": np.concatenate(shares)}).drop_duplicates(["a", "b"])


def similar_in_task(rows: pd.DataFrame) -> pd.DataFrame:
    """``similar_in_tiles`` of one task, whose memory is handed back before the worker goes idle."""
    pairs = similar_in_tiles(rows)
    release_memory()
    return pairs


def remaining_pairs(members: DataFrame, roots: DataFrame, codes: DataFrame) -> DataFrame:
    """Distinct pairs (a, b, low, high, apart) of different classes that can be similar enough, among the
    texts of all buckets that hold several classes; see ``similar_in_tiles``."""
    rooted = members.select("row", "key", "size").join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn(
        "root", F.coalesce("root", "row")
    )
    mixed_keys = rooted.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    mixed_keys = mixed_keys.where("low < high").select("key", "size")
    apart = join_groups(rooted.drop("size"), mixed_keys, "key", "size").select("row", "root").distinct()
    texts = materialize(apart.join(codes, "row").select("row", "root", "codes"), "apart")

    slots = texts.select("codes").mapInArrow(count_slots, "slot long, texts long").groupBy("slot").agg(F.sum("texts").alias("texts"))
    # An eighth of a power of two is exact enough to order slots by, and fits a byte.
    slots = slots.where("texts > 1").select(F.col("slot").cast("int"), F.round(8 * F.log2("texts")).cast("short").alias("load")).toArrow()
    load = np.zeros(1 << SLOT_BITS, np.uint8)
    load[slots["slot"].to_numpy()] = np.minimum(slots["load"].to_numpy(), 255)
    del slots
    release_memory()
    listed = materialize(texts.mapInArrow(
        rarest_shingles(load), "gram long, row long, root long, grams long, parity binary, before long"
    ), "rare-shingles")

    shared = listed.groupBy("gram").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("size"))
    shared = materialize(shared.where("low < high").select("gram", "size", F.ceil(F.col("size") / TILE).alias("parts")), "shared-shingles")
    total = shared.agg(F.sum(F.col("size") * F.col("parts"))).first()[0] or 0
    placed = join_groups(listed, shared, "gram", "size").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))
    tiles = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).select(
        "gram", "row", "root", "grams", "parity", "before", "part",
        F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"),
    )
    task = F.pmod(F.xxhash64("gram", "low", "high"), F.lit(1 + total // TILE_ROWS))
    return tiles.groupBy(task.alias("task")).applyInPandas(
        similar_in_task, "a long, b long, low long, high long, apart double"
    ).distinct()


def stored_by(table: DataFrame, key: str) -> DataFrame:
    """``table`` stored in buckets of ``key``, so that joins on it move only their other side."""
    spark = table.sparkSession
    path = new_run_dir(spark, "bucketed")
    name = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).option("path", path).saveAsTable(name)
    return spark.table(name)


def renamed(rows: DataFrame, column: str, classes: DataFrame) -> DataFrame:
    """``rows`` whose class roots in ``column`` became the root that ``classes`` (node, root) has for them."""
    into = classes.select(F.col("node").alias(column), F.col("root").alias("into"))
    return rows.join(into, column, "left").withColumn(column, F.coalesce("into", column)).drop("into")


def link_texts(texts: DataFrame, codes: DataFrame) -> DataFrame:
    """(node, root) of all ``texts`` (row, sketches) that are linked with another; ``codes`` has
    the word codes of each row.

    Each text is first compared with a few of its buckets. Of the classes that this leaves apart, all pairs of
    texts that can be similar are found. The closest pair of every two classes is compared first, since one link
    joins them, and then every pair whose classes are still apart."""
    members = materialize(buckets(texts), "buckets")
    side = lambda name: codes.select(F.col("row").alias(name), F.col("codes").alias(f"{name}_codes"))
    near = F.arrow_udf(near_pairs, "boolean")

    def linked(pairs: DataFrame) -> DataFrame:
        found = pairs.join(side("a"), "a").join(side("b"), "b").where(near("a_codes", "b_codes"))
        return materialize(found.select(*pairs.columns), "found")

    roots = materialize(connected(linked(materialize(candidate_pairs(members), "pairs"))), "roots")
    pairs = materialize(remaining_pairs(members, roots, codes), "pairs")
    closest = pairs.groupBy("low", "high").agg(F.min(F.struct("apart", "a", "b")).alias("pair"))
    closest = materialize(closest.select("pair.a", "pair.b", "low", "high"), "closest")
    for tried in (closest, None):
        if tried is None:
            tried = materialize(pairs.join(closest, ["a", "b"], "left_anti").where("low != high"), "pairs")
        if tried.isEmpty():
            break
        found = linked(tried).select(F.col("low").alias("a"), F.col("high").alias("b"))
        classes = materialize(connected(found), "joined")
        pairs = renamed(renamed(pairs, "low", classes), "high", classes)
        new = classes.join(roots, "node", "left_anti")
        roots = materialize(renamed(roots, "root", classes).unionByName(new), "roots")
    return roots


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Classes of near-duplicate documents among ``docs`` (doc_id, text).

    Returns one row per row of ``docs``: ``doc_id``, ``class_id`` (the smallest id in its
    class), ``class_size`` (rows in the class), ``kept`` (true for one row of each class) and
    ``text_key`` (a hash of the exact text). Texts with the same words are copies whatever
    their white space; so are all texts without words, null ones included. Pairs that
    share four fifths of their 5-grams meet in a sketch with a chance above 0.9999.
    """
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = stored_by(keyed.mapInArrow(
        sketch_rows, f"doc_id {id_type}, text_key long, row long, same binary, codes binary, sketches array<long>"
    ), "row")
    texts = materialize(rows.groupBy("same").agg(
        F.min("row").alias("row"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    ), "texts")
    sketches = rows.where(F.octet_length("codes") > 0).select("row", "sketches").join(texts.select("row"), "row")
    roots = link_texts(sketches, rows.select("row", "codes"))

    classed = texts.join(roots.withColumnRenamed("node", "row"), "row", "left").withColumn("root", F.coalesce("root", "row"))
    classed = materialize(classed, "classed")
    classes = classed.groupBy("root").agg(F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size"))
    owners = materialize(classed.join(classes, "root").select("same", "class_id", "class_size", "copies", "root"), "classes")
    found = join_groups(rows.select("doc_id", "text_key", "row", "same"), owners, "same", "copies")
    first = found.where(F.col("doc_id").eqNullSafe(F.col("class_id"))).groupBy("root").agg(F.min("row").alias("first_row"))
    return found.join(first, found["row"] == first["first_row"], "left").select(
        "doc_id", "class_id", "class_size", F.col("first_row").isNotNull().alias("kept"), "text_key"
    )


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each class of near-duplicate documents, with the columns of ``docs`` unchanged."""
    stay = find_near_copies(docs).where("kept").select(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    keyed = docs.withColumn("__text", F.xxhash64("text"))
    same = (keyed["__text"] == stay["__key"]) & keyed["doc_id"].eqNullSafe(stay["__id"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["__text", "doc_id"]).select(*docs.columns)
