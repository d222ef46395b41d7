"""Remove passages that repeat across documents, found with compressed full-text indexes.

A passage repeats where 50 words in a row also occur in a document with a smaller id. Runs of
such windows are dealt into shards by the rarest-looking 8 words inside each window (those with
the smallest hash): equal windows pick equal words, so they meet in one shard. Every
shard builds an FM-index of its distinct runs: a suffix array's last column in a
wavelet tree. Searching a run backwards, word by word, gives for each of its windows
where that window occurs, and so the first document that has it.

Words that very many documents share in different surroundings would make one huge shard.
Their windows are looked up one by one instead, spread by the window's own hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.exact_duplicates import join_groups
from tradeloom.llm.text import in_slices, split_words
from tradeloom.sources.sinks import materialize

WINDOW = 50
ANCHOR = 8
SHARD_WORDS = 500_000

STEP = 0x9E3779B97F4A7C15
NO_DOCUMENT = np.iinfo(np.int64).max


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Number of words of each text, and the 64-bit hash of every word."""
    counts, codes, distinct = split_words(texts)
    hashes = pd.util.hash_array(np.array(distinct.to_pylist() + [""], object)[:-1], categorize=False)
    return counts, hashes[codes] if len(codes) else np.zeros(0, np.uint64)


def span_hashes(words: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the words from each start up to each end, wherever they stand."""
    inverse = pow(STEP, -1, 2**64)
    powers = np.cumprod(np.full(len(words) + 1, STEP, np.uint64))
    undo = np.cumprod(np.full(len(words) + 1, inverse, np.uint64))
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * powers[:-1], dtype=np.uint64)])
    return (total[end] - total[start]) * undo[start]


def find_runs(words: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of windows with the same anchor: text number, first window, number of windows, anchor and content hash."""
    first = np.cumsum(counts) - counts
    windows = np.maximum(counts - WINDOW + 1, 0)
    text = np.repeat(np.arange(len(counts)), windows)
    if not len(text):
        none = np.zeros(0, np.int64)
        return {"text": none, "start": none, "windows": none, "anchor": none, "passage": none}
    at = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(first, windows)
    places = np.arange(len(words) - ANCHOR + 1)
    lowest = span_hashes(words, places, places + ANCHOR)
    lowest = (lowest ^ (lowest >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    lowest ^= lowest >> np.uint64(32)
    # The smallest hash of every WINDOW - ANCHOR + 1 neighbours, by doubling.
    reach, width = WINDOW - ANCHOR + 1, 1
    while width < reach:
        step = min(width, reach - width)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        width += step
    anchor = lowest[at]
    begins = np.flatnonzero((np.diff(text, prepend=-1) != 0) | (np.diff(anchor, prepend=anchor[:1]) != 0))
    size = np.diff(begins, append=len(text))
    start = at[begins]
    return {"text": text[begins], "start": start - first[text[begins]], "windows": size, "anchor": anchor[begins].view(np.int64),
            "passage": span_hashes(words, start, start + size + WINDOW - 1).view(np.int64)}


def run_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, words = word_hashes(batch.column("text"))
        runs = find_runs(words, counts)
        text = pa.array(runs.pop("text"))
        columns = {name: batch.column(name).take(text) for name in ("doc_id", "text_key")}
        yield pa.RecordBatch.from_pydict(columns | {
            name: pa.array(values.astype(np.int32) if name in ("start", "windows") else values) for name, values in runs.items()
        })


def passage_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the wanted runs out of their documents, as 32-bit word hashes."""
    for batch in batches:
        counts, words = word_hashes(batch.column("text"))
        short, rows = (words >> np.uint64(32)).astype("<u4"), []
        for begin, wanted in zip((np.cumsum(counts) - counts).tolist(), batch.column("wanted").to_pylist()):
            for run in wanted:
                at = begin + run.pop("start")
                rows.append(run | {"words": short[at:at + run["windows"] + WINDOW - 1].tobytes()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("anchor", pa.int64()), ("passage", pa.int64()), ("windows", pa.int32()), ("first_id", pa.int64()),
            ("copies", pa.int64()), ("words", pa.binary()),
        ]))


class WaveletTree:
    """Counts of any symbol before any position, from one row of bits per binary digit.

    Bits are packed, with a running count for every 64 of them.
    """

    def __init__(self, symbols: np.ndarray, kinds: int):
        self.levels = []
        for digit in reversed(range(max(1, int(kinds - 1).bit_length()))):
            bits = ((symbols >> digit) & 1).astype(np.uint8)
            packed = np.packbits(np.pad(bits, (0, 64 + -len(bits) % 64)), bitorder="little").view("<u8")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(bits) - int(bits.sum())
            self.levels.append((digit, packed, before, zeros))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its position."""
        start = np.zeros_like(position)
        for digit, packed, before, zeros in self.levels:
            ones = []
            for place in (start, position):
                block, rest = place >> 6, (place & 63).astype(np.uint64)
                ones.append(before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << rest) - np.uint64(1))))
            up = (symbol >> digit) & 1 == 1
            start = np.where(up, zeros + ones[0], start - ones[0])
            position = np.where(up, zeros + ones[1], position - ones[1])
        return position - start


class PassageIndex:
    """FM-index over passages, with the smallest document id of every window in it."""

    def __init__(self, passages: list[np.ndarray], first_ids: np.ndarray):
        lengths = np.array([len(p) for p in passages])
        self.starts = np.cumsum(lengths + 1) - lengths - 1
        text = np.zeros(int((lengths + 1).sum()), np.int64)
        inside = np.ones(len(text), bool)
        inside[self.starts + lengths] = False
        kinds, text[inside] = np.unique(np.concatenate(passages), return_inverse=True)
        text[inside] += 1
        size = len(text)

        # Sort suffixes by their first 1, 2, 4, ... words, which is enough once that covers a window.
        rank, width, ranks = text, 1, {}
        while width < WINDOW:
            ranks[width] = rank
            pair = rank * (int(rank.max()) + 1) + np.append(rank[width:], np.zeros(min(width, size), np.int64))[:size]
            order = np.argsort(pair, kind="stable")
            rank = np.empty(size, np.int64)
            rank[order] = np.cumsum(np.diff(pair[order], prepend=pair[order[0]]) != 0)
            width *= 2
        half, rank_half = max(ranks), ranks[max(ranks)]

        def groups(depth: int) -> np.ndarray:
            """Where suffixes begin to differ within ``depth`` words, in sorted order."""
            second = np.append(rank_half, np.zeros(size, np.int64))[order + depth - half]
            changed = (np.diff(rank_half[order], prepend=-1) != 0) | (np.diff(second, prepend=-1) != 0)
            return np.flatnonzero(changed)

        self.text = text
        self.last = WaveletTree(text[order - 1], len(kinds) + 1)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(kinds) + 1))])
        short = groups(WINDOW - 1)
        self.low = np.repeat(short, np.diff(short, append=size))
        self.high = np.repeat(np.append(short[1:], size), np.diff(short, append=size))
        owner = np.repeat(first_ids, lengths + 1)[order]
        full = groups(WINDOW)
        self.first = np.repeat(np.minimum.reduceat(owner, full), np.diff(full, append=size))
        self.lengths = lengths

    def first_documents(self) -> np.ndarray:
        """For each window of each passage in turn, the smallest id of a document that has it.

        All passages are searched together, from their last word to their first. A match
        grows by one word to the left and is cut back to one word less than a window.
        """
        windows = self.lengths - WINDOW + 1
        out = np.empty(int(windows.sum()), np.int64)
        by_length = np.argsort(-self.lengths, kind="stable")
        lengths, starts = self.lengths[by_length], self.starts[by_length]
        low, high = np.zeros(len(lengths), np.int64), np.full(len(lengths), len(self.text), np.int64)
        end = np.cumsum(windows)[by_length]
        for step in range(1, int(lengths.max()) + 1):
            active = int(np.searchsorted(-lengths, -step, side="right"))
            word = self.text[starts[:active] + lengths[:active] - step]
            low[:active] = self.before[word] + self.last.rank(word, low[:active])
            high[:active] = self.before[word] + self.last.rank(word, high[:active])
            if step >= WINDOW:
                out[end[:active] - 1 - (step - WINDOW)] = self.first[low[:active]]
            if step >= WINDOW - 1:
                low[:active], high[:active] = self.low[low[:active]], self.high[low[:active]]
        return out


def search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """For each run, its stretches of windows and the first document that has them."""
    index = PassageIndex([np.frombuffer(w, "<u4") for w in rows["words"]], rows["first_id"].fillna(NO_DOCUMENT).to_numpy(np.int64))
    first = index.first_documents()
    windows = rows["windows"].to_numpy(np.int64)
    passage = np.repeat(np.arange(len(rows)), windows)
    at = np.flatnonzero((np.diff(first, prepend=first[0]) != 0) | (np.diff(passage, prepend=-1) != 0))
    skip = at - (np.cumsum(windows) - windows)[passage[at]]
    parts = [{"skip": a, "size": n, "first": f}
             for a, n, f in zip(skip.tolist(), np.diff(at, append=len(first)).tolist(), first[at].tolist())]
    ends = np.cumsum(np.bincount(passage[at], minlength=len(rows))).tolist()
    stretches = [parts[a:b] for a, b in zip([0, *ends], ends)]
    return rows[["anchor", "passage", "windows", "copies"]].assign(stretches=stretches)


def run_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each window of each run, with its place in the run and the hash of its words."""
    for batch in batches:
        words = np.frombuffer(b"".join(batch.column("words").to_pylist()), "<u4").astype(np.uint64)
        windows = batch.column("windows").to_numpy().astype(np.int64)
        lengths = windows + WINDOW - 1
        run = np.repeat(np.arange(len(windows)), windows)
        skip = np.arange(len(run)) - np.repeat(np.cumsum(windows) - windows, windows)
        at = (np.cumsum(lengths) - lengths)[run] + skip
        names = ["anchor", "passage", "windows", "first_id", "copies"]
        yield pa.RecordBatch.from_arrays(
            [*[batch.column(name).take(pa.array(run)) for name in names], pa.array(skip.astype(np.int32)),
             pa.array(span_hashes(words, at, at + WINDOW).view(np.int64))], [*names, "skip", "window"],
        )


def search_windows(cut: DataFrame) -> DataFrame:
    """What ``search_shard`` finds for the runs of ``cut``, without bringing those of one anchor together."""
    windows = materialize(cut.mapInArrow(
        run_windows, "anchor long, passage long, windows int, first_id long, copies long, skip int, window long"
    ), "windows")
    first = windows.groupBy("window").agg(F.min("first_id").alias("first"), F.count("*").alias("met"))
    found = join_groups(windows, materialize(first, "first-windows"), "window", "met")
    return found.groupBy("anchor", "passage", "windows", "copies").agg(
        F.collect_list(F.struct("skip", F.lit(1).alias("size"), "first")).alias("stretches")
    )


def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Leave the listed windows out of each text."""
    for batch in in_slices(batches):
        counts, codes, distinct = split_words(batch.column("text"))
        begins = np.cumsum(counts) - counts
        change = np.zeros(len(codes) + 1, np.int64)
        for begin, spans in zip(begins.tolist(), batch.column("spans").to_pylist()):
            for span in spans or ():
                change[begin + span["begin"]] += 1
                change[begin + span["end"]] -= 1
        stays = np.cumsum(change)[:-1] == 0
        before = np.concatenate([[0], np.cumsum(stays)])[np.append(begins, len(codes))]
        words = pa.ListArray.from_arrays(pa.array(before, pa.int32()), distinct.take(pa.array(codes[stays])).cast(pa.string()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts), pa.array(counts - np.diff(before)), pc.binary_join(words, " ")],
            ["doc_id", "n_words", "n_removed", "kept"],
        )


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Cut from each of ``docs`` (doc_id, text) every 50 words in a row that a document with a smaller id also has.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words
    left, joined by one space. Windows are compared as they stand in the input. Null texts have no words;
    a document without an id keeps all its words, and rows with the same id do not affect each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    runs = materialize(docs.where("doc_id is not null").mapInArrow(
        run_rows, "doc_id long, text_key long, start int, windows int, anchor long, passage long"
    ), "runs")
    anchors = runs.groupBy("anchor").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("size"))
    shared = materialize(join_groups(runs, anchors.where("low < high").select("anchor", "size"), "anchor", "size").drop("size"), "shared-runs")

    # One copy of each distinct run goes into the index, taken from the first document that has it.
    key = ["anchor", "passage", "windows"]
    distinct = shared.groupBy(*key).agg(F.min(F.struct("doc_id", "text_key", "start")).alias("at"), F.min("doc_id").alias("first_id"), F.count("*").alias("copies"))
    distinct = materialize(distinct, "distinct-runs")
    words = distinct.groupBy("anchor").agg(F.sum(F.col("windows") + WINDOW - 1).alias("words"))
    crowded = materialize(words.where(F.col("words") > SHARD_WORDS).select("anchor"), "crowded-anchors")

    def cut(runs: DataFrame) -> DataFrame:
        wanted = runs.groupBy("at.doc_id", "at.text_key").agg(
            F.collect_list(F.struct(*key, "first_id", "copies", F.col("at.start").alias("start"))).alias("wanted")
        )
        return docs.dropDuplicates(["doc_id", "text_key"]).join(wanted, ["doc_id", "text_key"]).select("text", "wanted").mapInArrow(
            passage_words, "anchor long, passage long, windows int, first_id long, copies long, words binary"
        )

    size = distinct.agg(F.sum(F.col("windows") + WINDOW - 1)).first()[0] or 0
    shards = max(1, -(-size // SHARD_WORDS))
    spread = not crowded.isEmpty()
    indexed = distinct.join(crowded, "anchor", "left_anti") if spread else distinct
    searched = cut(indexed).withColumn("shard", F.pmod(F.xxhash64("anchor"), F.lit(shards))).groupBy("shard").applyInPandas(
        search_shard, "anchor long, passage long, windows int, copies long, stretches array<struct<skip:int,size:int,first:long>>"
    )
    if spread:
        searched = searched.unionByName(search_windows(cut(distinct.join(crowded, "anchor", "left_semi"))))
    run_id = F.xxhash64(*key).alias("run")
    searched = materialize(searched.select(run_id, "copies", "stretches"), "searched-runs")
    met = join_groups(shared.select("doc_id", "text_key", "start", run_id), searched, "run", "copies")
    spans = met.select("doc_id", "text_key", "start", F.inline("stretches")).where("first < doc_id").select(
        "doc_id", "text_key", F.struct((F.col("start") + F.col("skip")).alias("begin"),
                                       (F.col("start") + F.col("skip") + F.col("size") + WINDOW - 1).alias("end")).alias("span")
    ).groupBy("doc_id", "text_key").agg(F.collect_set("span").alias("spans"))
    return docs.join(spans, ["doc_id", "text_key"], "left").select("doc_id", "text", "spans").mapInArrow(
        cut_texts, "doc_id long, n_words long, n_removed long, kept string"
    )
