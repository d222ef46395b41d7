"""Pack tokenized documents into as few fixed-length sequences as possible.

A grouping genetic algorithm searches for the packing. An individual is a list of
sequences. Crossover injects whole well-filled sequences of one parent into the other,
removes the sequences that held the same pieces, and puts the displaced pieces back by
best fit. Pieces are dealt into territories of bounded size. Several islands, each its
own task, evolve a packing of one territory; their best individuals migrate to the next
island, and after the last season the best packing of each territory is kept.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.llm.text import in_slices, split_words
from tradeloom.sources.sinks import materialize

TERRITORY_PIECES = 4000
ISLANDS = 2
SEASONS = 2
POPULATION = 4
GENERATIONS = 6

# Stands between words that are tokenized in one call; words that contain it are tokenized alone.
SEPARATOR = ""
CALL_WORDS = 64
CALLS = 64
CACHED_WORDS = 300_000
SLICE_BYTES = 8 << 20

_tokenizers: dict[str, WordTokens] = {}


class WordTokens:
    """Token ids of words, as little-endian 32-bit integers.

    The tokenizer never joins characters across white space, so a text's ids are
    those of its words in turn, and a word's ids can be kept for its next use.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.separator, = self._encode([SEPARATOR])
        self.cache: dict[str, bytes] = {}

    @classmethod
    def load(cls, path: str) -> WordTokens:
        if path not in _tokenizers:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            _tokenizers[path] = cls(path)
        return _tokenizers[path]

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.dtype("<u4")) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def of(self, words: list[str]) -> list[bytes]:
        found = list(map(self.cache.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        if len(self.cache) + len(missing) > CACHED_WORDS:
            # Words that were met again stay; most others are rare.
            self.cache = {word: ids for word, ids in zip(words, found) if ids is not None}
        joined = [i for i in missing if SEPARATOR not in words[i]]
        parts = [joined[start:start + CALL_WORDS] for start in range(0, len(joined), CALL_WORDS)]
        width = len(self.separator)
        for first in range(0, len(parts), CALLS):
            call = parts[first:first + CALLS]
            for part, ids in zip(call, self._encode([f" {SEPARATOR} ".join([words[i] for i in part]) for part in call])):
                at = np.flatnonzero(ids[:len(ids) - width + 1] == self.separator[0])
                for k in range(1, width):
                    at = at[ids[at + k] == self.separator[k]]
                for i, a, b in zip(part, [0, *(at + width).tolist()], [*at.tolist(), len(ids)]):
                    found[i] = ids[a:b].tobytes()
        for i in missing:
            if found[i] is None:
                found[i] = self._encode([words[i]])[0].tobytes()
            if len(self.cache) < CACHED_WORDS:
                self.cache[words[i]] = found[i]
        return found


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize (doc_id, text) and cut only what exceeds ``capacity``.

    A document is its token ids and a closing id 0; a null text is empty. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked, the ``ids``
    themselves (little-endian 32-bit) of every piece.
    """
    fields = "piece int, start long, length long, ids_crc32 long" + (", ids binary" if with_ids else "")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def pieces_of(batch: pa.RecordBatch, words: WordTokens) -> pa.RecordBatch:
        counts, codes, distinct = split_words(batch.column("text"))
        tokens = np.array(words.of(distinct.to_pylist()) + [b""], object)[:-1]
        rows: list[tuple] = []
        end = 0
        for row, count in enumerate(counts.tolist()):
            ids = b"".join(tokens[codes[end:end + count]].tolist()) + bytes(4)
            end += count
            for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part if with_ids else None))
        row, piece, start, length, crc, part = zip(*rows) if rows else [()] * 6
        out = {"doc_id": batch.column("doc_id").take(pa.array(row, pa.int64())), "piece": pa.array(piece, pa.int32()),
               "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
               "ids_crc32": pa.array(crc, pa.int64())}
        return pa.RecordBatch.from_pydict(out | ({"ids": pa.array(part, pa.binary())} if with_ids else {}))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokens.load(tokenizer_path)
        for batch in in_slices(batches, max_bytes=SLICE_BYTES):
            yield pieces_of(batch, words)

    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {id_type}, {fields}")


def best_fit(items: list[int], lengths: list[int], bins: list[list[int]], capacity: int) -> list[list[int]]:
    """Add items, longest first, each to the sequence where it leaves the least room."""
    room = sorted((capacity - sum(lengths[i] for i in members), b) for b, members in enumerate(bins))
    for item in sorted(items, key=lambda i: -lengths[i]):
        at = bisect_left(room, (lengths[item], -1))
        if at < len(room):
            left, b = room.pop(at)
        else:
            left, b = capacity, len(bins)
            bins.append([])
        bins[b].append(item)
        insort(room, (left - lengths[item], b))
    return bins


def fitness(bins: list[list[int]], lengths: list[int], capacity: int) -> float:
    """Mean squared fill: fewer sequences, and among as many the more uneven, score higher."""
    return sum((sum(lengths[i] for i in b) / capacity) ** 2 for b in bins) / max(len(bins), 1)


def crossover(first: list[list[int]], second: list[list[int]], lengths: list[int], capacity: int,
              random: np.random.Generator) -> list[list[int]]:
    """A child of ``first`` with some of the fullest sequences of ``second``."""
    fill = np.array([sum(lengths[i] for i in b) for b in second])
    fullest = np.flatnonzero(fill >= np.median(fill))
    chosen = random.choice(fullest, max(1, len(fullest) // 4), replace=False)
    injected = [list(second[b]) for b in chosen]
    moved = {i for b in injected for i in b}
    kept, displaced = [], []
    emptiest = min(range(len(first)), key=lambda b: sum(lengths[i] for i in first[b]))
    for number, b in enumerate(first):
        if number == emptiest or not moved.isdisjoint(b):
            displaced += [i for i in b if i not in moved]
        else:
            kept.append(list(b))
    return best_fit(displaced, lengths, kept + injected, capacity)


def evolve(lengths: list[int], capacity: int, seed: int, migrants: list[list[list[int]]] = (),
           generations: int = GENERATIONS) -> list[list[int]]:
    """The best packing found by one island, starting from best-fit packings and ``migrants``."""
    random = np.random.default_rng(seed)
    bound = -(-sum(lengths) // capacity)
    score = lambda bins: fitness(bins, lengths, capacity)
    people = [*migrants, best_fit(list(range(len(lengths))), lengths, [], capacity)]
    while len(people) < POPULATION:
        # Others start from a random half placed first, so that they differ in what they combine.
        order = random.permutation(len(lengths)).tolist()
        people.append(best_fit(order[len(order) // 2:], lengths, best_fit(order[:len(order) // 2], lengths, [], capacity), capacity))
    people = sorted(people, key=score, reverse=True)
    for _ in range(generations):
        if len(people[0]) <= bound:
            break
        mother, father = people[0], people[int(random.integers(1, len(people)))]
        children = [crossover(mother, father, lengths, capacity, random), crossover(father, mother, lengths, capacity, random)]
        people = sorted([*people, *children], key=score, reverse=True)[:POPULATION]
    return people[0]


def pack_pieces(pieces: DataFrame, capacity: int = 2048, islands: int = ISLANDS, seasons: int = SEASONS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every piece (doc_id, piece, length, ...) of at most ``capacity`` tokens.

    ``pieces`` must be stored, since every season reads it again.
    """
    order = [c for c in pieces.columns if c != "ids"]
    territories = max(1, -(-pieces.count() // TERRITORY_PIECES))
    placed = pieces.withColumn("territory", F.pmod(F.xxhash64(*order), F.lit(territories)))
    narrow = placed.select("territory", *order)
    packings = None
    for season in range(seasons):
        homes = narrow.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(islands)])))

        first_seed = season << 40

        def settle(key, mine: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
            if mine.empty:
                return pd.DataFrame({"territory": [], "island": [], "used": [], "bins": []})
            lengths = mine.sort_values(order, kind="stable")["length"].tolist()
            migrants = [[list(b) for b in np.split(np.argsort(a, kind="stable"), np.flatnonzero(np.diff(np.sort(a))) + 1)]
                        for a in arrived["bins"]]
            best = evolve(lengths, capacity, seed=first_seed + int(key[0]) * islands + int(key[1]), migrants=migrants)
            where = np.empty(len(lengths), np.int32)
            for b, members in enumerate(best):
                where[members] = b
            return pd.DataFrame({"territory": [key[0]], "island": [key[1]], "used": [len(best)], "bins": [where]})

        schema = "territory long, island int, used int, bins array<int>"
        if packings is None:
            packings = pieces.sparkSession.createDataFrame([], schema)
        arrivals = packings.unionByName(packings.withColumn("island", (F.col("island") + 1) % islands)) if islands > 1 else packings
        packings = materialize(
            homes.groupBy("territory", "island").cogroup(arrivals.groupBy("territory", "island")).applyInPandas(settle, schema),
            "packings",
        )
    rank = F.row_number().over(Window.partitionBy("territory").orderBy("used", "island"))
    best = packings.withColumn("rank", rank).where("rank = 1").select("territory", "bins")

    def lay_out(key, mine: pd.DataFrame, packing: pd.DataFrame) -> pd.DataFrame:
        mine = mine.sort_values(order, kind="stable")
        where = np.asarray(packing["bins"].iloc[0], np.int64) if len(packing) else np.zeros(0, np.int64)
        mine["sequence_id"] = where + (int(key[0]) << 32)
        mine["offset"] = mine.groupby("sequence_id")["length"].cumsum() - mine["length"]
        return mine.drop(columns="territory")

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return placed.groupBy("territory").cogroup(best.groupBy("territory")).applyInPandas(
        lay_out, f"{fields}, sequence_id long, offset long"
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack every row of ``docs`` (doc_id, text); see ``token_pieces`` and ``pack_pieces``.

    Repeated rows are packed as often as they occur. Joining the ``ids`` of a sequence's
    pieces by ``offset`` gives its tokens.
    """
    return pack_pieces(materialize(token_pieces(docs, tokenizer_path, capacity, with_ids), "token-pieces"), capacity)
