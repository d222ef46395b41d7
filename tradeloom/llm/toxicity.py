"""Toxicity scores from a string-kernel support vector machine.

The kernel compares two words by the short character subsequences they share,
where a subsequence may skip characters: ``idiot`` still resembles ``idxiot``
and ``i-d-i-o-t``. A small set of landmark words spans the kernel's feature
space (the Nystroem method), so that the trained machine folds into one weight
per subsequence and scoring a word is a sum of table entries.

Labels belong to whole documents, although a few words make a document toxic.
Training therefore alternates between picking the most suspicious word of each
toxic document and fitting the machine on those words against words of clean
documents. A document's score is that of its most suspicious word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeloom.llm.text import in_slices, per_text, release_memory, split_words

# Subsequences of 3 and 4 characters, reaching over at most 5; each skipped character costs DECAY.
SPAN = 5
DECAY = 0.6
OFFSETS = [(0, *rest) for length in (3, 4) for rest in combinations(range(1, SPAN), length - 1)]
BUCKETS = 1 << 18
# Words are taken apart this many at a time, so that memory does not grow with their number.
WORDS_AT_ONCE = 1 << 13

# Digits and signs commonly written in place of letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")


@dataclass
class ToxicityModel:
    """Weight of every subsequence, and where a document's score turns toxic."""

    weights: np.ndarray
    threshold: float
    steepness: float


def plain_words(words: pa.Array) -> list[str]:
    """Lower-cased words with look-alike signs read as letters and other signs removed."""
    text = "\n".join(words.to_pylist()).lower().translate(LOOKALIKES)
    kept = pc.replace_substring_regex(pa.array([text], pa.large_string()), r"[^\p{L}\n]+", "")
    return kept[0].as_py().split("\n") if len(words) else []


def subsequences(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip characters: positions in the padded text of all words,
    subsequence numbers there, and the weight that the skipping leaves."""
    text = "".join(f"\n{w}\n" for w in words)
    chars = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))
    for offsets in OFFSETS:
        at = np.flatnonzero(left > offsets[-1])
        code = np.full(len(at), len(offsets), np.uint64)
        for o in offsets:
            code = (code ^ chars[at + o]) * np.uint64(0x9E3779B97F4A7C15)
            code ^= code >> np.uint64(29)
        yield at, (code % np.uint64(BUCKETS)).astype(np.int64), DECAY ** (offsets[-1] + 1 - len(offsets))


def parts_of(words: list[str]) -> Iterator[list[str]]:
    return (words[i:i + WORDS_AT_ONCE] for i in range(0, len(words), WORDS_AT_ONCE))


def kernel_sums(words: list[str], table: np.ndarray, place: np.ndarray | None = None) -> np.ndarray:
    """Kernel-weighted sum of ``table`` over each word's subsequences, scaled so
    that long words do not score higher for their length alone. ``place`` gives
    each subsequence's row in a table of several columns."""
    if not words:
        return np.zeros((0, *table.shape[1:]))
    if len(words) > WORDS_AT_ONCE:
        return np.concatenate([kernel_sums(part, table, place) for part in parts_of(words)])
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    total = np.zeros((len(words), *table.shape[1:]))
    size = np.zeros(len(words))
    for at, code, weight in subsequences(words):
        whose = owner[at]
        size += weight**2 * np.bincount(whose, minlength=len(words))
        if table.ndim == 1:
            total += weight * np.bincount(whose, weights=table[code], minlength=len(words))
        elif len(whose):
            first = np.flatnonzero(np.diff(whose, prepend=-1))
            total[whose[first]] += weight * np.add.reduceat(table[place[code]], first, axis=0)
    scale = 1 / np.sqrt(np.maximum(size, 1))
    return total * (scale if table.ndim == 1 else scale[:, None])


def fold(words: list[str], amounts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weight per subsequence of a sum of kernel functions centred on ``words``.
    ``amounts`` has a row per word; each of its columns gives one such sum.

    Returns a table with a row for each subsequence of ``words`` and a first row of
    zeros for all others, and the row of every subsequence."""
    lengths = np.fromiter((len(w) + 2 for w in words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words)), lengths)
    size = np.zeros(len(words))
    parts = []
    for at, code, weight in subsequences(words):
        size += weight**2 * np.bincount(owner[at], minlength=len(words))
        parts.append((owner[at], code, weight))
    scaled = amounts / np.sqrt(np.maximum(size, 1))[:, None]
    present = np.unique(np.concatenate([code for _, code, _ in parts]))
    place = np.zeros(BUCKETS, np.int32)
    place[present] = np.arange(1, len(present) + 1)
    table = np.zeros((len(present) + 1, amounts.shape[1]), np.float32)
    for whose, code, weight in parts:
        np.add.at(table, place[code], (weight * scaled[whose]).astype(np.float32))
    return table, place


def fit_margin(x: np.ndarray, y: np.ndarray, cost: np.ndarray, ridge: float = 1e-2) -> np.ndarray:
    """Linear support vector machine with squared hinge loss, by Newton steps."""
    w = np.zeros(x.shape[1])
    active = np.ones(len(y), bool)
    for _ in range(30):
        xa = x[active] * cost[active, None]
        w = np.linalg.solve(xa.T @ x[active] + ridge * np.eye(x.shape[1]), xa.T @ y[active])
        now = y * (x @ w) < 1
        if (now == active).all():
            break
        active = now
    return w


def train(doc_words: pa.ListArray, toxic: np.ndarray, landmarks: int = 96, rounds: int = 4) -> ToxicityModel:
    """Fit the machine on documents given as their distinct plain words.

    Without both toxic and clean documents there is nothing to tell apart, and
    the model scores everything as clean.
    """
    counts = pc.fill_null(pc.list_value_length(doc_words), 0).to_numpy(zero_copy_only=False)
    toxic, counts = np.asarray(toxic, bool)[counts > 0], counts[counts > 0]
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.zeros(BUCKETS, np.float32), 1.0, 4.0)
    coded = doc_words.flatten().dictionary_encode()
    index, words = coded.indices.to_numpy(), np.array(coded.dictionary.to_pylist(), object)
    from_toxic = np.repeat(toxic, counts)
    in_toxic = np.bincount(index[from_toxic], minlength=len(words))
    in_clean = np.bincount(index[~from_toxic], minlength=len(words))

    # Start from how much more often each subsequence occurs in toxic documents.
    seen = np.zeros((2, BUCKETS))
    for first, part in zip(range(0, len(words), WORDS_AT_ONCE), parts_of(list(words))):
        spread = np.cumsum([len(w) + 2 for w in part])
        for at, code, _ in subsequences(part):
            whose = first + np.searchsorted(spread, at, side="right")
            seen[0] += np.bincount(code, weights=in_clean[whose], minlength=BUCKETS)
            seen[1] += np.bincount(code, weights=in_toxic[whose], minlength=BUCKETS)
    rate = (seen + 2) / seen.sum(axis=1, keepdims=True)
    word_scores = kernel_sums(list(words), np.log(rate[1] / rate[0]).astype(np.float32))

    starts = np.cumsum(counts) - counts
    random = np.random.default_rng(0)
    known_clean = np.flatnonzero(in_clean > 0)
    table = np.zeros(BUCKETS, np.float32)
    for _ in range(rounds):
        # The most suspicious word of each toxic document; words of clean documents never qualify.
        suspicion = np.where(in_clean > 0, -np.inf, word_scores)[index]
        witness = [s + int(np.argmax(suspicion[s:s + n])) for s, n, t in zip(starts, counts, toxic) if t]
        witness = [i for i in witness if np.isfinite(suspicion[i])]
        if not witness:
            break
        positive, votes = np.unique(index[witness], return_counts=True)
        hardest = known_clean[np.argsort(-word_scores[known_clean], kind="stable")[:6000]]
        negative = np.unique(np.concatenate([hardest, random.choice(known_clean, min(len(known_clean), 6000), replace=False)]))
        by_votes = positive[np.argsort(-votes, kind="stable")]
        marks = list(words[np.concatenate([by_votes[:landmarks * 3 // 4], hardest[:landmarks // 4]])])
        span, place = fold(marks, np.eye(len(marks)))
        values, vectors = np.linalg.eigh(kernel_sums(marks, span, place))
        good = values > 1e-6 * values.max()
        root = vectors[:, good] / np.sqrt(values[good])
        rows = np.concatenate([positive, negative])
        y = np.where(np.arange(len(rows)) < len(positive), 1.0, -1.0)
        cost = np.concatenate([votes / votes.sum(), np.full(len(negative), 1 / len(negative))]) * len(rows) / 2
        x = np.column_stack([kernel_sums(list(words[rows]), span, place) @ root, np.ones(len(rows))])
        w = fit_margin(x, y, cost)
        table = (span @ (root @ w[:-1])).astype(np.float32)[place]
        word_scores = kernel_sums(list(words), table) + w[-1]
    offset = float(w[-1]) if witness else 0.0

    # Documents turn toxic inside the gap between the two kinds, nearer to the clean ones so that altered insults still count.
    top = np.maximum.reduceat(word_scores[index], starts)
    low, high = np.quantile(top[~toxic], 0.998), np.quantile(top[toxic], 0.03)
    middle = low + 0.4 * (high - low)
    return ToxicityModel(table, float(middle) - offset, float(4 / max(abs(high - low) / 2, 0.1)))


def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, text) rows to (toxic, distinct plain words)."""
    for batch in in_slices(batches):
        counts, codes, distinct = split_words(batch.column("text"))
        plain = np.array(plain_words(distinct), object)
        rows = [sorted(set(plain[part]) - {""}) for part in np.split(codes, np.cumsum(counts)[:-1])] if len(counts) else []
        yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(rows, pa.list_(pa.string()))], ["toxic", "words"])


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = 2500) -> ToxicityModel:
    """Fit on ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic): at most ``max_rows`` toxic ids and as many clean ones.

    Ids are taken in the order of their hash, so that a rerun learns the same model, and
    only their documents are moved. Rows with a null id, label or text are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = [r for kind in ("toxic > 0", "toxic <= 0") for r in known.where(kind).orderBy(*order).limit(max_rows).collect()]
    picked = F.broadcast(docs.sparkSession.createDataFrame(chosen, known.schema))
    rows = docs.where("text is not null").select("doc_id", "text").join(picked, "doc_id").select(
        F.col("toxic").cast("int").alias("toxic"), "text"
    ).mapInArrow(word_sets, "toxic int, words array<string>").toArrow()
    words, toxic = rows["words"].combine_chunks(), rows["toxic"].to_numpy() > 0
    del rows
    model = train(words, toxic)
    del words
    release_memory()
    return model


def spelled_out(codes: np.ndarray, counts: np.ndarray, plain: list[str]) -> list[tuple[int, str]]:
    """(text, word) for every run of three or more one-letter words, as in ``i d i o t``."""
    single = np.fromiter((len(w) == 1 for w in plain), bool, len(plain))[codes]
    text = np.repeat(np.arange(len(counts)), counts)
    cut = np.flatnonzero((np.diff(single, prepend=False) != 0) | (np.diff(text, prepend=-1) != 0))
    ends = np.append(cut[1:], len(codes))
    return [(int(text[a]), "".join(plain[c] for c in codes[a:b])) for a, b in zip(cut, ends) if single[a] and b - a > 2]


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text", score: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``score`` from 0 to 1 for the whole text; 0.5 and above is toxic.

    Null and empty texts score as the least suspicious. An existing column
    of the score's name is replaced.
    """
    docs = docs.drop(score) if score != text else docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(texts: pa.Array) -> pa.Array:
        fitted, scores = shared.value, []
        for part in in_slices([pa.RecordBatch.from_arrays([texts], ["text"])]):
            counts, codes, distinct = split_words(part.column("text"))
            plain = plain_words(distinct)
            top = per_text(np.maximum, kernel_sums(plain, fitted.weights)[codes], counts, -np.inf)
            runs = spelled_out(codes, counts, plain)
            for (row, _), value in zip(runs, kernel_sums([w for _, w in runs], fitted.weights)):
                top[row] = max(top[row], value)
            z = np.clip((top - fitted.threshold) * fitted.steepness, -30, 30)
            scores.append(1 / (1 + np.exp(-z)))
        return pa.array(np.concatenate([np.zeros(0), *scores]))

    return docs.withColumn(score, F.arrow_udf(rate, "double")(F.col(text)))


def drop_toxic(docs: DataFrame, model: ToxicityModel, limit: float = 0.5) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``limit``, with their columns unchanged."""
    name = "__toxicity"
    return score_toxicity(docs, model, score=name).where(F.col(name) < limit).drop(name)


def is_held_out(doc_id: Column) -> Column:
    """True for the fifth of all ids that is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")), F.lit(0)) % 5 == 0
