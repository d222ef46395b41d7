"""The search by rare 5-grams finds every similar pair, at any text length."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from tradeloom.llm import near_duplicates as near


@pytest.mark.parametrize("words", [3, 60, 178, 190, 395, 420, 890, 950, 1990, 2100, 4590, 4700, 6000])
def test_all_similar_pairs_are_candidates(words):
    random = np.random.default_rng(words)
    base = random.integers(0, 1 << 16, words).astype("<u2")
    texts = [base]
    for share in (0.005, 0.01, 0.02, 0.03, 0.1):
        edited = base.copy()
        edited[random.random(words) < share] = 7
        texts += [edited, edited[:max(1, int(words * 0.9))], np.concatenate([edited, base[:words // 8]])]
    texts += [random.integers(0, 1 << 16, words).astype("<u2") for _ in range(5)]

    rows = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([rows, rows, pa.array([t.tobytes() for t in texts], pa.binary())], ["row", "root", "codes"])
    listed = near.rarest_shingles(np.ones(1 << near.SLOT_BITS, np.uint8))(iter([batch]))
    entries = pa.Table.from_batches(listed).to_pandas().assign(part=0, low=0, high=0)
    found = set(near.similar_in_tiles(entries)[["a", "b"]].itertuples(index=False, name=None))

    similar = {(a, b) for a in range(len(texts)) for b in range(a) if near.shingle_similarity(texts[a], texts[b]) >= near.SIMILARITY}
    assert similar and similar <= found
    # Unrelated texts share no 5-gram, so they are never compared.
    assert all(a < len(texts) - 5 for a, _ in found)


def test_texts_with_a_long_passage_in_common_are_not_paired_for_each_of_its_shingles():
    # Made-up word codes: copies of one text, each with two words changed.
    random = np.random.default_rng(5)
    base = random.integers(0, 1 << 16, 300).astype("<u2")
    texts = [base.copy() for _ in range(12)]
    for text in texts:
        text[random.integers(0, 300, 2)] = random.integers(0, 1 << 16, 2)
    rows = pa.array(range(len(texts)), pa.int64())
    batch = pa.RecordBatch.from_arrays([rows, rows, pa.array([t.tobytes() for t in texts], pa.binary())], ["row", "root", "codes"])
    listed = near.rarest_shingles(np.ones(1 << near.SLOT_BITS, np.uint8))(iter([batch]))
    entries = pa.Table.from_batches(listed).to_pandas().assign(part=0, low=0, high=0)
    # Every 5-gram may be handled by another task.
    met = [pair for _, tile in entries.groupby("gram") for pair in near.similar_in_tiles(tile)[["a", "b"]].itertuples(index=False, name=None)]
    assert set(met) == {(a, b) for a in range(len(texts)) for b in range(a)}
    # A pair only comes back after a 5-gram that one of the two is listed under alone.
    under = entries.groupby("row")["gram"].agg(set)
    assert all(met.count(pair) <= 1 + len(under[pair[0]] ^ under[pair[1]]) for pair in set(met))
    assert len(met) < sum(len(under[a] & under[b]) for a, b in set(met)) / 3
