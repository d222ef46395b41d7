"""Corpus operators on small made-up tables, odd rows included."""

import hashlib
import os
import random
import re
import time
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tradeloom.llm import (exact_duplicates, mixing, near_duplicates, nearest, packing, repeated_passages, sharding,
                           toxicity, url_filter, warc)
from tradeloom.session import new_run_dir


def prose(seed, words):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 9))) for _ in range(words))


# Made-up documents: copies, a shared passage, nulls, an empty and a long text, and a repeated row.
SHARED = prose(0, 70)
DOCS = [(1, prose(1, 200), "a"), (2, prose(1, 200), "a"), (3, prose(3, 30) + " " + SHARED + " " + prose(4, 40), "b"),
        (4, SHARED + "\t" + prose(5, 90), None), (5, None, "b"), (6, "", "b"), (7, prose(7, 6000), "c"),
        (7, prose(7, 6000), "c"), (8, prose(1, 199) + " changed", "a"), (None, prose(9, 60), "c"), (10, " \n ", "a")]


@pytest.fixture
def docs(spark):
    return spark.createDataFrame([(*d, "x") for d in DOCS], "doc_id long, text string, source string, digest string").repartition(3)


@pytest.fixture
def empty(docs):
    return docs.where("false")


def test_repeated_passages_match_brute_force(docs, empty):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, _ in DOCS]
    first = {}
    for i, w in words:
        for k in range(len(w) - 49):
            if i is not None:
                first[tuple(w[k:k + 50])] = min(i, first.get(tuple(w[k:k + 50]), i))
    want = []
    for i, w in words:
        covered = {j for k in range(len(w) - 49) if i is not None and first[tuple(w[k:k + 50])] < i for j in range(k, k + 50)}
        want.append((i or 0, len(w), len(covered), " ".join(x for j, x in enumerate(w) if j not in covered)))
    got = [(r.doc_id or 0, r.n_words, r.n_removed, r.kept) for r in repeated_passages.remove_repeated_passages(docs).collect()]
    assert sorted(got) == sorted(want) and sum(w[2] for w in want) > 300
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_common_footer_does_not_fill_one_shard(spark, monkeypatch):
    # Made-up documents that share a footer between different words.
    footer = prose(30, 60)
    docs = spark.createDataFrame([(i, f"{own} {footer} {own}") for i in range(300) for own in [" ".join(f"w{i}x{k}" for k in range(45))]],
                                 "doc_id long, text string")
    search = repeated_passages.search_shard

    def bounded(rows):
        assert rows["words"].map(len).sum() // 4 <= 10_000
        return search(rows)

    monkeypatch.setattr(repeated_passages, "SHARD_WORDS", 3000)
    monkeypatch.setattr(repeated_passages, "search_shard", bounded)
    rows = repeated_passages.remove_repeated_passages(docs).collect()
    assert {r.doc_id: r.n_removed for r in rows} == {i: 60 if i else 0 for i in range(300)}


def test_exact_copies(docs, empty, spark):
    index = exact_duplicates.open_index(spark, new_run_dir(spark, "index"))
    rows = exact_duplicates.find_copies(docs, index).collect()
    assert len(rows) == len(DOCS)
    assert {r.doc_id: r.keep_id for r in rows}[2] == 1
    assert sum(r.kept for r in rows) == len({hashlib.sha256(re.sub(r"[ \t-\r]+", " ", t or "").encode()).digest() for _, t, _ in DOCS})
    # A repeated run keeps the same documents, and the same texts under other ids are not kept again.
    again = exact_duplicates.find_copies(docs, index).collect()
    assert sorted(map(str, again)) == sorted(map(str, rows))
    later = docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(0)) + 100)
    assert not any(r.kept for r in exact_duplicates.find_copies(later, index).collect())
    kept = exact_duplicates.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == sum(r.kept for r in rows)
    assert exact_duplicates.drop_copies(empty).count() == 0


def test_near_copies(docs, empty):
    rows = near_duplicates.find_near_copies(docs).collect()
    group = {r.doc_id: r.class_id for r in rows}
    assert len(rows) == len(DOCS) and group[1] == group[2] == group[8] == 1
    assert group[3] == 3 and group[4] == 4 and group[5] == group[6] == group[10] == 5
    kept = near_duplicates.drop_near_copies(docs)
    assert kept.count() == sum(r.kept for r in rows) == 6 and kept.columns == docs.columns
    assert near_duplicates.find_near_copies(empty).count() == 0


def test_copies_of_copies_form_one_class(spark):
    # Made-up documents: each changes a few words of an earlier one.
    r = random.Random(5)
    family = [prose(20, 200).split()]
    for i in range(1, 500):
        words = list(r.choice(family))
        for at in r.sample(range(200), 4):
            words[at] = f"w{i}x{at}"
        family.append(words)
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(family)], "doc_id long, text string")
    assert {row.class_id for row in near_duplicates.find_near_copies(docs).collect()} == {0}


def test_band_alignment_matches_plain_edit_distance():
    r = random.Random(3)
    pairs = [([r.randrange(4) for _ in range(r.randrange(12))], [r.randrange(4) for _ in range(r.randrange(12))]) for _ in range(200)]
    got = near_duplicates.within_band([(np.array(a, int), np.array(b, int)) for a, b in pairs], 12)
    for (a, b), cost in zip(pairs, got):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row = row, [i]
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        assert cost == row[-1]


def test_shards_and_mix(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    assert len(rows) == len(DOCS) and len({r.shard for r in rows if r.doc_id in (1, 2)}) == 1
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert sharding.shard_documents(empty, 4).count() == 0
    assert mixing.source_targets([("a", 100), ("b", 100), (None, 100)]) == {"a": 200, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    planned = mixing.plan_mix(docs).collect()
    assert len(planned) == len(DOCS) and all(0 <= r.mix_copies <= 2 or r.mix_size == 0 for r in planned)
    assert mixing.mix_sources(empty).count() == 0


def test_archive_round_trip(spark):
    # Made-up pages, two of which contain what opens a record.
    inner = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    pages = [(1, "http://a", "same"), (2, None, "same"), (3, "http://c\r\n", inner), (4, "d", None), (5, "e", ""), (6, "f", inner + "é")]
    path = new_run_dir(spark, "warc")
    warc.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(2), path)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_archive(spark, path).collect()}
    size = len(inner)
    assert got == {1: (4, "response", None), 2: (4, "revisit", 1), 3: (size, "response", None), 4: (0, "response", None),
                   5: (0, "revisit", 4), 6: (size + 2, "response", None)}


def test_nearest_vectors(spark):
    x = np.random.default_rng(1).normal(size=(300, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(900, None), (901, [0.0] * 8), (902, [float("nan")] * 8), (903, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest_vectors(df, F.col("vec_id") % 100 == 0, 5).collect()
    for q in (0, 100, 200):
        score = (x * x[q]).sum(axis=1)
        want = [i for i in np.argsort(-score) if i != q][:5]
        assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == q] == want
    assert nearest.nearest_vectors(df.where("false"), F.lit(True)).count() == 0


def test_many_searches_cost_less_than_their_index():
    x = np.random.default_rng(2).normal(size=(25_000, 64))
    began = time.thread_time()
    index = nearest.ProjectionIndex(x, np.sqrt((x**2).sum(axis=1)).max())
    built = time.thread_time()
    found = [index.search(x[i], 5_000) for i in range(40)]
    assert time.thread_time() - built < built - began
    exact = [set(np.argsort(-(x * x[i]).sum(axis=1))[:20]) for i in range(40)]
    assert np.mean([len(want & set(rows)) / 20 for want, rows in zip(exact, found)]) >= 0.9


def test_long_batches_are_tokenized_in_parts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = mock.MagicMock()
    packing.token_pieces(docs, path)
    cut = docs.select.return_value.mapInArrow.call_args.args[0]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(40)), "text": [prose(i, 50) + " word" * 100_000 for i in range(40)]})
    parts = list(cut([batch]))
    assert len(parts) >= 3 and sorted({i for part in parts for i in part["doc_id"].to_pylist()}) == list(range(40))

    monkeypatch.setattr(packing, "CACHED_WORDS", 100)
    words = packing.WordTokens(path)
    for start in range(0, 1000, 50):
        words.of([f"rare{i}" for i in range(start, start + 50)] + ["frequent"] * (start > 500))
    assert "frequent" in words.cache and len(words.cache) <= 100


def test_packing_restores_token_ids(docs, empty):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = packing.pack_documents(docs, path, 512, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(path)
    for doc_id, text, _ in DOCS:
        pieces = {r.piece: r.ids for r in rows if r.doc_id == doc_id}
        ids = np.frombuffer(b"".join(bytes(pieces[k]) for k in sorted(pieces)), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 512
    assert packing.pack_documents(empty, path).count() == 0


def test_urls(spark):
    urls = ["http://WWW.example.com/en/a?x", "https://m.example.com/en/b", "http://a.net/fr/", "no host", None, "http://a.org/de/#t"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(df).collect()}
    assert got[0] == ("www.example.com", "/en/a", "www.example.com/en/", "allow")
    assert got[1][2:] == ("example.com/en/", "block") and got[2][2:] == ("net/fr/", "block")
    assert got[3][:3] == got[4][:3] == ("", "", None)


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults: nonsense words that only toxic documents contain.
    bad = ["grumblefrotz", "snarkwibble"]
    text = lambda i: prose(i, 80) + (f" {bad[i % 2]} " if i % 3 == 0 else " ") + prose(i + 5000, 40)
    rows = [(i, text(i), int(i % 3 == 0)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(df.where("doc_id < 200"), df.select("doc_id", "toxic"))
    odd = spark.createDataFrame([(900, None, 0), (901, "", 0), (902, prose(77, 50) + " grumxblefrotz", 1)], df.schema)
    got = toxicity.score_toxicity(df.where("doc_id >= 200").unionByName(odd), model).collect()
    assert np.mean([(r.toxicity >= 0.5) == (r.toxic == 1) for r in got]) > 0.95
    assert toxicity.drop_toxic(df, model).columns == df.columns
