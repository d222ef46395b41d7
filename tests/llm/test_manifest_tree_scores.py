"""Manifest proofs, the conversation tree and exact top scores against plain Python, odd rows included."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradeloom.llm import manifest, mixing, prefix_tree, queries, top_scores


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def records(spark):
    # Made-up rows: a large, a lone and an absent group, a repeated row and a null id.
    rows = [(i, "big", f"text {i}") for i in range(300)] + [(7, "lone", ""), (8, None, None), (9, None, "é"), (None, "", "x"), (9, None, "é")]
    return spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, source string, text string, place long")


def test_manifest_matches_plain_python(records):
    leaf = manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("text"))
    built = manifest.build_manifest(records, leaf, "source", "doc_id", carry=("text",))
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = defaultdict(list)
    for r in records.collect():
        groups[r.source].append((r.doc_id is not None, r.doc_id or 0, digest(write(r.doc_id), write(r.source), write(r.text))))

    def up(nodes):
        while len(nodes) > 1:
            nodes = [digest(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
        return nodes[0]

    roots = {g: up([leaf for *_, leaf in sorted(rows)]) for g, rows in groups.items()}
    assert built.root == up([roots[g] for g in sorted(roots, key=lambda g: (g is not None, (g or "").encode()))])
    proofs = manifest.prove(built).withColumn("folded", manifest.fold(F.col("leaf"), F.col("path"))).collect()
    assert len(proofs) == records.count() and all(p.folded == p.root == built.root for p in proofs)
    assert {p.subroot for p in proofs} == set(roots.values())
    # A changed leaf leads elsewhere, and single requests get the same proofs.
    asked = manifest.prove(built, built.leaves.where("text = 'text 250'"))
    row = asked.withColumn("folded", manifest.fold(F.sha2(F.lit("changed"), 256), F.col("path"))).collect()
    assert len(row) == 1 and row[0].folded != built.root
    assert row[0].path == next(p.path for p in proofs if p.text == "text 250")


def test_manifest_of_an_empty_table(records):
    built = manifest.build_manifest(records.where("false"), manifest.row_digest(F.col("text")), "source", "doc_id")
    assert built.root is None and manifest.prove(built).count() == 0


# Made-up conversations that share openings; one has a null turn, role and text, one ends early and one has no turns.
TURNS = {1: ["hi", "yes", "a"], 2: ["hi", "yes", "b"], 3: ["hi", "yes"], 4: ["hi", "no", "ça", "d"], 5: [None], 6: ["hi", "no", "ça", "d"],
         **{c: ["hi", "yes", *"xyz"[:c % 4], str(c // 5)] for c in range(10, 60)}}


def expected_tree():
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted([*TURNS, 99]):
        said = tuple(t or "" for t in TURNS.get(c, []))
        ends[said].append(str(c))
        for d in range(len(said) + 1):
            members[said[:d]].append(c)
    rows = set()
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda n: sum(len(m) == len(n) + 1 and m[:len(n)] == n for m in members)
        rows.add((convs[0], len(node), members[node[:-1]][0] if node else None, len(convs), children(node), sum(not children(n) for n in below),
                  sum((len(members[n]) - 1) * len(n[-1]) for n in below if n), hashlib.sha256(",".join(ends[node]).encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("small, block", [(16_384, 4_096), (3, 2)])
def test_prefix_tree_matches_plain_python(spark, monkeypatch, small, block):
    monkeypatch.setattr(prefix_tree, "SMALL_TREE", small)
    monkeypatch.setattr(prefix_tree, "GROWTH", 4)
    monkeypatch.setattr(prefix_tree, "BLOCK_TURNS", block)
    rows = [(c, i or None, None if t is None else "user", t, "x") for c, said in TURNS.items() for i, t in enumerate(said)]
    rows = [(c, i, "" if t is None else r, t, x) for c, i, r, t, x in rows] + [(None, 1, "user", "nobody", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string").repartition(3)
    ids = spark.createDataFrame([(99,)], "conv_id long")
    assert {tuple(r) for r in prefix_tree.prefix_tree(turns, ids).collect()} == expected_tree()
    assert prefix_tree.prefix_tree(turns.where("false")).count() == 0


def test_top_scores_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(top_scores, "LISTED", 100)
    monkeypatch.setattr(top_scores, "BLOCK_VECTORS", 400)
    monkeypatch.setattr(top_scores, "BLOCK_QUERIES", 30)
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(900, 6))
    vectors[::3] = vectors[0]  # a third of all vectors are the same
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [
        (2000, None, 1), (2010, [0.1, None, 0.0, 0.0, 0.0, 0.0], 1), (2020, [float("nan")] * 6, 1), (2030, [float("inf")] * 6, 1), (2040, [0.0] * 6, 1), (2050, [1.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    whole = table.withColumn("embedding", top_scores.whole_components(F.col("embedding")))
    got = {tuple(r) for r in top_scores.highest_scores(whole, F.col("vec_id") % 10 == 0, 5).collect()}
    ids, ints = np.append(np.arange(900), 2040), np.floor(256 * np.vstack([vectors, np.zeros(6)])).astype(int)
    want = set()
    for i in np.flatnonzero(ids % 10 == 0):
        score = ints @ ints[i]
        best = [j for j in np.lexsort((ids, -score)) if j != i][:5]
        want |= {(int(ids[i]), r + 1, int(ids[j]), int(score[j])) for r, j in enumerate(best)}
    assert got == want
    assert top_scores.highest_scores(whole.where("false"), F.lit(True)).count() == 0


def test_highest_products_query(spark, small_dir):
    assert queries.highest_products(spark, small_dir).where("rank = 1").count() > 0


def test_mix_keeps_columns_of_any_name(spark):
    names = ["last_name", "rest", "passes", "last_key", "last_range", "budget_name", "mix_size", "row", "name"]
    docs = spark.createDataFrame([(i, "word " * (i % 90), f"s{i % 3}", *names) for i in range(200)],
                                 "doc_id long, text string, source string, " + ", ".join(f"{n} string" for n in names))
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() > 200
    assert {tuple(r)[3:] for r in mixed.collect()} == {tuple(names)}
