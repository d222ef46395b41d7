"""Exact highest inner products, by reading sorted lists without random access.

Each block of vectors has one sorted list per component. A query reads every list from the end
that raises its score, all down to the same remaining range, so what any list can still
add is known. A vector's score lies between the sum of what was read of it and that sum plus the remaining range
for each list that has not shown it. Reading stops when few vectors can still be among the
best; only their scores are then computed in full.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.session import ship_package

BLOCK_VECTORS = 8_192
BLOCK_QUERIES = 4_096
# Vectors in one set of sorted lists.
LISTED = 4_096
# Queries answered in one reading of the lists.
TOGETHER = 32
# Reading stops once this many vectors for each wanted one can still qualify.
RESOLVED = 8
# Sums in single precision are off by less than this share of the largest possible one.
ROUNDING = 1e-5


def whole_components(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null for a null vector or if one is null, not finite or beyond 32 bits."""
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double") * scale) < 2**31 - 1) & ~F.isnan(x))
    return F.when(fits, scaled.cast("array<int>"))


class SortedLists:
    """One sorted list of (value, row) per component of a block of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.rows = np.argsort(vectors, axis=0, kind="stable").T.copy()
        self.values = np.take_along_axis(vectors, self.rows.T, axis=0).T.astype(np.float32)

    def best(self, queries: np.ndarray, wanted: int, known: np.ndarray) -> list[np.ndarray]:
        """For each query, rows among which are the ``wanted`` of highest inner product, ties included.

        Rows that score less than ``known``, a score for each query, may be left out.

        Queries are answered together. Those with a positive component read that list from its largest value
        down, those with a negative one from its smallest value up.
        """
        size = len(self.vectors)
        if wanted >= size:
            return [np.arange(size)] * len(queries)
        weights = queries.astype(np.float32).T
        up, down = np.maximum(weights, 0), np.minimum(weights, 0)
        read = np.zeros((size, len(queries)), np.float32)
        spans = self.values[:, -1] - self.values[:, 0]
        error = ROUNDING * (np.abs(queries) @ np.abs(self.values[:, [0, -1]]).max(axis=1))
        remaining, seen_down_to, seen_up_to = 2 * spans.max(), None, None
        while True:
            remaining = remaining / 4 if remaining > spans.max() / 100 else 0.0
            # Where reading from the largest value down and from the smallest up has come to in each list.
            down_to = [int(v.searchsorted(v[0] + remaining)) for v in self.values]
            up_to = [int(v.searchsorted(v[-1] - remaining, side="right")) for v in self.values]
            unread, spare = np.zeros_like(read), np.zeros_like(read)
            for i, (rows, values, a, b) in enumerate(zip(self.rows, self.values, down_to, up_to)):
                if seen_down_to is not None:
                    parts = [(a, seen_down_to[i], up), (seen_up_to[i], b, down)]
                elif a > b:
                    parts = [(a, size, up), (0, b, down)]
                else:
                    parts = [(b, size, up), (a, b, weights), (0, a, down)]
                for start, end, side in parts:
                    read[rows[start:end]] += values[start:end, None] * side[i]
                unread[rows[:a]] += values[0] * up[i]
                unread[rows[b:]] += values[-1] * down[i]
                spare[rows[:a]] += up[i]
                spare[rows[b:]] -= down[i]
            seen_down_to, seen_up_to = down_to, up_to
            least = read + unread
            enough = np.maximum(np.partition(least, size - wanted, axis=0)[size - wanted], known)
            able = least + remaining * spare >= enough - error
            if not remaining or able.sum(axis=0).max() <= RESOLVED * wanted:
                return [np.flatnonzero(column) for column in able.T]


def highest_scores(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` vectors of highest inner product with each query, among all others.

    ``vectors`` has ``vec_id`` and ``embedding`` (integers); queries are its rows where ``is_query``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties in order of id. Rows with a null id or vector
    take no part, vectors of different lengths are not compared, and of rows with the same id one counts.
    Scores must fit 64 bits.
    """
    ship_package()
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select(
        "vec_id", "embedding", is_query.alias("asks")
    ).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks"))
    valid = valid.withColumn("dims", F.size("embedding"))
    count, asked = valid.agg(F.count("*"), F.count_if("asks")).first()
    blocks, groups = -(-count // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    part = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = valid.withColumn("block", part(1, blocks)).withColumn("group", every(groups))
    asking = valid.where("asks").withColumn("group", part(2, groups)).withColumn("block", every(blocks))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype=np.int64)]
        if len(queries) and len(rows):
            ids = rows["vec_id"].to_numpy()
            vectors = np.stack(rows["embedding"].to_numpy()).astype(np.int64)
            blocks = [(ids[at:at + LISTED], SortedLists(vectors[at:at + LISTED])) for at in range(0, len(ids), LISTED)]
            for start in range(0, len(queries), TOGETHER):
                some = queries.iloc[start:start + TOGETHER]
                asked = np.stack(some["embedding"].to_numpy()).astype(np.int64)
                best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(some)
                for names, lists in blocks:
                    # What a query has found in earlier lists rules out most rows of later ones.
                    known = np.array([score[k - 1] if len(score) >= k else -np.inf for _, score in best])
                    for n, near in enumerate(lists.best(asked, k + 1, known)):
                        near = near[names[near] != some["vec_id"].iloc[n]]
                        found_ids = np.append(best[n][0], names[near])
                        score = np.append(best[n][1], lists.vectors[near] @ asked[n])
                        top = np.lexsort((found_ids, -score))[:k]
                        best[n] = found_ids[top], score[top]
                found += [pd.DataFrame({"query_id": q, "vec_id": i, "score": score}) for q, (i, score) in zip(some["vec_id"], best)]
        return pd.concat(found)

    keys = ["dims", "block", "group"]
    found = asking.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
