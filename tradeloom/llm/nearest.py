"""Nearest vectors by counting collisions over single random projections.

Every block of vectors is sorted along each projection and cut into cells of equal
numbers of vectors. A query opens a window of cells around its own value on each
projection and widens all windows together until enough vectors lie in at least
``MIN_SHARE`` of them; those are compared exactly. Windows are centred on the query and
widened in place, so one set of cells serves every radius. A cell fits a byte, so
that a query counts the collisions of a whole block in a few passes over short arrays.

Scaling each vector to one more coordinate makes the largest inner product the smallest
distance, which projections preserve.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PROJECTIONS = 64
MIN_SHARE = 0.8
WIDEN = 1.12
VERIFIED_SHARE = 0.2
LEAST_VERIFIED = 1_000
CELLS = 256
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 4_096


class ProjectionIndex:
    """The cells that a block of vectors (one per row) lies in on each projection."""

    def __init__(self, vectors: np.ndarray, longest: float, seed: int = 11):
        self.vectors = vectors
        rest = np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))
        self.directions = np.random.default_rng(seed).normal(size=(vectors.shape[1] + 1, PROJECTIONS))
        values = (np.column_stack([vectors, rest]) @ self.directions).T
        self.longest = self.radius = longest
        self.edges = np.sort(values, axis=1)[:, np.arange(1, CELLS) * len(vectors) // CELLS]
        self.cells = np.stack([e.searchsorted(v, side="right") for e, v in zip(self.edges, values)]).astype(np.uint8)

    def search(self, query: np.ndarray, wanted: int) -> np.ndarray:
        """Rows that collide with ``query`` often enough, at the first radius that gives ``wanted`` of them."""
        if wanted >= len(self.vectors):
            return np.arange(len(self.vectors))
        centre = np.append(query * (self.longest / np.linalg.norm(query)), 0.0) @ self.directions
        # The radius that served the last query is seldom far off.
        found = self.colliding(centre, self.radius)
        while len(found) >= wanted and self.radius > self.longest:
            fewer = self.colliding(centre, self.radius / WIDEN)
            if len(fewer) < wanted:
                return found
            self.radius, found = self.radius / WIDEN, fewer
        while len(found) < wanted:
            self.radius *= WIDEN
            found = self.colliding(centre, self.radius)
        return found

    def colliding(self, centre: np.ndarray, radius: float) -> np.ndarray:
        """Rows in the windows of ``radius`` around the query on at least ``MIN_SHARE`` of the projections."""
        low = (self.edges <= (centre - radius)[:, None]).sum(axis=1, keepdims=True).astype(np.uint8)
        high = (self.edges <= (centre + radius)[:, None]).sum(axis=1, keepdims=True).astype(np.uint8)
        # Cells below the window wrap around to large numbers.
        inside = (self.cells - low) <= (high - low)
        return np.flatnonzero(np.add.reduce(inside.view(np.uint8), axis=0, dtype=np.uint8) >= MIN_SHARE * PROJECTIONS)

    def best(self, query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` of ``rows`` with the largest inner products, ties in order of rows, and these products."""
        if len(rows) > k:
            # Fast products differ from exact ones in their last digits, so what is close to the k-th stays.
            behind = -(self.vectors[rows] @ query)
            slack = 1e-9 * self.longest * np.linalg.norm(query)
            rows = rows[~(behind > np.partition(behind, k - 1)[k - 1] + slack)]
        score = (self.vectors[rows] * query).sum(axis=1)
        first = np.lexsort((rows, -score))[:k]
        return rows[first], score[first]


def usable(vector: Column) -> Column:
    """True for vectors whose components are all finite numbers, not all of them zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors of largest inner product with each query, among all others.

    ``vectors`` has ``vec_id`` and ``embedding``; queries are its rows where ``is_query``.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties in order of id. Null and
    zero vectors and those with null or non-finite components take no part, and
    vectors of different lengths are not compared. Of rows with the same id one counts.
    """
    valid = vectors.where(F.col("vec_id").isNotNull() & usable(F.col("embedding"))).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("asks")
    ).groupBy("vec_id").agg(F.min("embedding").alias("embedding"), F.max("asks").alias("asks"))
    valid = valid.withColumn("dims", F.size("embedding"))
    count, asked, longest = valid.agg(
        F.count("*"), F.count_if("asks"),
        F.max(F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x))),
    ).first()
    blocks, groups = -(-count // BLOCK_VECTORS) or 1, -(-asked // BLOCK_QUERIES) or 1
    part = lambda seed, n: F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    searched = valid.withColumn("block", part(1, blocks)).withColumn("group", every(groups))
    asking = valid.where("asks").withColumn("group", part(2, groups)).withColumn("block", every(blocks))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(queries) and len(rows):
            rows = rows.sort_values("vec_id")
            ids = rows["vec_id"].to_numpy()
            index = ProjectionIndex(np.stack(rows["embedding"].to_numpy()), longest)
            wanted = k + 1 + max(LEAST_VERIFIED, int(VERIFIED_SHARE * len(rows)))
            for query, vector in zip(queries["vec_id"], queries["embedding"]):
                near = index.search(vector, wanted)
                best, score = index.best(vector, near[ids[near] != query], k)
                found.append((np.full(len(best), query), ids[best], score))
        asked, near, score = map(np.concatenate, zip(*found)) if found else [()] * 3
        return pd.DataFrame({"query_id": asked, "vec_id": near, "score": score})

    keys = ["dims", "block", "group"]
    found = asking.groupBy(*keys).cogroup(searched.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
