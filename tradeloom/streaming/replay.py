"""Replay landed history through a streaming job, in order and in pieces.

Used to rebuild a table after a lost checkpoint or to rehearse a restart:
the rows are split into ``pieces`` contiguous ranges of an ordering column
and appended to a stream source folder one range at a time. ``replay_pieces``
runs the stream after each range, which it then takes as one micro-batch,
however many files the range fills.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def range_bounds(df: DataFrame, order_col: str, pieces: int) -> list:
    """``pieces - 1`` cut points splitting ``order_col`` into ranges of similar size."""
    if pieces <= 1:
        return []
    probs = [i / pieces for i in range(1, pieces)]
    cuts = df.agg(F.percentile_approx(order_col, probs, 10_000).alias("q")).first()["q"] or []
    return sorted(set(cuts))


def stage_pieces(df: DataFrame, folder: str, order_col: str, bounds: list,
                 first: int = 0, last: int | None = None) -> int:
    """Append ranges ``first..last`` (inclusive) to ``folder``; returns how many
    were written. Range i holds ``bounds[i-1] < order_col <= bounds[i]``.

    All cores read and write a range: a small one becomes one file, and a large one
    several files of similar size, whose rows are in no order."""
    edges = [None] + list(bounds) + [None]
    last = len(edges) - 2 if last is None else last
    written = 0
    for i in range(first, last + 1):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(order_col) > F.lit(lo))
        if hi is not None:
            cond = cond & (F.col(order_col) <= F.lit(hi))
        df.where(cond).hint("rebalance").write.mode("append").parquet(folder)
        written += 1
    return written


def replay_pieces(df: DataFrame, folder: str, order_col: str, bounds: list, run: Callable[[], None],
                  first: int = 0, last: int | None = None) -> None:
    """Append ranges ``first..last`` to ``folder`` and call ``run`` after each, which
    starts the stream from its checkpoint and waits until it has caught up."""
    for i in range(first, len(bounds) + 1 if last is None else last + 1):
        stage_pieces(df, folder, order_col, bounds, i, i)
        run()
