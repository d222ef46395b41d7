"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A side is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 200_000


def has_at_most(df: DataFrame, rows: int) -> bool:
    """True when ``df`` has at most ``rows`` rows (reads no more than rows + 1)."""
    return df.limit(rows + 1).count() <= rows


def semi_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left_semi",
              check_rows: int | None = None) -> DataFrame:
    """``left`` rows with (or, for ``left_anti``, without) a match in ``right``.

    With ``check_rows``, ``right`` is counted first and broadcast only when
    it is that small; otherwise the join shuffles both sides, and adaptive
    execution may still switch to a broadcast once it has measured the
    shuffled size at run time.
    """
    if check_rows is not None and has_at_most(right, check_rows):
        right = F.broadcast(right)
    return left.join(right, keys, how)
