"""Reports over the full history of trade writes: ingest delays, micro-batch
shapes, key counts and symbol spellings.

Every report is a grouped aggregation with partial (map-side) aggregation;
quantiles and distinct counts use mergeable sketches, so a hot symbol costs
no more than its share of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeloom.functions.columns import lag_ms, strip_ws

WATERMARK_MS = 15_000


def with_lag(writes: DataFrame) -> DataFrame:
    """Add ``lag_ms``: whole milliseconds from trade to write, truncated."""
    return writes.withColumn("lag_ms", lag_ms("ingest_timestamp", "trade_timestamp"))


def late_trades(writes: DataFrame, limit_ms: int = WATERMARK_MS) -> DataFrame:
    """Writes that reached the table more than ``limit_ms`` after the trade."""
    return with_lag(writes).where(F.col("lag_ms") > limit_ms).select(
        "uuid", "symbol", "trade_timestamp", "ingest_timestamp", "lag_ms"
    )


def ingest_lag_quantiles(writes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per symbol: approximate p50 / p90 / p99 of the ingest delay, exact max.

    ``percentile_approx`` with accuracy A keeps the rank error under n / A.
    """
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return with_lag(writes).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), q.alias("q"), F.max("lag_ms").alias("max_lag_ms")
    ).select(
        "symbol", "rows",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
        "max_lag_ms",
    )


def partition_size_estimate(writes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per symbol: exact writes and a HyperLogLog estimate of distinct keys."""
    return writes.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("trade_timestamp", rsd).cast("long").alias("keys_estimate"),
    )


def ingest_batches(writes: DataFrame) -> DataFrame:
    """Per ingest micro-batch: rows, distinct symbols, trade time span, largest delay."""
    return with_lag(writes).groupBy("ingest_timestamp").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("symbol").alias("symbols"),
        F.min("trade_timestamp").alias("min_trade"),
        F.max("trade_timestamp").alias("max_trade"),
        F.max("lag_ms").alias("max_lag_ms"),
    )


def normalized_symbol(symbol="symbol") -> F.Column:
    """Symbol without surrounding white space, upper-cased (full case mapping)."""
    return F.upper(strip_ws(symbol))


def symbol_variants(writes: DataFrame) -> DataFrame:
    """Spellings of one symbol that differ only by case or surrounding spaces."""
    spellings = writes.groupBy(normalized_symbol().alias("normalized"), "symbol").agg(
        F.count(F.lit(1)).alias("rows")
    )
    n = F.count(F.lit(1)).over(Window.partitionBy("normalized"))
    return spellings.withColumn("_n", n).where(F.col("_n") >= 2).select("normalized", "symbol", "rows")


def ingest_throughput(writes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per minute of ingest time: trades written, ingest batches, distinct
    symbols and the approximate median delay from trade to write; sizes the
    stream's triggers."""
    return with_lag(writes).groupBy(F.date_trunc("minute", "ingest_timestamp").alias("minute")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("ingest_timestamp").alias("batches"),
        F.countDistinct("symbol").alias("symbols"),
        F.percentile_approx("lag_ms", 0.5, accuracy).alias("median_lag_ms"),
    )
