"""The message log as a source: one topic from per-partition starting offsets.

Offline the log is a landed table with the columns of Spark's Kafka source;
with a Kafka connector the same columns come from ``format("kafka")`` and
``startingOffsets``. Offsets are filtered with plain predicates, so they
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.schemas import LOG, TRADE_TOPIC

LOG_COLUMNS = ["partition", "offset", "timestamp", "value"]


def offsets_filter(starting_offsets: dict | None) -> F.Column:
    """Rows at or after each named partition's start; other partitions from the earliest."""
    if not starting_offsets:
        return F.lit(True)
    named = None
    cond = None
    for partition, start in starting_offsets.items():
        term = (F.col("partition") == int(partition)) & (F.col("offset") >= int(start))
        cond = term if cond is None else cond | term
        named = [int(partition)] if named is None else named + [int(partition)]
    return cond | ~F.col("partition").isin(*named)


def read_log(log: DataFrame, topic: str = TRADE_TOPIC, starting_offsets: dict | None = None) -> DataFrame:
    """One row per record of ``topic`` at or after its starting offset."""
    rows = log.where((F.col("topic") == topic) & offsets_filter(starting_offsets))
    return rows.dropDuplicates(["partition", "offset"]).select(*LOG_COLUMNS)


def log_source(spark: SparkSession, fmt: str = "parquet", options: dict | None = None,
               path: str | None = None, stream: bool = True) -> DataFrame:
    """Open the log with its fixed columns, as a stream or a batch.

    ``fmt="kafka"`` needs the Kafka connector on the classpath; any file
    format holding the same columns works offline.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt)
    if fmt != "kafka":
        reader = reader.schema(LOG)
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load(path) if path else reader.load()
