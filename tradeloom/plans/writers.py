"""Jobs that write their result as a table.

Every writer targets a folder it is given and is safe to rerun: a batch
backfill leaves a finished table unchanged, appends are keyed by their
natural id, and keyed tables are written sorted by their key so Parquet
min/max statistics let key and range lookups skip files.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.functions.columns import canonical_uuid
from tradeloom.operators import keyed, payloads
from tradeloom.operators.lookups import ID_KEY
from tradeloom.plans import audit_jobs, log_jobs, table_jobs


def _finished(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` was committed; one that stopped half-way leaves no marker."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return marker.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(marker)


def write_keyed(df: DataFrame, path: str, key=("symbol", "trade_timestamp")) -> None:
    """Write a table keyed by ``key``: range-partitioned and sorted on it."""
    df.repartitionByRange(*key).sortWithinPartitions(*key).write.mode("overwrite").parquet(path)


def write_searchable(df: DataFrame, path: str, key=("symbol", "trade_timestamp")) -> None:
    """Write a keyed table in which single ids are found fast too.

    Ids are random, so the smallest and largest of a row group rule nothing out. The
    table therefore has its ``uuid`` in canonical form as an extra column with Bloom filters,
    which ``lookups.rows_with_ids`` searches. A filter takes up to 4 MB for each row
    group, enough for about three million ids at one false hit in a hundred.
    """
    rows = df.withColumn(ID_KEY, canonical_uuid("uuid")).repartitionByRange(*key).sortWithinPartitions(*key)
    rows.write.mode("overwrite").options(**{
        f"parquet.bloom.filter.enabled#{ID_KEY}": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(4 << 20),
    }).parquet(path)


def backfill_trades_to(spark: SparkSession, tables_dir: str, target: str,
                       now: datetime | None = None) -> DataFrame:
    """Load the whole log into ``<target>/trades`` once, quarantining null and
    undecodable payloads into ``<target>/quarantine``. Rerunning after a
    finished load changes nothing: ids are deterministic and the finished
    table is kept as it is."""
    trades_path, quarantine_path = f"{target}/trades", f"{target}/quarantine"
    if not _finished(spark, trades_path):
        log_jobs.log_quarantine(spark, tables_dir).write.mode("overwrite").parquet(quarantine_path)
        log_jobs.backfill_trades(spark, tables_dir, now).write.mode("overwrite").parquet(trades_path)
    return spark.read.parquet(trades_path)


def backfill_averages_to(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Rebuild the averages table from the log, keyed by (symbol, window start)."""
    write_keyed(log_jobs.backfill_averages(spark, tables_dir), target, ("symbol", "window_start"))
    return spark.read.parquet(target)


def append_running_averages(spark: SparkSession, tables_dir: str, target: str,
                            now: datetime | None = None) -> DataFrame:
    """Append one computation of the 15-second averages to the averages table.

    Rows are keyed by (uuid, ingest_timestamp): every run adds a new version
    of each window, and a rerun of the same run (same ``now``) replaces its
    own rows instead of adding copies.
    """
    stamp = now or datetime.now()
    rows = table_jobs.running_average_15s(spark, tables_dir, stamp)
    folder = f"{target}/run={stamp.strftime('%Y%m%dT%H%M%S%f')}"
    rows.write.mode("overwrite").parquet(folder)
    return spark.read.parquet(target)


def write_log_table_state(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """The keyed trades table after the whole log, written keyed by (symbol, trade_timestamp)."""
    write_keyed(log_jobs.log_table_state(spark, tables_dir), target)
    return spark.read.parquet(target)


def upsert_trades_to(spark: SparkSession, tables_dir: str, target: str, now: datetime | None = None) -> DataFrame:
    """Merge the log's trades into the stored table: the merged keyed table goes
    to ``<target>/table``; the new writes are added to ``<target>/history``
    beside the landed ones, so every write stays readable."""
    stamp = now or datetime.now()
    merged = log_jobs.upsert_trades(spark, tables_dir, stamp)
    write_keyed(merged, f"{target}/table")
    new_rows = log_jobs.ingest_trades(spark, tables_dir, stamp).select(*keyed.TABLE_COLUMNS)
    new_rows.write.mode("overwrite").parquet(f"{target}/history/source=log")
    landed = table_jobs.writes(spark, tables_dir).select(*keyed.TABLE_COLUMNS)
    landed.write.mode("overwrite").parquet(f"{target}/history/source=landed")
    return spark.read.parquet(f"{target}/table")


def write_trade_lines(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """The audit's readable lines as text files."""
    audit_jobs.trade_lines(spark, tables_dir).select("line").write.mode("overwrite").text(target)
    return spark.read.text(target)


def write_quarantine(spark: SparkSession, tables_dir: str, target: str) -> DataFrame:
    """Null and undecodable trade-topic records with partition, offset and value."""
    payloads.log_quarantine(log_jobs.trade_records(spark, tables_dir)).write.mode("overwrite").parquet(target)
    return spark.read.parquet(target).select("partition", "offset", "timestamp", "value", "reason")


def rows_per_source(history: DataFrame) -> DataFrame:
    return history.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
