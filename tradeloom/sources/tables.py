"""Readers for the landed tables, in batch and as streams.

Every reader applies the table's declared schema; nothing is inferred.
Tables live in a folder as ``<name>.parquet`` (a file or a folder of part
files); streams read a folder and pick the table's files with a glob filter.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tradeloom.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one landed table with its fixed schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """Read a table's Parquet files as a stream; files are taken oldest first."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream one landed table: its folder when it is one, else the tables
    folder filtered to the table's file name."""
    path = table_path(tables_dir, name)
    if "://" not in path and os.path.isdir(path):
        return read_table_stream(spark, path, name, max_files_per_trigger)
    return read_table_stream(spark, tables_dir, name, max_files_per_trigger, glob=f"{name}.parquet")


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a thinly split batch input (say, one large row group) over all
    cores before heavy per-row work. Inputs that already have enough splits,
    as any large table does, are left alone, so this never adds a shuffle
    at scale."""
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df


def frame_source(spark: SparkSession, path: str, stream: bool = False,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed frames (frame_id, received_at, raw) from a folder of
    Parquet files, as a batch or as a stream of newly landed files."""
    if stream:
        return read_table_stream(spark, path, "ws_frames", max_files_per_trigger)
    return spark.read.schema(TABLE_SCHEMAS["ws_frames"]).parquet(path)


def frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ws_frames")


def log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trade_log")


def landed_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landed_trades")


def averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "pv_averages")


def watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "watchlist")
