"""Exact de-duplication against a persistent index of text digests.

The index is a table bucketed and sorted by digest. New data is reduced to one
row per digest, joined against the index by a sort-merge anti-join that moves
no index rows, and what is new is appended.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.session import new_run_dir
from tradeloom.sources.sinks import materialize

# White space other than a single space, so that ordinary text has few matches.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"

# A group with more than this share of all rows is joined by broadcast; there are at most 1/share of them.
HOT_SHARE = 0.001


def text_digest(text: Column) -> Column:
    """SHA-256 of a text whose runs of white space each became one space; null counts as empty."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " "), 256)


def open_index(spark: SparkSession, path: str, id_type: str = "bigint", buckets: int = 64) -> str:
    """Register the index stored at ``path``, creating an empty one where there is none; returns its table name."""
    name = "digest_index_" + hashlib.sha256(path.encode()).hexdigest()[:24]
    location = path.replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest STRING, keep_id {id_type}) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'"
    )
    return name


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str) -> DataFrame:
    """Inner join of ``rows`` with the one row of ``groups`` that has their key.

    Groups that hold a large share of all rows are few, so these are broadcast
    and their rows stay where they are; all others meet in a shuffled join.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    hot = F.broadcast(groups.where(F.col(size) > max(1, total * HOT_SHARE)))
    cold = groups.where(F.col(size) <= max(1, total * HOT_SHARE))
    return rows.join(hot, key).unionByName(rows.join(hot, key, "left_anti").join(cold, key))


def find_copies(docs: DataFrame, index: str) -> DataFrame:
    """Compare ``docs`` (doc_id, text) with the index and with each other, and add what is new to the index.

    Returns one row per row of ``docs``: ``doc_id``, ``keep_id`` (the document that
    stays: the one already indexed, else the smallest id among equal texts),
    ``group_size`` (rows of ``docs`` with that text), ``kept`` and ``text_sha256``.
    Exactly one of repeated identical rows is kept. A null id stays only where
    no equal text has an id. A document that the index itself names stays, so a run that
    failed after the index was updated can be repeated.
    """
    spark = docs.sparkSession
    rows = materialize(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
    groups = materialize(
        rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("group_size")), "digest-groups"
    )
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new = materialize(new.select("digest", F.col("first_id").alias("keep_id")), "new-digests")
    known = groups.join(new, "digest", "left_anti").join(spark.table(index).hint("merge"), "digest")
    owners = groups.join(new, "digest").unionByName(known).select("digest", "keep_id", "group_size")
    owners = materialize(owners, "digest-owners")
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first()[1])
    new.repartition(buckets, "digest").write.insertInto(index)
    repeat = F.row_number().over(_same_row())
    marked = rows.withColumn("repeat", repeat)
    return join_groups(marked, owners, "digest", "group_size").select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def _same_row():
    from pyspark.sql import Window

    return Window.partitionBy("digest", "doc_id").orderBy("doc_id")


def drop_copies(docs: DataFrame, index: str | None = None) -> DataFrame:
    """``docs`` without rows whose text another row, or the index, already has; columns unchanged.

    Without ``index``, texts are compared within ``docs`` only. Rows meet by
    digest and id together, so a text with very many copies is spread out.
    """
    spark = docs.sparkSession
    index = index or open_index(spark, new_run_dir(spark, "digest-index"), dict(docs.dtypes)["doc_id"])
    stay = find_copies(docs, index).where("kept").select(
        F.col("text_sha256").alias("__digest"), F.col("doc_id").alias("__id")
    )
    keyed = docs.withColumn("__digest", text_digest(F.col("text")))
    same = (keyed["__digest"] == stay["__digest"]) & keyed["doc_id"].eqNullSafe(stay["__id"])
    return keyed.join(stay, same, "left_semi").dropDuplicates(["__digest", "doc_id"]).select(*docs.columns)
