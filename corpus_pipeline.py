"""A training corpus from raw documents, stage by stage.

Each stage takes all rows that its predecessor kept and is stored before the next one
starts. The first four return documents; the last one returns where each piece of
each document lies in fixed-length token sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeloom.llm import exact_duplicates, mixing, near_duplicates, packing, queries, toxicity
from tradeloom.sources.sinks import materialize
from tradeloom.sources.tables import table_path


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects; it learns from the labelled tables."""
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, tables_dir))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_duplicates.drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near copies."""
    return near_duplicates.drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that the sources reach their target weights; some are taken twice."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each stage's result is stored and read again."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
