"""Each operator applied to its whole table in a folder of landed tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.llm import exact_duplicates, mixing, near_duplicates, nearest, packing, repeated_passages, sharding, top_scores, toxicity, url_filter, warc
from tradeloom.session import new_run_dir
from tradeloom.sources.tables import table_path


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def shard_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Twenty-four shards of nearly equal bytes, equal texts together."""
    shards = sharding.shard_documents(read(spark, tables_dir, "documents"), 24)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def mix_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    planned = mixing.plan_mix(read(spark, tables_dir, "documents"))
    return planned.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts, starting from an empty index."""
    docs = read(spark, tables_dir, "documents")
    index = exact_duplicates.open_index(spark, new_run_dir(spark, "digest-index"), dict(docs.dtypes)["doc_id"])
    return exact_duplicates.find_copies(docs, index)


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked."""
    return url_filter.judge_urls(read(spark, tables_dir, "pages"))


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.ToxicityModel:
    """A model of the labelled documents outside the held-out fifth."""
    labels = read(spark, tables_dir, "labels").where(~toxicity.is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    return toxicity.fit_toxicity(read(spark, tables_dir, "documents"), labels)


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, learnt from the labels outside the held-out fifth."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, toxicity_model(spark, tables_dir), score="score")
    return scored.select("doc_id", toxicity.is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file())


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_duplicates.find_near_copies(read(spark, tables_dir, "documents"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return nearest.nearest_vectors(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def highest_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors of highest integer inner product with every fiftieth one."""
    vectors = read(spark, tables_dir, "embeddings").select("vec_id", top_scores.whole_components(F.col("embedding")).alias("embedding"))
    return top_scores.highest_scores(vectors, F.col("vec_id") % 50 == 0, 5)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's record after writing all pages to WARC files and reading these back."""
    archive = new_run_dir(spark, "pages-warc")
    warc.write_archive(read(spark, tables_dir, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier documents, and a digest of the rest."""
    cut = repeated_passages.remove_repeated_passages(read(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
