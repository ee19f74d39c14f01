"""From raw documents to packed training sequences, stage by stage.

Each stage gets the documents that the one before it left, as a table, and
returns documents again; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from fleetlens.llm import embeddings_classifier, line_dedup, mixing, packing, simhash
from fleetlens.session import bound_batches, saved


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learned from the labels, accepts."""
    bound_batches(spark)
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    model = embeddings_classifier.train_on_tables(docs, labels)
    return embeddings_classifier.score(docs, model, least=0.3).select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those with nothing else go."""
    bound_batches(spark)
    left = line_dedup.delete_repeated_passages(docs)
    return _documents(left.filter("deleted_lines = 0 or trim(text) <> ''"), docs.columns)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Rows are told apart by numbers of their own, as ids may be missing or repeated.
    """
    bound_batches(spark)
    numbered = saved(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash.near_duplicates(numbered, shingle=3, max_bits=2, id_column="_row").select(
        F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row"))
    kept = saved(numbered.select("_row", "doc_id").join(groups, "_row").groupBy("component_id")
                 .agg(first.alias("first")).select("first._row"), "kept-documents")
    return numbered.join(kept.hint("merge"), "_row", "left_semi").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Whole documents as often as their source's target weight asks for."""
    sized = docs.withColumn("size", mixing.word_count(F.col("text")))
    return _documents(mixing.take_words(mixing.whole_documents(mixing.mix_sources(sized))), docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces and their places in sequences of 2048."""
    bound_batches(spark)
    return packing.pack_documents(docs)


def _documents(docs: DataFrame, columns: list[str]) -> DataFrame:
    """The columns of documents, with the length of the text brought up to date."""
    return docs.withColumn("n_chars", F.char_length("text").cast("long")).select(*columns)


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_repeated_passages),
    ("near duplicates", one_of_near_duplicates),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
