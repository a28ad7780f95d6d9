"""Prepare a corpus for training: filter, deduplicate, decontaminate, mask and encode its documents.

``STAGES`` lists the steps in order. Each takes the documents that the step before it left, as a table on
disk, and all but the last return them with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.llm import decontamination, personal_data, piece_encoding, quality_rules, set_join
from bluelamp.llm.jobs import tokenizer_file
from bluelamp.session import run_dir, shared_dir
from bluelamp.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the current quality policy rejects."""
    return quality_rules.apply_policy(quality_rules.quality_ledger(docs)).where("kept").select("document.*")


def keep_distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group with at least 80 % common five-word sequences."""
    shared_dir(spark)
    return set_join.keep_one_of_each(docs)


def drop_contaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold questions of the benchmark table."""
    shared_dir(spark)
    return decontamination.remove_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = personal_data.mask_personal_data(docs)
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Turn the texts into SentencePiece ids."""
    return piece_encoding.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("similar_documents", keep_distinct_documents),
    ("benchmark_questions", drop_contaminated_documents),
    ("personal_data", mask_personal_data),
    ("piece_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``; each result is written and read again."""
    root = run_dir(spark, "corpus_pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
