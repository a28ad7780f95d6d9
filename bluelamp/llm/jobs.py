"""Corpus jobs: each reads its tables from a folder and runs one operator over all rows."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bluelamp.llm import (
    decontamination,
    fill_in_middle,
    license_scan,
    page_text,
    passages,
    personal_data,
    piece_encoding,
    quality_model,
    quality_rules,
    set_join,
    sharding,
    token_counts,
)
from bluelamp.session import shared_dir
from bluelamp.sources.tables import read_table


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, to see what masking will remove."""
    documents = read_table(spark, data_dir, "documents")
    return personal_data.personal_data_digest(personal_data.find_personal_data(documents))


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measurements, failed rules and the current policy's verdict for every document."""
    ledger = quality_rules.quality_ledger(read_table(spark, data_dir, "documents"))
    return quality_rules.apply_policy(ledger).select(
        "document.doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in one of eight shards of nearly equal size."""
    shared_dir(spark)
    placed = sharding.assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def scan_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or quotes, to keep texts whose terms allow training."""
    return license_scan.scan_licenses(read_table(spark, data_dir, "documents"))


def encode_documents(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Every document as SentencePiece ids, with a check that they decode to its text."""
    documents = read_table(spark, data_dir, "documents")
    return piece_encoding.encode_documents(documents, model or tokenizer_file("piece_bpe_32k.model"))


def count_tokens(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens that fit each context limit, to choose the training length."""
    documents = read_table(spark, data_dir, "documents")
    shared_dir(spark)
    lengths = token_counts.encoded_lengths(documents, vocabulary or tokenizer_file("byte_bpe_50k.tiktoken"))
    return token_counts.context_limits(token_counts.length_histogram(lengths).checkpoint())


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_pages(read_table(spark, data_dir, "pages"))


def join_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common five-word sequences."""
    shared_dir(spark)
    return set_join.join_similar(read_table(spark, data_dir, "documents"), width=5, percent=80)


def find_contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, with the questions they hold."""
    shared_dir(spark)
    documents, benchmark = (read_table(spark, data_dir, name) for name in ("documents", "benchmark"))
    return decontamination.find_contaminated(documents, benchmark)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share, and which copies to remove."""
    shared_dir(spark)
    return passages.find_repeated_passages(read_table(spark, data_dir, "documents"))


def rearrange_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document cut into lines and rearranged for fill-in-the-middle training, with checksums.

    ``restored_sha256`` is that of the text rebuilt from the rearranged one.
    """
    made = fill_in_middle.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = fill_in_middle.restore(made.withColumn("output_sha256", F.sha2("text", 256)))
    return restored.withColumn("restored_sha256", F.sha2("text", 256)).drop("text")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, as a model fitted on the labelled ones sees it."""
    shared_dir(spark)
    documents, labels = (read_table(spark, data_dir, name) for name in ("documents", "labels"))
    return quality_model.score_quality(documents, labels)
