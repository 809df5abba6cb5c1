"""The corpus operators applied to the stored tables; each job takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from aerowx.llm import (
    decontamination,
    embedding_duplicates,
    line_dedup,
    mixing,
    near_duplicates,
    piece_merging,
    pii,
    source_divergence,
    token_counts,
    token_files,
    toxicity,
    warc,
)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def mixed_document_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by weight takes."""
    return mixing.mixed_sizes(table(spark, tables_dir, "documents"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark, and how much of them."""
    return decontamination.contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    return toxicity.score_toxicity(table(spark, tables_dir, "documents"), table(spark, tables_dir, "labels"))


def token_file_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes all documents as token files and reads each one back from them."""
    return token_files.encode_documents(table(spark, tables_dir, "documents"), tokenizer_path())


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 1024 tokens."""
    return token_counts.count_tokens(table(spark, tables_dir, "documents"), tokenizer_path())


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document and its number of links."""
    return near_duplicates.near_duplicate_classes(table(spark, tables_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vectors of each label that nearly coincide: links, component and the vector to keep."""
    return embedding_duplicates.near_duplicate_vectors(table(spark, tables_dir, "embeddings"))


def archived_web_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archives all web pages, equal ones once, and reads every record back."""
    return warc.archived_pages(table(spark, tables_dir, "pages"))


def personal_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    return pii.find_identifiers(table(spark, tables_dir, "documents"))


def repeated_document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lines of each document that nearly repeat an earlier line of the corpus."""
    return line_dedup.line_report(table(spark, tables_dir, "documents"))


def diverging_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each source's vocabulary lies from the others of its language, and the terms it favours."""
    return source_divergence.divergence(table(spark, tables_dir, "documents"))


def encoded_and_decoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded with a merge-type vocabulary and decoded again, as digests."""
    return piece_merging.encoding_digests(table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))
