"""The corpus jobs over the tables of a folder; each takes the session and the folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownership_spark.llm import (
    alignment, bpe, collocations, embeddings, languages, mixing, near_dedup, passages, quality, secrets, token_counts, token_files, url_filters,
)
from ownership_spark.sources.tables import read_table


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Checks of every document's token ids and of the text that they decode to."""
    return bpe.round_trip_digests(read_table(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as grammar-compressed token files, and what the files hold."""
    return token_files.stored_and_read_back(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"))


def mixed_source_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words that a mix of all sources takes from every document."""
    return mixing.words_taken(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality measures and whether it is kept."""
    return quality.quality_verdicts(read_table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets in every document."""
    return secrets.secret_digests(read_table(spark, folder, "documents"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every web page allowed or blocked."""
    return url_filters.judge_pages(read_table(spark, folder, "pages"))


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that point almost the same way."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that are copies but for some edits."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that earlier ones hold."""
    return passages.without_repeats(read_table(spark, folder, "documents"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def tokenizer_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """How two tokenizers' tokens go together in every document."""
    return alignment.align_documents(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language by a model that has not seen a third of them."""
    return languages.predict_held_out(read_table(spark, folder, "documents"))
