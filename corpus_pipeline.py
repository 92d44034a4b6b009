"""Prepares a text corpus for training: filters, deduplicates, masks, mixes and encodes it.

Each stage takes the session, the documents that the stage before it kept and
the folder of the tables, and returns documents with the same columns; the
last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ownership_spark.llm import bpe, mixing, near_dedup, quality, secrets
from ownership_spark.session import written
from ownership_spark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves out documents that a quality rule rejects."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return near_dedup.keep_one_of_each(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Masks secrets in the texts."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources reach their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document in the mix."""
    return bpe.encode_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("near copies", drop_near_copies),
    ("secrets", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents of a folder; each result is written before the next stage reads it."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), "corpus-stage")
    return STAGES[-1][1](spark, docs, folder)
