"""Reading the register tables.

Each export table carries ``file_name`` (``<table>-<yyyymmdd>-<batch>.csv``)
and ``line_no``.  A file delivered twice repeats its rows exactly, so rows
equal in ``(file_name, line_no)`` are copies and are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_TABLES = ("companies", "officers", "relationships")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def drop_copies(df: DataFrame) -> DataFrame:
    """Keeps one row per source line: a repeated delivery of a file counts once.

    Copies are equal in every column, so a hash ``distinct`` (map-side
    reduced) does it; call it on the narrowest projection that keeps
    ``file_name`` and ``line_no``.
    """
    return df.distinct()


def delivery_date(file_name_col="file_name"):
    """The 8-digit delivery date inside an export file name."""
    return F.regexp_extract(F.col(file_name_col), r"(\d{8})", 1)
