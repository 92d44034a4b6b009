"""Incremental publication: append newly delivered files to an existing publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.plans.publish import FLAT_COLUMNS
from ownership_spark.session import scratch_path
from ownership_spark.sources.tables import delivery_date
from ownership_spark.streaming.publish import delivery_rows, publish_batch, statements


def middle_delivery_date(rows: DataFrame) -> str:
    """The median delivery date of a delivery table (yyyymmdd)."""
    return rows.select(F.percentile_approx(delivery_date("file_name").cast("int"), 0.5).alias("d")).first()["d"]


def incremental_publish(spark: SparkSession, folder: str, cut: str | None = None) -> DataFrame:
    """Statements appended for files delivered on or after ``cut`` to the publication of the earlier files.

    The earlier files are published first (batch 0) and the later ones
    appended against its record-id ledger and seen lines (batch 1); the
    result is what batch 1 adds.  ``cut`` defaults to the median delivery
    date.
    """
    rows = delivery_rows(spark, folder)
    cut = str(cut or middle_delivery_date(rows))
    day = delivery_date("file_name")
    out = scratch_path(spark, "incremental")
    publish_batch(spark, rows.where(day < cut), 0, out)
    publish_batch(spark, rows.where(day >= cut), 1, out)
    return statements(spark, out).where(F.col("batch_id") == 1).select(*FLAT_COLUMNS)
