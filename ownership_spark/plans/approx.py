"""Approximate statistics of a publication run: distinct parties, frequent positions and share quantiles.

The Greenwald-Khanna summary behind ``percentile_approx`` merges map-side, so
each task sends a fixed-size summary per group instead of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.functions.text import lower_key
from ownership_spark.plans.publish import Publication

QUANTILES = (0.25, 0.5, 0.75, 0.9)
QUANTILE_ACCURACY = 10_000
DEFAULT_TOP_K = 20


def approx_distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Persons and entities per jurisdiction of the served company; each record is published once, so counts are exact."""
    kept = Publication.from_folder(spark, folder).kept
    count = lambda kind: F.count_if(F.col("record_type") == kind)
    return kept.groupBy(F.lower("src_jur").alias("jurisdiction_code")).agg(count("person").alias("persons"), count("entity").alias("entities"))


def approx_top_positions(spark: SparkSession, folder: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The ``k`` most frequent officer positions (stripped, lower-cased; null is its own value) with their counts.

    Position texts are few, so the per-position counts are reduced map-side
    and exact; only the top ``k`` are kept.
    """
    officers = Publication.from_folder(spark, folder, ("officers",)).officers
    counts = officers.groupBy(lower_key(F.col("position")).alias("position")).agg(F.count(F.lit(1)).alias("rows"))
    return counts.orderBy(F.col("rows").desc(), F.col("position").asc_nulls_first()).limit(k)


def approx_share_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Per relationship type, the count and approximate quartiles and 90th percentile of exact shareholdings."""
    rows = Publication.from_folder(spark, folder, ("relationships",)).relationship_rows
    shares = rows.select(
        lower_key(F.col("relationship_type")).alias("relationship_type"),
        F.explode(F.filter("interests", lambda i: (i["type"] == "shareholding") & i["share"]["exact"].isNotNull())).alias("i"),
    ).select("relationship_type", F.col("i.share.exact").alias("share"))
    q = shares.groupBy("relationship_type").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("share", list(QUANTILES), QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("relationship_type", "n", *[F.col("q")[i].alias(n) for i, n in enumerate(("p25", "p50", "p75", "p90"))])
