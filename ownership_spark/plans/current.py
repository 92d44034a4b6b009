"""One current record per company and per appointment out of register exports and stored API responses.

API records take the form of export rows (``plans.api.export_like``), so both
sources pass the same checks and cleaning and get the same keys.  The record
retrieved last wins whole; it is found by one grouped maximum, so a company
delivered many times costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.config import FIXED_CONFIG
from ownership_spark.functions.dates import instant, normalize_date
from ownership_spark.functions.ids import company_key
from ownership_spark.functions.text import lower_key
from ownership_spark.operators.ingest import canonical_companies, canonical_officers
from ownership_spark.operators.statements import officer_rows
from ownership_spark.plans.api import export_like
from ownership_spark.sources.tables import read_table


def latest(records: DataFrame, keys: dict[str, Column], values: dict[str, Column]) -> DataFrame:
    """The values of the record retrieved last for each key, with its ``source`` and ``retrieved_at`` as an instant.

    A missing or unreadable time is the oldest.  Among equals an API record
    beats an export row; then the greatest ``(file_name, line_no)`` wins.
    """
    order = [instant("retrieved_at").alias("at"), (F.col("source") == "api").alias("api"), "file_name", "line_no"]
    record = F.struct(*order, "source", *[c.alias(f"v_{n}") for n, c in values.items()])
    found = records.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(F.max(record).alias("w"))
    return found.select(*keys, F.col("w.source").alias("source"), *[F.col(f"w.v_{n}").alias(n) for n in values], F.col("w.at").alias("retrieved_at"))


def _both(exports: DataFrame, api: DataFrame) -> DataFrame:
    return exports.withColumn("source", F.lit("export")).unionByName(api.withColumn("source", F.lit("api")))


def current_companies(spark: SparkSession, folder: str) -> DataFrame:
    """One record per company of the exports or the API responses: the latest retrieved."""
    responses, _ = export_like(read_table(spark, folder, "api_pages"))
    records = _both(canonical_companies(read_table(spark, folder, "companies")), canonical_companies(responses))
    # Exports know no native number, whatever a file may call by that name.
    native = F.when(F.col("source") == "api", F.col("native_company_number"))
    kept = {c: F.col(c) for c in ("name", "current_status", "branch", "home_jurisdiction_code", "home_company_number")}
    key = company_key(FIXED_CONFIG, F.col("jurisdiction_code"), F.col("company_number"))
    return latest(records, {"record_id": key}, kept | {"native_company_number": native})


def current_officers(spark: SparkSession, folder: str) -> DataFrame:
    """One record per appointment and position of the exports or the API responses: the latest retrieved."""
    _, responses = export_like(read_table(spark, folder, "api_pages"))
    records = officer_rows(spark, _both(canonical_officers(read_table(spark, folder, "officers")), canonical_officers(responses)), FIXED_CONFIG)
    keys = {"record_id": F.col("appointment_record_id"), "position": F.coalesce(lower_key("position"), F.lit(""))}
    values = {c: F.col(c) for c in ("full_name", "title", "occupation")}
    values |= {c: normalize_date(F.col(c)) for c in ("start_date", "end_date")} | {"current_status": F.col("current_status")}
    return latest(records, keys, values)
