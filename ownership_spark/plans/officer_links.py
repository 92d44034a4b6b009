"""The registered companies behind corporate officers, found by current and previous names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.config import FIXED_CONFIG
from ownership_spark.functions.ids import company_key, corporate_officer_key
from ownership_spark.functions.text import spaced_key
from ownership_spark.operators.ingest import officer_type_is_company
from ownership_spark.plans.publish import Publication


def names_borne(companies: DataFrame) -> DataFrame:
    """``name_key, candidates, company``: how many companies bear a name, now or before, and the least of their ids."""
    key = company_key(FIXED_CONFIG, F.col("jurisdiction_code"), F.col("company_number"))
    names = companies.select(key.alias("company"), F.explode(F.concat(F.array("name"), "previous_names")).alias("name"))
    borne = names.select(spaced_key("name").alias("name_key"), "company").where("name_key <> ''").distinct()
    return borne.groupBy("name_key").agg(F.count(F.lit(1)).alias("candidates"), F.min("company").alias("company"))


def linked_officers(officers: DataFrame, companies: DataFrame) -> DataFrame:
    """``record_id, name, candidates, company`` of each corporate officer; ``company`` only if a single one bears the name.

    Both tables are canonical.  The first row of an officer names it.  Letter
    case and spacing of names do not matter, accents and punctuation do.
    """
    corporate = officers.where(officer_type_is_company(F.col("officer_type")))
    key = corporate_officer_key(FIXED_CONFIG, F.col("jurisdiction_code"), F.col("id"))
    firsts = corporate.groupBy(key.alias("record_id")).agg(F.min(F.struct("file_name", "line_no", "full_name")).alias("w"))
    named = firsts.select("record_id", F.col("w.full_name").alias("name")).withColumn("name_key", spaced_key("name"))
    found = named.join(names_borne(companies), "name_key", "left")
    only = F.when(F.col("candidates") == 1, F.col("company"))
    return found.select("record_id", "name", F.coalesce("candidates", F.lit(0)).cast("long").alias("candidates"), only.alias("company"))


def link_corporate_officers(spark: SparkSession, folder: str) -> DataFrame:
    """Every corporate officer with the registered company that bears its name, if there is exactly one."""
    pub = Publication.from_folder(spark, folder, ("companies", "officers"))
    return linked_officers(pub.officers, pub.companies)
