"""What stored API responses can answer of the companies that users ask for, and what is still to be fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownership_spark.functions.text import clean, lower_key
from ownership_spark.sources import api_json
from ownership_spark.sources.tables import read_table

KEY = ["jurisdiction", "number"]


def _key(jurisdiction: str, number: str) -> list[Column]:
    """A company key for comparing: stripped, the jurisdiction in lower case, blank parts null."""
    return [F.nullif(lower_key(jurisdiction), F.lit("")).alias("jurisdiction"), clean(number).alias("number")]


def _request_key() -> list[Column]:
    return _key("request_jurisdiction_code", "request_company_number")


def company_requests(spark: SparkSession, folder: str) -> DataFrame:
    """``source, request_id`` and key of every request for one company."""
    asked = read_table(spark, folder, "requests").where("kind = 'company'").select(F.lit("requests").alias("source"), "request_id", *_key("jurisdiction_code", "company_number"))
    lookups = read_table(spark, folder, "company_lookups")
    return asked.unionByName(lookups.select(F.lit("company_lookups").alias("source"), F.col("lookup_id").alias("request_id"), *_key("jurisdiction_code", "company_number")))


def dossier_coverage(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """For each company request, which stored responses could answer it; see ``api_dossier_coverage``."""
    responses = pages.where("endpoint = 'company'")
    answered = api_json.company_records(responses).select("fetch_id").distinct()
    companies = responses.join(answered, "fetch_id", "left_semi").select(*_request_key(), F.lit(True).alias("has_company")).distinct()
    lists = api_json.officer_lists(pages.where("endpoint = 'officers'"))
    lists = lists.select(*_request_key(), "page", "total_pages").groupBy(*KEY, "page").agg(F.max(F.coalesce("total_pages", F.lit(1))).alias("total_pages"))
    # Distinct pages from 1 to the last one are complete if there are as many of them.
    officers = lists.groupBy(*KEY).agg(F.count(F.lit(1)).alias("officer_pages"), F.max("total_pages").alias("last"))
    within = lists.join(officers, KEY).where("page between 1 and last").groupBy(*KEY).agg(F.count(F.lit(1)).alias("within"))
    officers = officers.join(within, KEY, "left").withColumn("officers_complete", F.coalesce("within", F.lit(0)) >= F.col("last"))
    hits = api_json.company_records(pages.where("endpoint = 'company_search'"))
    hits = hits.select(*_key("jurisdiction_code", "company_number"), F.lit(True).alias("search_hit")).distinct()
    out = requests.join(companies, KEY, "left").join(officers, KEY, "left").join(hits, KEY, "left")
    known = {c: F.coalesce(c, F.lit(False)) for c in ("has_company", "officers_complete", "search_hit")}
    out = out.withColumns(known | {"officer_pages": F.coalesce("officer_pages", F.lit(0)).cast("long")})
    answer = F.when(F.col("has_company") & F.col("officers_complete"), "full").when(F.col("has_company"), "partial").otherwise("none")
    return out.select("source", "request_id", "has_company", "officer_pages", "officers_complete", "search_hit", answer.alias("answer"))


def api_dossier_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """For each company request what the stored API responses hold, and whether they answer it fully, partly or not.

    A full answer has a company record and every officer page up to the last
    that any of them announces.
    """
    return dossier_coverage(company_requests(spark, folder), read_table(spark, folder, "api_pages"))


def fetch_queue(wanted: DataFrame, pages: DataFrame) -> DataFrame:
    """The requests still to make for the companies ``wanted``; see ``api_fetch_queue``."""
    pages = pages.where("endpoint in ('company', 'officers')").select("*", *_request_key()).join(wanted, KEY, "left_semi")
    gone = F.col("http_status") == 404
    records = api_json.company_records(pages.where("endpoint = 'company'")).select("fetch_id", F.lit(True).alias("record")).distinct()
    asked = api_json.parsed_pages(pages).join(records, "fetch_id", "left")
    answers = asked.where(gone | ((F.col("http_status") == 200) & F.when(F.col("endpoint") == "company", F.col("record")).otherwise(F.col("v").isNotNull())))
    page = F.when(F.col("endpoint") == "officers", F.col("page")).otherwise(1).cast("long")
    officers = F.try_variant_get("v", "$.results.officers", "array<variant>")
    answer = F.struct("fetched_at", "fetch_id", gone.alias("gone"), F.coalesce(F.size(officers) > 0, F.lit(False)).alias("some"), F.try_variant_get("v", "$.results.total_pages", "long").alias("total"))
    latest = answers.groupBy(*KEY, "endpoint", page.alias("page")).agg(F.max(answer).alias("a")).where("page >= 1").select(*KEY, "endpoint", "page", "a.*")

    company = latest.where("endpoint = 'company'").select(*KEY, F.col("gone").alias("unknown"))
    lists = latest.where("endpoint = 'officers'")
    # No page is needed after one that is gone or holds nobody.
    ends = lists.groupBy(*KEY).agg(F.max(F.coalesce("total", F.lit(1))).alias("total"), F.min(F.when(F.col("gone") | ~F.col("some"), F.col("page"))).alias("end"))
    needed = wanted.join(company, KEY, "left").where("unknown is null or not unknown").join(ends, KEY, "left")
    needed = needed.withColumn("last", F.least(F.coalesce("total", F.lit(1)), "end")).select(*KEY, "unknown", "last")
    # What is missing lies between the answered pages, so no page needs a row of its own.
    answered = needed.join(lists.select(*KEY, "page"), KEY, "left").where("page is null or page <= last").select(*KEY, F.coalesce("page", F.lit(0)).alias("page"), "last")
    marks = answered.unionByName(needed.select(*KEY, F.lit(0).cast("long").alias("page"), "last")).unionByName(needed.select(*KEY, (F.col("last") + 1).alias("page"), "last")).distinct()
    former = F.lag("page").over(Window.partitionBy(*KEY).orderBy("page"))
    gaps = marks.withColumn("first_page", former + 1).where("first_page < page").select(*KEY, F.lit("officers").alias("endpoint"), "first_page", (F.col("page") - 1).alias("last_page"))
    one = F.lit(1).cast("long")
    companies = needed.where("unknown is null").select(*KEY, F.lit("company").alias("endpoint"), one.alias("first_page"), one.alias("last_page"))
    return companies.unionByName(gaps).withColumnsRenamed({"jurisdiction": "jurisdiction_code", "number": "company_number"})


def api_fetch_queue(spark: SparkSession, folder: str) -> DataFrame:
    """The register API requests still to make before every wanted company can be answered from stored responses.

    One row per company, endpoint and unbroken run of missing pages.  A company
    that the register does not know needs none; failed responses count as not
    made.
    """
    wanted = company_requests(spark, folder).where("jurisdiction is not null and number is not null").select(*KEY).distinct()
    return fetch_queue(wanted, read_table(spark, folder, "api_pages"))
