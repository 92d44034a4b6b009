"""Value-level rules reported over the distinct values of the export tables.

Each job lists what one rule does to every distinct input value: dates,
legal forms, job titles, places, registry schemes and identifiers.  The rules
are the same column expressions and broadcast joins the statement builders
use, so these tables explain every published code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.config import FIXED_CONFIG
from ownership_spark.functions.classify import with_entity_type, with_interest_type
from ownership_spark.functions.dates import coarsen_birth_date, normalize_date
from ownership_spark.functions.ids import company_key, statement_id
from ownership_spark.functions.places import (
    nationality_lookup,
    with_country,
    with_exact_country,
    with_fuzzy_country,
    with_jurisdiction,
    with_scheme,
)
from ownership_spark.functions.text import clean, lower_key, strip
from ownership_spark.plans.publish import Publication, union_all
from ownership_spark.sources.tables import read_table


def _distinct_values(spark: SparkSession, folder: str, columns: dict[str, list[str]], name: str) -> DataFrame:
    """Distinct non-null raw values of the given columns of the given tables, as column ``name``."""
    parts = []
    for table, cols in columns.items():
        df = read_table(spark, folder, table)
        parts += [df.select(F.col(c).alias(name)) for c in cols if c in df.columns]
    return union_all(parts).where(F.col(name).isNotNull()).distinct()


def normalize_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw date text of the three tables and its ISO form (precision kept), or null."""
    raw = _distinct_values(
        spark, folder,
        {"companies": ["incorporation_date", "dissolution_date"], "officers": ["start_date", "end_date"],
         "relationships": ["start_date", "end_date"]},
        "raw",
    )
    return raw.select("raw", normalize_date(clean(F.col("raw"))).alias("iso"))


def coarsen_birth_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw birth date and its month- or year-precision form."""
    raw = _distinct_values(spark, folder, {"officers": ["partial_date_of_birth", "date_of_birth"]}, "raw")
    return raw.select("raw", coarsen_birth_date(clean(F.col("raw"))).alias("birth"))


def classify_entity_types(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct legal-form text (null included) and its entity type and subtype."""
    forms = read_table(spark, folder, "companies").select("company_type").distinct()
    return with_entity_type(forms, "company_type", "entity_type", "entity_subtype")


def classify_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct canonical officer position (null included) and its interest type."""
    positions = Publication.from_folder(spark, folder, ("officers",)).officers.select("position").distinct()
    return with_interest_type(positions, "position").select("position", "interest_type")


def _jurisdiction_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(
        spark, folder,
        {"companies": ["jurisdiction_code"], "officers": ["jurisdiction_code"],
         "relationships": ["subject_jurisdiction_code", "object_jurisdiction_code"]},
        "jurisdiction_code",
    )


def _country_texts(spark: SparkSession, folder: str) -> DataFrame:
    return _distinct_values(
        spark, folder,
        {"companies": ["registered_address_country"], "officers": ["address_country", "country_of_residence"]},
        "country",
    )


def resolve_jurisdictions(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw jurisdiction code with its ISO country or subdivision code, name and parent country."""
    return with_jurisdiction(spark, _jurisdiction_texts(spark, folder), "jurisdiction_code", "code", "name", "parent")


def resolve_countries(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw country text with its ISO alpha-2 code and short name."""
    return with_country(spark, _country_texts(spark, folder), "country", "code", "name")


def match_countries_fuzzy(spark: SparkSession, folder: str) -> DataFrame:
    """Country and plain jurisdiction texts that no exact rule resolves, matched by the fuzzy rule."""
    countries = _country_texts(spark, folder).select(clean(F.col("country")).alias("text"))
    plain = _jurisdiction_texts(spark, folder).select(clean(F.col("jurisdiction_code")).alias("text"))
    plain = plain.where(~F.col("text").contains("_"))
    texts = countries.unionByName(plain).where(F.col("text").isNotNull()).distinct()
    texts = with_exact_country(spark, texts, "text", "exact")
    misses = texts.where(F.col("exact").isNull()).drop("exact")
    return with_fuzzy_country(spark, misses, "text", "code", "name").where(F.col("code").isNotNull())


def resolve_nationalities(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw nationality text with the ordered list of countries it names."""
    raw = read_table(spark, folder, "officers").select("nationality").distinct()
    lookup = nationality_lookup(spark, raw)
    lk = lookup.select(F.col("nationality").alias("_key"), "codes", "names")
    empty = F.array().cast("array<string>")
    out = raw.join(lk, clean(F.col("nationality")) == F.col("_key"), "left")
    return out.select(
        "nationality", F.coalesce("codes", empty).alias("codes"), F.coalesce("names", empty).alias("names")
    )


def attach_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct register key of accepted companies and relationship endpoints with its registry scheme."""
    pub = Publication.from_folder(spark, folder)
    rel = pub.relationships
    keys = pub.companies.select("jurisdiction_code", "company_number")
    for end in ("subject", "object"):
        keys = keys.unionByName(
            rel.select(F.col(f"{end}_jurisdiction_code").alias("jurisdiction_code"),
                       F.col(f"{end}_company_number").alias("company_number"))
        )
    keys = keys.select(
        lower_key(F.col("jurisdiction_code")).alias("jurisdiction_code"), strip(F.col("company_number")).alias("company_number")
    ).distinct()
    return with_scheme(spark, keys, "jurisdiction_code").select(
        "jurisdiction_code", "company_number", F.col("company_number").alias("id"), "scheme", "scheme_name"
    )


def record_ids(pub: Publication) -> DataFrame:
    """``source, file_name, line_no, role, record_id`` for every accepted row and role."""
    parts = []
    if pub.company_rows is not None:
        parts.append(pub.company_rows.select(
            F.lit("companies").alias("source"), "file_name", "line_no", F.lit("company").alias("role"), "record_id"))
    if pub.officer_rows is not None:
        o = pub.officer_rows
        parts.append(o.select(F.lit("officers").alias("source"), "file_name", "line_no",
                              F.lit("party").alias("role"), F.col("party_record_id").alias("record_id")))
        parts.append(o.select(F.lit("officers").alias("source"), "file_name", "line_no",
                              F.lit("appointment").alias("role"), F.col("appointment_record_id").alias("record_id")))
    if pub.relationship_rows is not None:
        r = pub.relationship_rows
        for role, col in (("subject", "subject_record_id"), ("object", "object_record_id"),
                          ("ownership", "ownership_record_id")):
            parts.append(r.select(F.lit("relationships").alias("source"), "file_name", "line_no",
                                  F.lit(role).alias("role"), F.col(col).alias("record_id")))
    return union_all(parts)


def assign_record_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Stable record keys for every accepted row and role: company, party, appointment, subject, object, ownership."""
    return record_ids(Publication.from_folder(spark, folder))


def assign_statement_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The version-5 UUID statement id of every distinct record id."""
    ids = record_ids(Publication.from_folder(spark, folder)).select("record_id").distinct()
    return ids.select("record_id", statement_id(FIXED_CONFIG, F.col("record_id")).alias("statement_id"))


def company_record_key(jurisdiction: str, number: str) -> F.Column:
    """Record id of a register key given as two column names."""
    return company_key(FIXED_CONFIG, F.col(jurisdiction), F.col(number))
