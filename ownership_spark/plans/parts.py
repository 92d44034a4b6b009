"""Statement parts and builders reported as flat tables, one row per input row.

These are the pieces the bulk publication assembles (interests, addresses,
names, the six statement kinds, stubs, first-seen winners, provenance and
pruning), exposed so each rule can be inspected and checked on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.operators import statements as st
from ownership_spark.operators.dedup import first_seen_keys
from ownership_spark.plans.publish import Publication
from ownership_spark.sources.tables import EXPORT_TABLES


def _pub(spark: SparkSession, folder: str, *tables: str) -> Publication:
    """The publication of the named tables of ``folder``, or of all three."""
    return Publication.from_folder(spark, folder, tables or EXPORT_TABLES)


def officer_interests(spark: SparkSession, folder: str) -> DataFrame:
    """The single dated interest of each appointment, with the beneficial flag and fallback details."""
    rows = _pub(spark, folder, "officers").officer_rows
    return rows.select(
        "file_name", "line_no", "interest_type", "direct_or_indirect", "beneficial",
        F.col("start_date_iso").alias("start_date"), F.col("end_date_iso").alias("end_date"), "details",
    )


def ownership_interests(spark: SparkSession, folder: str) -> DataFrame:
    """The one or two interests of each relationship row, with exact or ranged shares or a type-based fallback."""
    rows = _pub(spark, folder, "relationships").relationship_rows
    return rows.select("file_name", "line_no", F.posexplode("interests").alias("idx", "i")).select(
        "file_name", "line_no", "idx",
        F.col("i.type").alias("interest_type"),
        F.col("i.beneficialOwnershipOrControl").alias("beneficial"),
        F.col("i.share.exact").alias("exact"),
        F.col("i.share.minimum").alias("minimum"),
        F.col("i.share.maximum").alias("maximum"),
        F.col("i.startDate").alias("start_date"),
        F.col("i.endDate").alias("end_date"),
    )


def entity_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's registered address built from its parts; companies without one are absent."""
    rows = _pub(spark, folder, "companies").company_rows
    return rows.where(F.col("addr_type").isNotNull()).select(
        "file_name", "line_no", F.col("addr_type").alias("address_type"), F.col("addr_text").alias("address"),
        F.col("addr_post_code").alias("post_code"), F.col("addr_country_code").alias("country_code"),
        F.col("addr_country_name").alias("country_name"),
    )


def person_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's service address, else a country-only residence address."""
    rows = _pub(spark, folder, "officers").officer_rows
    return rows.where((F.col("branch") == "person") & F.col("p_addr_type").isNotNull()).select(
        "file_name", "line_no", F.col("p_addr_type").alias("address_type"), F.col("p_addr_text").alias("address"),
        F.col("p_addr_post").alias("post_code"), F.col("p_addr_code").alias("country_code"),
        F.col("p_addr_name").alias("country_name"),
    )


def person_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each person's legal name with its optional given and family parts."""
    rows = _pub(spark, folder, "officers").officer_rows
    return rows.where((F.col("branch") == "person") & F.col("full_name").isNotNull()).select(
        "file_name", "line_no", F.lit("legal").alias("name_type"), "full_name",
        F.col("first_name").alias("given_name"), F.col("last_name").alias("family_name"),
    )


def company_statement_columns() -> dict[str, Column]:
    """What a company's entity statement says, by column, over company rows."""
    renamed = {
        "jurisdiction_code": "jurisdiction_iso", "dissolution_date": "dissolution_date_iso", "address": "addr_text",
    }
    names = (
        "file_name", "line_no", "record_id", "statement_id", "declaration_subject", "entity_type", "entity_subtype", "name",
        "jurisdiction_code", "jurisdiction_name", "identifier_id", "identifier_scheme", "identifier_scheme_name", "founding_date",
        "dissolution_date", "address", "alternate_names", "is_component", "source_url",
    )
    return {n: F.col(renamed.get(n, n)) for n in names}


def company_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The full entity statement of every accepted company row, before deduplication."""
    rows = _pub(spark, folder, "companies").company_rows
    return rows.select(*[c.alias(n) for n, c in company_statement_columns().items()])


def corporate_officer_statements(spark: SparkSession, folder: str) -> DataFrame:
    """A minimal entity statement, name and address only, for every corporate officer row."""
    pub = _pub(spark, folder, "officers")
    rows = pub.officer_rows.where(F.col("branch") == "corporate")
    return rows.select(
        "file_name", "line_no", F.col("party_record_id").alias("record_id"),
        F.col("party_statement_id").alias("statement_id"), F.col("company_record_id").alias("declaration_subject"),
        F.lit("registeredEntity").alias("entity_type"), F.coalesce("full_name", F.lit("")).alias("name"),
        F.col("addr_text").alias("address"),
        F.concat_ws("/", F.lit(pub.cfg.company_url_base), "jurisdiction_code", "company_number").alias("source_url"),
    )


def stub_entity_statements(spark: SparkSession, folder: str) -> DataFrame:
    """An entity statement with name, jurisdiction and identifier for every relationship endpoint."""
    stubs = _pub(spark, folder, "relationships").stub_rows
    return stubs.select(
        "file_name", "line_no", "slot", "record_id", "statement_id", F.col("record_id").alias("declaration_subject"),
        F.lit("registeredEntity").alias("entity_type"), "name",
        F.col("jurisdiction_iso").alias("jurisdiction_code"), "jurisdiction_name",
        F.col("scheme").alias("identifier_scheme"),
    )


def person_statements(spark: SparkSession, folder: str) -> DataFrame:
    """A person statement for every natural-person officer row, before deduplication."""
    rows = _pub(spark, folder, "officers").officer_rows.where(F.col("branch") == "person")
    return rows.select(
        "file_name", "line_no", F.col("party_record_id").alias("record_id"),
        F.col("party_statement_id").alias("statement_id"), F.col("company_record_id").alias("declaration_subject"),
        F.lit("knownPerson").alias("person_type"), "full_name", "nationality_codes",
        F.col("birth_date_coarse").alias("birth_date"), F.col("p_addr_type").alias("address_type"),
        F.col("p_addr_text").alias("address"), F.col("p_addr_code").alias("country_code"),
    )


def appointment_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The relationship statement between each company and its officer, one per accepted officer row."""
    pub = _pub(spark, folder, "officers")
    return pub.officer_rows.select(
        "file_name", "line_no", F.col("appointment_record_id").alias("record_id"),
        F.col("appointment_statement_id").alias("statement_id"),
        F.col("company_record_id").alias("declaration_subject"), F.col("company_record_id").alias("subject"),
        F.col("party_record_id").alias("interested_party"), "interest_type", "beneficial",
        F.col("start_date_iso").alias("start_date"), F.col("end_date_iso").alias("end_date"), "details",
    )


def ownership_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The relationship statement between the two companies of each relationship row."""
    rows = _pub(spark, folder, "relationships").relationship_rows
    return rows.select(
        "file_name", "line_no", F.col("ownership_record_id").alias("record_id"),
        F.col("ownership_statement_id").alias("statement_id"),
        F.col("subject_record_id").alias("declaration_subject"), F.col("subject_record_id").alias("subject"),
        F.col("object_record_id").alias("interested_party"),
        F.transform("interests", lambda i: i["type"]).alias("interest_types"),
        F.transform("interests", lambda i: i["share"]["exact"]).alias("shares_exact"),
        F.transform("interests", lambda i: i["share"]["minimum"]).alias("shares_min"),
        F.transform("interests", lambda i: i["share"]["maximum"]).alias("shares_max"),
    )


def close_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Relationship endpoints no company row or corporate officer produced, one stub entity each."""
    kept = _pub(spark, folder).kept
    stubs = kept.where(F.col("kind") == "stub")
    return stubs.select(
        "record_id", "statement_id", F.col("details.name").alias("name"),
        F.lower("src_jur").alias("jurisdiction_code"), F.col("src_num").alias("company_number"),
    )


def dedup_first_seen(spark: SparkSession, folder: str) -> DataFrame:
    """The winning candidate of every entity and person record id, with the number of candidates."""
    return first_seen_keys(_pub(spark, folder).candidates).select(
        "record_id", "record_type", F.col("phase").cast("int").alias("phase"), "file_name", "line_no",
        F.col("slot").cast("int").alias("slot"), "candidates",
    )


def stamp_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Publication details and source block of every published statement."""
    pub = _pub(spark, folder)
    prov = st.provenance(pub.cfg)
    return pub.statements.select(
        "statement_id", "record_id",
        F.lit(pub.cfg.publication_date).alias("publication_date"),
        F.lit("0.4").alias("version"),
        F.lit(pub.cfg.publisher_name).alias("publisher_name"),
        F.lit(pub.cfg.publisher_uri or None).cast("string").alias("publisher_uri"),
        F.lit(pub.cfg.license_url or None).cast("string").alias("license"),
        F.array(F.lit("officialRegister")).alias("source_type"),
        prov["description"].alias("source_description"),
        prov["url"].alias("source_url"),
        F.lit(pub.cfg.retrieved_at).alias("retrieved_at"),
    )


def prune_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Every published statement as JSON with nulls and empty containers removed, and how many were removed."""
    return _pub(spark, folder).pruned.select("statement_id", "record_id", "json", "empty_paths")


def company_interest_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Who holds which interest in each company, from the officers table alone."""
    rows = Publication.from_folder(spark, folder, ("officers",)).officer_rows
    return rows.select(
        F.col("appointment_statement_id").alias("statement_id"), F.col("company_record_id").alias("subject"),
        F.col("party_record_id").alias("interested_party"), "interest_type", "beneficial",
        F.col("start_date_iso").alias("start_date"),
    )
