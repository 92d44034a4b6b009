"""Raw export rows to canonical, typed tables, with rejected rows set aside.

A file delivered twice repeats its rows exactly, so each canonical table
keeps one row per source line.  Only hashes of the rows are compared over the
whole table; whole rows are compared, and so shuffled, where a hash occurs more
than once.  Files that only share their name and line numbers stay in place.
Repeated hashes are looked up in a bitmap of fixed size, so that other rows stay
in place however many copies there are.

Column aliases are decided from the frame's columns: dotted (``address.x``) and
underscored (``address_x``) names are both accepted.  Every text value is
stripped of Unicode white space and blank becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownership_spark.functions.text import clean, first_non_blank, is_blank, lower_key, strip
from ownership_spark.operators.bitmaps import HASHES, bitmap, with_membership


def _null() -> Column:
    return F.lit(None).cast("string")


def _col(df: DataFrame, *names: str) -> Column:
    """The first of ``names`` that exists in ``df`` (raw), else a null string."""
    for n in names:
        if n in df.columns:
            return F.col(f"`{n}`")
    return _null()


def _any(df: DataFrame, *names: str) -> Column:
    """First non-blank value among the existing columns ``names``."""
    cols = [F.col(f"`{n}`") for n in names if n in df.columns]
    return first_non_blank(*cols) if cols else _null()


def _part(df: DataFrame, prefix: str, part: str) -> Column:
    return _any(df, f"{prefix}.{part}", f"{prefix}_{part}")


ADDRESS_PARTS = ("street_address", "locality", "region", "postal_code", "country")


def company_reason(df: DataFrame) -> Column:
    return (
        F.when(is_blank(_col(df, "company_number")), F.lit("missing_company_number"))
        .when(is_blank(_col(df, "jurisdiction_code")), F.lit("missing_jurisdiction"))
    )


def officer_type_is_company(c: Column) -> Column:
    return F.coalesce(lower_key(c) == F.lit("company"), F.lit(False))


def officer_reason(df: DataFrame) -> Column:
    otype = _col(df, "officer_type", "type")
    corporate = officer_type_is_company(otype)
    return (
        F.when(is_blank(_col(df, "company_number")), F.lit("missing_company_number"))
        .when(is_blank(_col(df, "jurisdiction_code")), F.lit("missing_jurisdiction"))
        .when(
            is_blank(_col(df, "id", "uid")) & (corporate | is_blank(_col(df, "person_uid"))),
            F.lit("missing_officer_id"),
        )
    )


def _end(df: DataFrame, end: str, part: str) -> Column:
    return _col(df, f"{end}.{part}", f"{end}_{part}")


def relationship_reason(df: DataFrame) -> Column:
    def missing(end: str) -> Column:
        return is_blank(_end(df, end, "company_number")) | is_blank(_end(df, end, "jurisdiction_code"))

    return F.when(missing("subject"), F.lit("missing_subject")).when(missing("object"), F.lit("missing_object"))


def with_reason(df: DataFrame, source: str) -> DataFrame:
    """Adds ``_reason``: why the row cannot yield statements, or null when it is accepted."""
    rule = {"companies": company_reason, "officers": officer_reason, "relationships": relationship_reason}[source]
    return df.withColumn("_reason", rule(df))


def rejected_rows(df: DataFrame, source: str) -> DataFrame:
    """``source, file_name, line_no, reason`` for every rejected row of a raw table, copies once."""
    r = with_reason(df, source)
    return r.where(F.col("_reason").isNotNull()).select(
        F.lit(source).alias("source"), "file_name", F.col("line_no").cast("long").alias("line_no"),
        F.col("_reason").alias("reason"),
    ).distinct()


COMPANY_COLUMNS = (
    "company_number", "jurisdiction_code", "name", "company_type", "incorporation_date", "dissolution_date",
    "current_status", "previous_names", "branch", "home_jurisdiction_code", "home_company_number",
    "home_jurisdiction_company_number", "native_company_number", "retrieved_at",
    *[f"registered_address{sep}{p}" for sep in (".", "_")
      for p in ("street_address", "locality", "region", "postal_code", "country")],
)
OFFICER_COLUMNS = (
    "id", "uid", "company_number", "jurisdiction_code", "full_name", "name", "position", "role", "first_name",
    "last_name", "title", "start_date", "end_date", "nationality", "country_of_residence",
    "partial_date_of_birth", "date_of_birth", "occupation", "officer_type", "type", "person_uid",
    "current_status", "retrieved_at",
    *[f"address{sep}{p}" for sep in (".", "_")
      for p in ("in_full", "street_address", "locality", "region", "postal_code", "country")],
)
RELATIONSHIP_COLUMNS = (
    "relationship_type", "percentage_min_share_ownership", "percentage_max_share_ownership",
    "percentage_min_voting_rights", "percentage_max_voting_rights", "number_of_shares", "start_date",
    "end_date", "retrieved_at", "updated_at",
    *[f"{end}{sep}{p}" for end in ("subject", "object") for sep in (".", "_")
      for p in ("company_number", "jurisdiction_code", "name")],
)
SOURCE_COLUMNS = {"companies": COMPANY_COLUMNS, "officers": OFFICER_COLUMNS, "relationships": RELATIONSHIP_COLUMNS}


def source_rows(df: DataFrame, source: str) -> DataFrame:
    """The columns a source's ingestion reads, one row per source line (copies removed)."""
    names = ["file_name", "line_no", *[c for c in SOURCE_COLUMNS[source] if c in df.columns]]
    rows = df.select(*[F.col(f"`{c}`") for c in names])
    content = F.xxhash64(*[F.col(f"`{c}`") for c in names])
    short = lambda h: h.bitwiseAND(F.lit(HASHES - 1))
    hashes = rows.groupBy(content.alias("_content")).count().where("count > 1")
    repeated = bitmap(hashes.select(short(F.col("_content")).alias("number")), "repeated-rows")
    rows = with_membership(rows, short(content), repeated, "_repeated")
    return rows.where(~F.col("_repeated")).drop("_repeated").union(rows.where("_repeated").drop("_repeated").distinct())


def accepted_rows(df: DataFrame, source: str) -> DataFrame:
    """Copy-free source rows that pass the key checks."""
    r = with_reason(source_rows(df, source), source)
    return r.where(F.col("_reason").isNull()).drop("_reason")


def canonical_companies(raw: DataFrame) -> DataFrame:
    """Accepted raw company rows in canonical form (see ``ingest_companies``)."""
    df = accepted_rows(raw, "companies")
    prev = _col(df, "previous_names")
    prev_names = F.coalesce(
        F.filter(F.transform(F.split(prev, r"\|"), lambda p: strip(p)), lambda p: p != F.lit("")),
        F.array().cast("array<string>"),
    )
    return df.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        clean(_col(df, "company_number")).alias("company_number"),
        clean(_col(df, "jurisdiction_code")).alias("jurisdiction_code"),
        F.coalesce(strip(_col(df, "name")), F.lit("")).alias("name"),
        clean(_col(df, "company_type")).alias("company_type"),
        clean(_col(df, "incorporation_date")).alias("incorporation_date"),
        clean(_col(df, "dissolution_date")).alias("dissolution_date"),
        clean(_col(df, "current_status")).alias("current_status"),
        *[_part(df, "registered_address", p).alias(p) for p in ADDRESS_PARTS],
        prev_names.alias("previous_names"),
        clean(_col(df, "branch")).alias("branch"),
        clean(_col(df, "home_jurisdiction_code")).alias("home_jurisdiction_code"),
        clean(_col(df, "home_company_number", "home_jurisdiction_company_number")).alias("home_company_number"),
        clean(_col(df, "native_company_number")).alias("native_company_number"),
        clean(_col(df, "retrieved_at")).alias("retrieved_at"),
    )


def canonical_officers(raw: DataFrame) -> DataFrame:
    """Accepted raw officer rows in canonical form (see ``ingest_officers``)."""
    df = accepted_rows(raw, "officers")
    in_full = _part(df, "address", "in_full")
    street, locality, region, postal, country = (_part(df, "address", p) for p in ADDRESS_PARTS)
    one_line = street.isNull() & locality.isNull() & region.isNull()
    has_addr = in_full.isNotNull()
    return df.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        clean(_col(df, "id", "uid")).alias("id"),
        clean(_col(df, "company_number")).alias("company_number"),
        clean(_col(df, "jurisdiction_code")).alias("jurisdiction_code"),
        _any(df, "full_name", "name").alias("full_name"),
        _any(df, "position", "role").alias("position"),
        clean(_col(df, "first_name")).alias("first_name"),
        clean(_col(df, "last_name")).alias("last_name"),
        clean(_col(df, "title")).alias("title"),
        clean(_col(df, "start_date")).alias("start_date"),
        clean(_col(df, "end_date")).alias("end_date"),
        clean(_col(df, "nationality")).alias("nationality"),
        clean(_col(df, "country_of_residence")).alias("country_of_residence"),
        _any(df, "partial_date_of_birth", "date_of_birth").alias("birth_date"),
        clean(_col(df, "occupation")).alias("occupation"),
        clean(_col(df, "officer_type", "type")).alias("officer_type"),
        F.when(has_addr, F.when(one_line, in_full).otherwise(street)).alias("street_address"),
        F.when(has_addr, locality).alias("locality"),
        F.when(has_addr, region).alias("region"),
        F.when(has_addr & ~one_line, postal).alias("postal_code"),
        F.when(has_addr & ~one_line, country).alias("country"),
        clean(_col(df, "person_uid")).alias("person_uid"),
        clean(_col(df, "current_status")).alias("current_status"),
        clean(_col(df, "retrieved_at")).alias("retrieved_at"),
    )


_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def lenient_double(c: Column) -> Column:
    """A plain decimal number as a finite double; anything else (``25%``, ``nan``, ``inf``) is null."""
    s = strip(c)
    d = F.when(s.rlike(_DECIMAL), s.try_cast("double"))
    return F.when(~F.isnan(d) & (F.abs(d) != F.lit(float("inf"))), d)


def lenient_long(c: Column) -> Column:
    """A plain decimal number truncated toward zero; non-finite or out-of-range values are null."""
    return lenient_double(c).try_cast("long")


def canonical_relationships(raw: DataFrame) -> DataFrame:
    """Accepted raw relationship rows in canonical form (see ``ingest_relationships``)."""
    df = accepted_rows(raw, "relationships")

    def end(e: str, part: str) -> Column:
        return clean(_end(df, e, part))

    return df.select(
        "file_name",
        F.col("line_no").cast("long").alias("line_no"),
        clean(_col(df, "relationship_type")).alias("relationship_type"),
        *[end(e, p).alias(f"{e}_{p}") for e in ("subject", "object") for p in ("company_number", "jurisdiction_code", "name")],
        lenient_double(_col(df, "percentage_min_share_ownership")).alias("min_share"),
        lenient_double(_col(df, "percentage_max_share_ownership")).alias("max_share"),
        lenient_double(_col(df, "percentage_min_voting_rights")).alias("min_votes"),
        lenient_double(_col(df, "percentage_max_voting_rights")).alias("max_votes"),
        lenient_long(_col(df, "number_of_shares")).alias("number_of_shares"),
        clean(_col(df, "start_date")).alias("start_date"),
        clean(_col(df, "end_date")).alias("end_date"),
        _any(df, "retrieved_at", "updated_at").alias("retrieved_at"),
    )
