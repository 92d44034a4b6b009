"""Statement builders.

Each builder turns a canonical table into flat rows (one per statement, with
the columns that reports need) and a *statement frame*: the common columns of
every statement plus the nested ``details`` struct that becomes BODS
``recordDetails``.  Frames of all kinds share one schema so they union.

Order columns ``phase`` (1 companies, 2 officers, 3 relationships),
``file_name``, ``line_no`` and ``slot`` give the first-seen order used by
deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ownership_spark.config import PublicationConfig
from ownership_spark.functions.classify import with_entity_type
from ownership_spark.functions.dates import coarsen_birth_date, normalize_date
from ownership_spark.functions.ids import company_key, corporate_officer_key, person_key, relationship_key, statement_id
from ownership_spark.functions.places import with_country, with_jurisdiction, with_nationalities, with_scheme
from ownership_spark.functions.text import clean, strip
from ownership_spark.operators.ingest import officer_type_is_company
from ownership_spark.operators.parts import (
    ADDRESS,
    IDENTIFIER,
    INTEREST,
    NAME,
    PLACE,
    address_array,
    officer_interest_struct,
    ownership_interests_array,
    place,
    with_address,
    with_officer_interest,
)

DETAILS_DDL = (
    "struct<isComponent:boolean,entityType:struct<type:string,subtype:string>,name:string,"
    f"jurisdiction:{PLACE},identifiers:array<{IDENTIFIER}>,foundingDate:string,dissolutionDate:string,"
    f"personType:string,names:array<{NAME}>,nationalities:array<{PLACE}>,birthDate:string,"
    f"addresses:array<{ADDRESS}>,alternateNames:array<string>,subject:string,interestedParty:string,"
    f"interests:array<{INTEREST}>>"
)

FRAME_COLUMNS = (
    "phase", "file_name", "line_no", "slot", "kind", "record_id", "record_type", "statement_id",
    "declaration_subject", "subject", "interested_party", "details", "src_kind", "src_jur", "src_num",
)


_DETAILS_TYPE: list[T.StructType] = []


def details_type() -> T.StructType:
    """The ``recordDetails`` struct type shared by every statement kind."""
    if not _DETAILS_TYPE:
        _DETAILS_TYPE.append(T._parse_datatype_string(DETAILS_DDL))
    return _DETAILS_TYPE[0]


def details(**given: Column) -> Column:
    """``recordDetails`` with the given fields and typed nulls elsewhere."""
    fields = []
    for f in details_type().fields:
        c = given.pop(f.name, None)
        fields.append((F.lit(None) if c is None else c).cast(f.dataType).alias(f.name))
    if given:
        raise ValueError(f"unknown recordDetails fields: {sorted(given)}")
    return F.struct(*fields)


def frame(df: DataFrame, **cols: Column) -> DataFrame:
    """Projects builder output onto the common statement-frame schema."""
    defaults = {"subject": F.lit(None).cast("string"), "interested_party": F.lit(None).cast("string")}
    defaults.update(cols)
    return df.select(
        *[(defaults[c] if c in defaults else F.col(c)).alias(c) for c in FRAME_COLUMNS]
    )


def _identifier(number: Column) -> Column:
    return F.array(
        F.struct(number.alias("id"), F.col("scheme").alias("scheme"), F.col("scheme_name").alias("schemeName"))
    )


# ---------------------------------------------------------------- companies

def company_rows(spark: SparkSession, companies: DataFrame, cfg: PublicationConfig) -> DataFrame:
    """One flat row per canonical company row (``company_statements``)."""
    rid = company_key(cfg, F.col("jurisdiction_code"), F.col("company_number"))
    df = companies.withColumns({"record_id": rid, "statement_id": statement_id(cfg, rid)})
    df = with_entity_type(df, "company_type", "entity_type", "entity_subtype")
    df = with_jurisdiction(spark, df, "jurisdiction_code", "jurisdiction_iso", "jurisdiction_name")
    df = with_scheme(spark, df, "jurisdiction_code")
    df = with_address(spark, df, "registered")
    return df.select(
        "*",
        F.col("record_id").alias("declaration_subject"),
        F.col("company_number").alias("identifier_id"),
        F.col("scheme").alias("identifier_scheme"),
        F.col("scheme_name").alias("identifier_scheme_name"),
        normalize_date(F.col("incorporation_date")).alias("founding_date"),
        normalize_date(F.col("dissolution_date")).alias("dissolution_date_iso"),
        F.col("previous_names").alias("alternate_names"),
        F.lit(False).alias("is_component"),
        F.concat_ws("/", F.lit(cfg.company_url_base), "jurisdiction_code", "company_number").alias("source_url"),
    )


def company_frame(rows: DataFrame) -> DataFrame:
    d = details(
        isComponent=F.lit(False),
        entityType=F.struct(F.col("entity_type").alias("type"), F.col("entity_subtype").alias("subtype")),
        name=F.col("name"),
        jurisdiction=place(F.col("jurisdiction_iso"), F.col("jurisdiction_name")),
        identifiers=_identifier(F.col("company_number")),
        foundingDate=F.col("founding_date"),
        dissolutionDate=F.col("dissolution_date_iso"),
        addresses=address_array("addr_type", "addr_text", "addr_post_code", "addr_country_code", "addr_country_name"),
        alternateNames=F.col("alternate_names"),
    )
    return frame(
        rows, phase=F.lit(1), slot=F.lit(0), kind=F.lit("company"), record_type=F.lit("entity"),
        details=d, src_kind=F.lit("company"), src_jur=F.col("jurisdiction_code"), src_num=F.col("company_number"),
    )


# ---------------------------------------------------------------- officers

def officer_rows(spark: SparkSession, officers: DataFrame, cfg: PublicationConfig) -> DataFrame:
    """Canonical officers with branch, party and appointment keys and the appointment interest."""
    branch = F.when(officer_type_is_company(F.col("officer_type")), "corporate").otherwise("person")
    ckey = company_key(cfg, F.col("jurisdiction_code"), F.col("company_number"))
    pkey = F.when(
        branch == "corporate", corporate_officer_key(cfg, F.col("jurisdiction_code"), F.col("id"))
    ).otherwise(person_key(cfg, F.col("jurisdiction_code"), F.col("company_number"), F.col("id"), F.col("person_uid")))
    akey = relationship_key(ckey, pkey)
    df = officers.withColumns({
        "branch": branch, "company_record_id": ckey, "party_record_id": pkey, "appointment_record_id": akey,
        "appointment_statement_id": statement_id(cfg, akey),
    })
    return with_officer_interest(df)


def party_rows(
    spark: SparkSession, officers: DataFrame, cfg: PublicationConfig, nationality_lookup: DataFrame | None = None
) -> DataFrame:
    """Officer rows with the party statement's parts: address, names, nationalities, birth date.

    ``nationality_lookup`` (see ``places.nationality_lookup``) may be built
    from a cheaper source, such as one pruned column of the raw table.
    """
    df = officer_rows(spark, officers, cfg)
    df = with_address(spark, df, "service")
    df = with_country(spark, df, "country_of_residence", "res_country_code", "res_country_name")
    df = with_nationalities(spark, df, "nationality", nationality_lookup)
    # A person's address: the service address, else a country-only residence address.
    service = F.col("addr_type").isNotNull()
    residence = ~service & F.col("res_country_code").isNotNull()
    return df.withColumns({
        "p_addr_type": F.when(service, F.lit("service")).when(residence, F.lit("residence")),
        "p_addr_text": F.when(service, F.col("addr_text")),
        "p_addr_post": F.when(service, F.col("addr_post_code")),
        "p_addr_code": F.when(service, F.col("addr_country_code")).otherwise(F.col("res_country_code")),
        "p_addr_name": F.when(service, F.col("addr_country_name")).otherwise(F.col("res_country_name")),
        "birth_date_coarse": coarsen_birth_date(F.col("birth_date")),
        "party_statement_id": statement_id(cfg, F.col("party_record_id")),
    })


def person_frame(rows: DataFrame) -> DataFrame:
    p = rows.where(F.col("branch") == "person")
    names = F.when(
        F.col("full_name").isNotNull(),
        F.array(
            F.struct(
                F.lit("legal").alias("type"),
                F.col("full_name").alias("fullName"),
                F.col("first_name").alias("givenName"),
                F.col("last_name").alias("familyName"),
            )
        ),
    )
    nationalities = F.transform(
        F.arrays_zip(F.col("nationality_codes").alias("c"), F.col("nationality_names").alias("n")),
        lambda z: F.struct(z["c"].alias("code"), z["n"].alias("name")),
    )
    d = details(
        isComponent=F.lit(False),
        personType=F.lit("knownPerson"),
        names=names,
        nationalities=nationalities,
        birthDate=F.col("birth_date_coarse"),
        addresses=address_array("p_addr_type", "p_addr_text", "p_addr_post", "p_addr_code", "p_addr_name"),
    )
    return frame(
        p, phase=F.lit(2), slot=F.lit(0), kind=F.lit("person"), record_id=F.col("party_record_id"),
        record_type=F.lit("person"), statement_id=F.col("party_statement_id"),
        declaration_subject=F.col("company_record_id"), details=d, src_kind=F.lit("officer"),
        src_jur=F.col("jurisdiction_code"), src_num=F.col("company_number"),
    )


def corporate_frame(rows: DataFrame) -> DataFrame:
    c = rows.where(F.col("branch") == "corporate")
    addr_type = F.when(F.col("addr_type").isNotNull(), F.lit("registered"))
    c = c.withColumn("c_addr_type", addr_type)
    d = details(
        isComponent=F.lit(False),
        entityType=F.struct(F.lit("registeredEntity").alias("type"), F.lit(None).cast("string").alias("subtype")),
        name=F.coalesce(F.col("full_name"), F.lit("")),
        addresses=address_array("c_addr_type", "addr_text", "addr_post_code", "addr_country_code", "addr_country_name"),
    )
    return frame(
        c, phase=F.lit(2), slot=F.lit(0), kind=F.lit("corporate_officer"), record_id=F.col("party_record_id"),
        record_type=F.lit("entity"), statement_id=F.col("party_statement_id"),
        declaration_subject=F.col("company_record_id"), details=d, src_kind=F.lit("company"),
        src_jur=F.col("jurisdiction_code"), src_num=F.col("company_number"),
    )


def appointment_frame(rows: DataFrame, cfg: PublicationConfig) -> DataFrame:
    d = details(
        isComponent=F.lit(False),
        subject=F.col("company_record_id"),
        interestedParty=F.col("party_record_id"),
        interests=F.array(officer_interest_struct()),
    )
    return frame(
        rows, phase=F.lit(2), slot=F.lit(1), kind=F.lit("appointment"), record_id=F.col("appointment_record_id"),
        record_type=F.lit("relationship"), statement_id=F.col("appointment_statement_id"),
        declaration_subject=F.col("company_record_id"), subject=F.col("company_record_id"),
        interested_party=F.col("party_record_id"), details=d, src_kind=F.lit("officer"),
        src_jur=F.col("jurisdiction_code"), src_num=F.col("company_number"),
    )


# ---------------------------------------------------------------- relationships

def relationship_rows(spark: SparkSession, relationships: DataFrame, cfg: PublicationConfig) -> DataFrame:
    """Canonical relationships with subject and object keys and the ownership interests."""
    skey = company_key(cfg, F.col("subject_jurisdiction_code"), F.col("subject_company_number"))
    okey = company_key(cfg, F.col("object_jurisdiction_code"), F.col("object_company_number"))
    rkey = relationship_key(skey, okey)
    return relationships.withColumns({
        "subject_record_id": skey, "object_record_id": okey, "ownership_record_id": rkey,
        "ownership_statement_id": statement_id(cfg, rkey), "interests": ownership_interests_array(),
    })


def stub_rows(spark: SparkSession, rel_rows: DataFrame, cfg: PublicationConfig) -> DataFrame:
    """One row per relationship row and endpoint (slot 0 subject, 1 object); ``row_id`` is that of the relationship row."""
    ends = rel_rows.select(
        "row_id",
        "file_name",
        "line_no",
        F.inline(
            F.array(
                F.struct(
                    F.lit(0).alias("slot"), F.col("subject_record_id").alias("record_id"),
                    F.col("subject_jurisdiction_code").alias("jurisdiction_code"),
                    F.col("subject_company_number").alias("company_number"),
                    F.coalesce(F.col("subject_name"), F.lit("")).alias("name"),
                ),
                F.struct(
                    F.lit(1).alias("slot"), F.col("object_record_id").alias("record_id"),
                    F.col("object_jurisdiction_code").alias("jurisdiction_code"),
                    F.col("object_company_number").alias("company_number"),
                    F.coalesce(F.col("object_name"), F.lit("")).alias("name"),
                ),
            )
        ),
    )
    ends = ends.withColumn("statement_id", statement_id(cfg, F.col("record_id")))
    ends = with_jurisdiction(spark, ends, "jurisdiction_code", "jurisdiction_iso", "jurisdiction_name")
    return with_scheme(spark, ends, "jurisdiction_code")


def stub_frame(stubs: DataFrame) -> DataFrame:
    d = details(
        isComponent=F.lit(False),
        entityType=F.struct(F.lit("registeredEntity").alias("type"), F.lit(None).cast("string").alias("subtype")),
        name=F.col("name"),
        jurisdiction=place(F.col("jurisdiction_iso"), F.col("jurisdiction_name")),
        identifiers=_identifier(F.col("company_number")),
    )
    return frame(
        stubs, phase=F.lit(3), kind=F.lit("stub"), record_type=F.lit("entity"),
        declaration_subject=F.col("record_id"), details=d, src_kind=F.lit("company"),
        src_jur=F.col("jurisdiction_code"), src_num=F.col("company_number"),
    )


def ownership_frame(rel_rows: DataFrame, cfg: PublicationConfig) -> DataFrame:
    d = details(
        isComponent=F.lit(False),
        subject=F.col("subject_record_id"),
        interestedParty=F.col("object_record_id"),
        interests=F.col("interests"),
    )
    return frame(
        rel_rows, phase=F.lit(3), slot=F.lit(2), kind=F.lit("ownership"), record_id=F.col("ownership_record_id"),
        record_type=F.lit("relationship"), statement_id=F.col("ownership_statement_id"),
        declaration_subject=F.col("subject_record_id"), subject=F.col("subject_record_id"),
        interested_party=F.col("object_record_id"), details=d, src_kind=F.lit("ownership"),
        src_jur=F.col("subject_jurisdiction_code"), src_num=F.col("subject_company_number"),
    )


# ---------------------------------------------------------------- envelope

def provenance(cfg: PublicationConfig) -> dict[str, Column]:
    """Publication details and source block columns for a statement frame."""
    publisher = F.struct(F.lit(cfg.publisher_name).alias("name"), F.lit(cfg.publisher_uri or None).cast("string").alias("uri"))
    publication = F.struct(
        F.lit(cfg.publication_date).alias("publicationDate"),
        F.lit("0.4").alias("bodsVersion"),
        publisher.alias("publisher"),
        F.lit(cfg.license_url or None).cast("string").alias("license"),
    )
    description = (
        F.when(F.col("src_kind") == "officer", F.lit(cfg.officer_source_description))
        .when(F.col("src_kind") == "ownership", F.lit(cfg.ownership_source_description))
        .otherwise(F.lit(cfg.company_source_description))
    )
    url = F.concat(
        F.concat_ws("/", F.lit(cfg.company_url_base), F.col("src_jur"), F.col("src_num")),
        F.when(F.col("src_kind") == "officer", F.lit("/officers")).otherwise(F.lit("")),
    )
    source = F.struct(
        F.array(F.lit("officialRegister")).alias("type"),
        description.alias("description"),
        url.alias("url"),
        F.array(
            F.struct(
                F.lit(cfg.source_asserter_name).alias("name"),
                F.lit(cfg.source_asserter_uri or None).cast("string").alias("uri"),
            )
        ).alias("assertedBy"),
        F.lit(cfg.retrieved_at or None).cast("string").alias("retrievedAt"),
    )
    return {"publication": publication, "source": source, "description": description, "url": url}


def nested_statement(cfg: PublicationConfig) -> Column:
    """The full BODS statement struct of a statement-frame row (before pruning)."""
    prov = provenance(cfg)
    return F.struct(
        F.col("statement_id").alias("statementId"),
        F.col("declaration_subject").alias("declarationSubject"),
        F.lit(cfg.publication_date).alias("statementDate"),
        F.col("record_id").alias("recordId"),
        F.col("record_type").alias("recordType"),
        F.lit("new").alias("recordStatus"),
        F.col("details").alias("recordDetails"),
        prov["publication"].alias("publicationDetails"),
        prov["source"].alias("source"),
    )
