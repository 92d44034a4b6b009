"""Statement parts: interests, addresses, names and jurisdictions.

Each function adds columns to a canonical table; the statement builders
assemble them into nested BODS structures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.functions.classify import SHAREHOLDING_RELATIONSHIP_TYPES, is_beneficial, with_interest_type
from ownership_spark.functions.dates import normalize_date
from ownership_spark.functions.places import with_country
from ownership_spark.functions.text import clean, lower_key

PLACE = "struct<code:string,name:string>"
SHARE = "struct<exact:double,minimum:double,maximum:double>"
INTEREST = (
    "struct<type:string,directOrIndirect:string,beneficialOwnershipOrControl:boolean,"
    f"share:{SHARE},startDate:string,endDate:string,details:string>"
)
ADDRESS = f"struct<type:string,address:string,postCode:string,country:{PLACE}>"
NAME = "struct<type:string,fullName:string,givenName:string,familyName:string>"
IDENTIFIER = "struct<id:string,scheme:string,schemeName:string>"


def place(code: Column, name: Column) -> Column:
    return F.when(code.isNotNull(), F.struct(code.alias("code"), name.alias("name")))


def address_text(street: Column, locality: Column, region: Column, postal: Column) -> Column:
    """Non-blank street, locality, region and postcode joined with ', ' (no country)."""
    return F.nullif(F.concat_ws(", ", clean(street), clean(locality), clean(region), clean(postal)), F.lit(""))


def with_officer_interest(df: DataFrame) -> DataFrame:
    """Adds the appointment's single interest (``officer_interests``) as flat columns."""
    df = with_interest_type(df, "position")
    itype = F.col("interest_type")
    return df.withColumns({
        "direct_or_indirect": F.lit("direct"),
        "beneficial": is_beneficial(itype),
        "start_date_iso": normalize_date(F.col("start_date")),
        "end_date_iso": normalize_date(F.col("end_date")),
        "details": F.when(
            (itype == "otherInfluenceOrControl") & F.col("position").isNotNull(),
            F.concat(F.lit("Officer position: "), F.col("position")),
        ),
    })


def officer_interest_struct() -> Column:
    return F.struct(
        F.col("interest_type").alias("type"),
        F.lit("direct").alias("directOrIndirect"),
        F.col("beneficial").alias("beneficialOwnershipOrControl"),
        F.lit(None).cast(SHARE).alias("share"),
        F.col("start_date_iso").alias("startDate"),
        F.col("end_date_iso").alias("endDate"),
        F.col("details").alias("details"),
    ).cast(INTEREST)


def _share(lo: Column, hi: Column) -> Column:
    both = lo.isNotNull() & hi.isNotNull()
    equal = both & (lo == hi)
    return F.struct(
        F.when(equal, lo).alias("exact"),
        F.when(~F.coalesce(equal, F.lit(False)), lo).alias("minimum"),
        F.when(~F.coalesce(equal, F.lit(False)), hi).alias("maximum"),
    )


def ownership_interests_array() -> Column:
    """The one or two interests of a canonical relationship row, in order."""
    start = normalize_date(F.col("start_date"))
    end = normalize_date(F.col("end_date"))
    has_share = F.col("min_share").isNotNull() | F.col("max_share").isNotNull()
    has_votes = F.col("min_votes").isNotNull() | F.col("max_votes").isNotNull()
    fallback_type = F.when(
        lower_key(F.col("relationship_type")).isin(*SHAREHOLDING_RELATIONSHIP_TYPES), F.lit("shareholding")
    ).otherwise(F.lit("otherInfluenceOrControl"))

    def interest(itype: Column, share: Column) -> Column:
        return F.struct(
            itype.alias("type"),
            F.lit("direct").alias("directOrIndirect"),
            is_beneficial(itype).alias("beneficialOwnershipOrControl"),
            share.alias("share"),
            start.alias("startDate"),
            end.alias("endDate"),
            F.lit(None).cast("string").alias("details"),
        ).cast(INTEREST)

    return F.array_compact(
        F.array(
            F.when(has_share, interest(F.lit("shareholding"), _share(F.col("min_share"), F.col("max_share")))),
            F.when(has_votes, interest(F.lit("votingRights"), _share(F.col("min_votes"), F.col("max_votes")))),
            F.when(~has_share & ~has_votes, interest(fallback_type, F.lit(None).cast(SHARE))),
        )
    )


def with_address(spark: SparkSession, df: DataFrame, address_type: str) -> DataFrame:
    """Adds ``addr_text``, ``addr_post_code``, ``addr_country_code``, ``addr_country_name`` and ``addr_type``.

    The address exists (``addr_type`` set) when it has text or a resolved country.
    """
    df = with_country(spark, df, "country", "addr_country_code", "addr_country_name")
    text = address_text(F.col("street_address"), F.col("locality"), F.col("region"), F.col("postal_code"))
    return df.withColumns({
        "addr_text": text,
        "addr_post_code": clean(F.col("postal_code")),
        "addr_type": F.when(text.isNotNull() | F.col("addr_country_code").isNotNull(), F.lit(address_type)),
    })


def address_array(type_col: str, text_col: str, post_col: str, code_col: str, name_col: str) -> Column:
    addr = F.struct(
        F.col(type_col).alias("type"),
        F.col(text_col).alias("address"),
        F.col(post_col).alias("postCode"),
        place(F.col(code_col), F.col(name_col)).alias("country"),
    ).cast(ADDRESS)
    return F.when(F.col(type_col).isNotNull(), F.array(addr)).otherwise(F.array().cast(f"array<{ADDRESS}>"))
