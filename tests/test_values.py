"""Value rules: stripping, dates, legal forms, positions, places and identifiers."""

from __future__ import annotations

from pyspark.sql import functions as F

from ownership_spark.config import FIXED_CONFIG, PublicationConfig
from ownership_spark.functions.classify import with_entity_type, with_interest_type
from ownership_spark.functions.dates import coarsen_birth_date, normalize_date
from ownership_spark.functions.ids import statement_id
from ownership_spark.functions.places import nationality_lookup, with_country, with_jurisdiction, with_nationalities, with_scheme
from ownership_spark.functions.text import clean, strip


def _one_column(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_strip_removes_unicode_white_space(spark):
    df = _one_column(spark, ["\t a b  ", " ", None, "x"])
    got = [r[0] for r in df.select(strip("v")).collect()]
    assert got == ["a b", "", None, "x"]
    assert [r[0] for r in df.select(clean("v")).collect()] == ["a b", None, None, "x"]


def test_normalize_dates(spark):
    cases = {
        "2020-01-15": "2020-01-15", "2020-02": "2020-02", "2020": "2020", "5/1/2020": "2020-01-05",
        "01/15/2020": "2020-15-01", "00/00/0000": "0000-00-00", "2020-01-05T10:00:00Z": "2020-01-05",
        "2020/1/5": "2020-01-05", "20200105": "2020-01-05", "5.1.2020": "2020-01-05", "5-1-2020": "2020-01-05",
        "5 Jan 2020": "2020-01-05", "5 january 2020": "2020-01-05", "Jan 5, 2020": "2020-01-05",
        "March 2020": "2020-03", "unknown": None, "2020-02-30T10:00:00": None, "31.2.2020": None,
    }
    df = _one_column(spark, list(cases))
    got = dict(df.select("v", normalize_date(clean("v"))).collect())
    assert got == cases


def test_coarsen_birth_dates(spark):
    cases = {"1975-03": "1975-03", "1975": "1975", "1975-03-21": "1975-03", "21/3/1975": "1975-03",
             "March 1975": "1975-03", "31/2/1975": None, "junk": None}
    df = _one_column(spark, list(cases))
    assert dict(df.select("v", coarsen_birth_date(clean("v"))).collect()) == cases


def test_positions_follow_table_order_and_patterns(spark):
    cases = {
        "Executive Director of Operations": "appointmentOfBoard", "Chairman": "boardChair",
        "Senior Vice President": "boardChair", "Nominee Director": "nominee",
        "Corporate Nominee Director": "appointmentOfBoard", "Inspector": "seniorManagingOfficial",
        "Trust Protector": "seniorManagingOfficial", "Secretario": "seniorManagingOfficial",
        "Janitor": "otherInfluenceOrControl", "Président": "otherInfluenceOrControl", "  ": "unknownInterest",
        "Shareholder": "shareholding", "Directör": "appointmentOfBoard",
    }
    df = _one_column(spark, list(cases), "position")
    got = dict(with_interest_type(df, "position").select("position", "interest_type").collect())
    assert got == cases


def test_entity_types(spark):
    cases = {
        "Real Estate Company": ("stateBody", None), "Unit Trust": ("arrangement", "trust"),
        " government ": ("stateBody", "governmentDepartment"), "State Agency": ("stateBody", "stateAgency"),
        "crown entity": ("stateBody", None), "GmbH": ("registeredEntity", None), None: ("registeredEntity", None),
        "Family Trust Ltd": ("arrangement", "trust"),
    }
    df = _one_column(spark, list(cases), "company_type")
    rows = with_entity_type(df, "company_type", "t", "s").collect()
    assert {r["company_type"]: (r["t"], r["s"]) for r in rows} == cases


def test_countries(spark):
    cases = {"Germany": "DE", "FR": "FR", "UK": "GB", "England": "GB", "gbr": "GB", " usa ": "US",
             "Korea, Republic of": "KR", "Delaware": "US", "Valdoria": None, "": None}
    df = _one_column(spark, list(cases))
    got = dict(with_country(spark, df, "v", "code", "name").select("v", "code").collect())
    assert got == cases


def test_jurisdictions(spark):
    df = _one_column(spark, ["us_de", "CA_BC", "gb", "\tgb ", "xx_qq", "zz", "gb_zz", "", "de"], "j")
    rows = with_jurisdiction(spark, df, "j", "code", "name", "parent").collect()
    got = {r["j"]: (r["code"], r["name"], r["parent"]) for r in rows}
    assert got["us_de"] == ("US-DE", "Delaware", "US")
    assert got["CA_BC"] == ("CA-BC", "British Columbia", "CA")
    assert got["gb"] == ("GB", "United Kingdom", "GB") == got["\tgb "]
    assert got["xx_qq"] == (None, None, "XX")
    assert got["zz"] == (None, None, "ZZ")
    assert got["gb_zz"] == ("GB-ZZ", "United Kingdom (ZZ)", "GB")
    assert got[""] == (None, None, None)


def test_nationalities_keep_order_and_repeats(spark):
    df = _one_column(spark, ["British, English", "German/Austrian", "Danish; Swedish", "Martian", "DEU", None], "nationality")
    got = {r["nationality"]: r["codes"] for r in nationality_lookup(spark, df).collect()}
    assert got["British, English"] == ["GB", "GB"]
    assert got["German/Austrian"] == ["DE", "AT"]
    assert got["Danish; Swedish"] == ["DK", "SE"]
    assert got["Martian"] == []
    assert got["DEU"] == ["DE"]


def test_schemes_match_whole_code(spark):
    df = _one_column(spark, ["gb", "us_de", "us_nv", "DK "], "j")
    got = {r["j"]: r["scheme"] for r in with_scheme(spark, df, "j").collect()}
    assert got == {"gb": "GB-COH", "us_de": "US-DOS", "us_nv": None, "DK ": "DK-CVR"}


def test_statement_id_is_uuid5(spark):
    cfg = PublicationConfig(publication_date="2024-01-15")
    df = _one_column(spark, ["record-1"])
    assert df.select(statement_id(cfg, F.col("v"))).first()[0] == "6bd54aa1-6905-59ca-9b5d-6001e3f8154e"
    # Python's uuid5 gives the same value, also for non-ASCII names.
    import uuid

    ns = uuid.UUID(FIXED_CONFIG.statement_namespace)
    names = ["openownership-register-dk-Ø12", "x"]
    df = _one_column(spark, names)
    got = dict(df.select("v", statement_id(FIXED_CONFIG, F.col("v"))).collect())
    for n in names:
        assert got[n] == str(uuid.uuid5(ns, f"{n}:{FIXED_CONFIG.publication_date}:new"))


def test_officers_are_not_dealt_by_nationality(spark):
    # Most officers share one nationality or have none, so that one task would get them all.
    officers = spark.range(2_000_000).select("id", F.when(F.col("id") % 2 == 0, F.lit("French")).alias("nationality"))
    plan = with_nationalities(spark, officers, "nationality")._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
