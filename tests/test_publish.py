"""End-to-end publication over small tables made up here, including odd rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ownership_spark.plans.publish import Publication

COMPANY_DDL = (
    "company_number string, jurisdiction_code string, name string, company_type string, incorporation_date string, "
    "dissolution_date string, registered_address_street_address string, registered_address_locality string, "
    "registered_address_region string, registered_address_postal_code string, registered_address_country string, "
    "previous_names string, file_name string, line_no bigint"
)
OFFICER_DDL = (
    "id string, company_number string, jurisdiction_code string, full_name string, first_name string, "
    "last_name string, position string, start_date string, end_date string, nationality string, "
    "country_of_residence string, partial_date_of_birth string, officer_type string, address_in_full string, "
    "address_street_address string, address_locality string, address_postal_code string, address_country string, "
    "person_uid string, file_name string, line_no bigint"
)
REL_DDL = (
    "relationship_type string, subject_company_number string, subject_jurisdiction_code string, subject_name string, "
    "object_company_number string, object_jurisdiction_code string, object_name string, "
    "percentage_min_share_ownership string, percentage_max_share_ownership string, "
    "percentage_min_voting_rights string, percentage_max_voting_rights string, number_of_shares string, "
    "start_date string, end_date string, file_name string, line_no bigint"
)
ADDRESS = ("7 Kiln Lane", "Leeds", "West Yorkshire", "LS2 8XX", "United Kingdom")


def companies(spark):
    rows = [
        ("07310042", "gb", "HARROW GLASS PLC", "Public Limited Company", "1988-04-05", None, *ADDRESS, "Old Name| |Older ",
         "companies-20230101-1.csv", 2),
        # The same file delivered twice: an exact copy of the row above.
        ("07310042", "gb", "HARROW GLASS PLC", "Public Limited Company", "1988-04-05", None, *ADDRESS, "Old Name| |Older ",
         "companies-20230101-1.csv", 2),
        ("30551207", "DK ", "  ", None, None, None, None, None, None, None, None, None, "companies-20230101-1.csv", 3),
        # A re-export with another name: the first row wins.
        ("07310042", "GB", "Renamed PLC", None, None, None, None, None, None, None, None, None,
         "companies-20230201-1.csv", 2),
        # Blank number: quarantined.
        (" ", "gb", "No Number Ltd", None, None, None, None, None, None, None, None, None, "companies-20230201-1.csv", 3),
    ]
    return spark.createDataFrame(rows, COMPANY_DDL)


def officers(spark):
    rows = [
        ("p-301", "07310042", "gb", "Ivor Penhale", "Ivor", "Penhale", "Director", "2020-01-15", None, "British",
         "United Kingdom", "1975-03", "Person", "9 Ferry Row, Hull", "9 Ferry Row", "Hull", "HU1 9ZZ", "UK", None,
         "officers-20230101-1.csv", 2),
        ("c-771", "07310042", "gb", "Corbel Nominees Ltd", None, None, "Corporate Director", None, None, None, None,
         None, "company", None, None, None, None, None, None, "officers-20230101-1.csv", 3),
        ("p-302", "07310042", "gb", "Mara Quill", None, None, "Company Secretary", "2019-06-01", None, "Irish",
         "Ireland", None, None, None, None, None, None, None, None, "officers-20230101-1.csv", 4),
        # Missing id on a person without a person identifier: quarantined.
        (None, "07310042", "gb", "Nobody", None, None, "Director", None, None, None, None, None, "Person", None,
         None, None, None, None, None, "officers-20230101-1.csv", 5),
        # Officer of a company absent from the companies table: its subject dangles.
        ("222", "99999999", "gb", "Pat Lee", None, None, "Janitor", None, None, None, None, None, None, None,
         None, None, None, None, "uid-9", "officers-20230101-1.csv", 6),
    ]
    return spark.createDataFrame(rows, OFFICER_DDL)


def relationships(spark):
    rows = [
        ("subsidiary", "07310042", "gb", "HARROW GLASS PLC", "08220177", "gb", "Harrow Panes Ltd", "100.0", "100.0", None,
         None, None, "2000-01-01", None, "relationships-20230101-1.csv", 2),
        ("share_parcel", "07310042", "gb", "Harrow", "4410935", "us_de", "Other", "25", "50", "25", "50",
         "1,000,000", None, None, "relationships-20230101-1.csv", 3),
        ("parent", " ", "gb", "x", "1", "gb", "y", None, None, None, None, None, None, None,
         "relationships-20230101-1.csv", 4),
    ]
    return spark.createDataFrame(rows, REL_DDL)


def test_single_company_gives_one_entity(spark):
    pub = Publication(spark, companies=companies(spark).limit(1))
    rows = pub.flat().collect()
    assert len(rows) == 1 and rows[0]["record_type"] == "entity"
    assert rows[0]["record_id"] == "openownership-register-gb-07310042"


def test_whole_publication(spark):
    pub = Publication(spark, companies(spark), officers(spark), relationships(spark))
    flat = pub.flat().collect()
    by_type = {}
    for r in flat:
        by_type.setdefault(r["record_type"], []).append(r)
    # Two companies (the copy and the re-export collapse), a corporate officer, two stubs not already companies.
    entities = {r["record_id"] for r in by_type["entity"]}
    assert entities == {
        "openownership-register-gb-07310042", "openownership-register-dk-30551207",
        "openownership-register-gb-c-771", "openownership-register-gb-08220177",
        "openownership-register-us_de-4410935",
    }
    persons = {r["record_id"] for r in by_type["person"]}
    assert persons == {
        "openownership-register-gb-07310042-officer-p-301", "openownership-register-gb-07310042-officer-p-302",
        "openownership-register-person-uid-9",
    }
    # One relationship statement per accepted officer and relationship row.
    assert len(by_type["relationship"]) == 4 + 2
    assert len({r["record_id"] for r in by_type["entity"] + by_type["person"]}) == len(by_type["entity"]) + len(by_type["person"])
    first = [r for r in pub.kept.collect() if r["record_id"] == "openownership-register-gb-07310042"][0]
    assert first["details"]["name"] == "HARROW GLASS PLC"
    assert first["details"]["alternateNames"] == ["Old Name", "Older"]
    blank = [r for r in pub.kept.collect() if r["record_id"] == "openownership-register-dk-30551207"][0]
    assert blank["details"]["name"] == ""


def test_interests_and_shares(spark):
    pub = Publication(spark, relationships=relationships(spark))
    rows = {r["line_no"]: r for r in pub.relationship_rows.collect()}
    sub = rows[2]["interests"]
    assert [i["type"] for i in sub] == ["shareholding"]
    assert sub[0]["share"]["exact"] == 100.0 and sub[0]["share"]["minimum"] is None
    parcel = rows[3]["interests"]
    assert [i["type"] for i in parcel] == ["shareholding", "votingRights"]
    assert parcel[0]["share"]["minimum"] == 25.0 and parcel[0]["share"]["maximum"] == 50.0
    assert rows[3]["number_of_shares"] is None  # '1,000,000' is not a plain number
    assert all(i["beneficialOwnershipOrControl"] for i in parcel)


def test_pruned_json_has_no_empty_values(spark):
    pub = Publication(spark, companies(spark), officers(spark), relationships(spark))
    for r in pub.pruned.collect():
        text = r["json"]
        assert "null" not in text and "[]" not in text and "{}" not in text
        doc = json.loads(text)
        assert doc["statementId"] == r["statement_id"]
    names = {json.loads(r["json"])["recordId"]: json.loads(r["json"]) for r in pub.pruned.collect()}
    assert names["openownership-register-dk-30551207"]["recordDetails"]["name"] == ""
    assert names["openownership-register-dk-30551207"]["recordDetails"]["isComponent"] is False


def test_first_seen_does_not_depend_on_partitioning(spark):
    base = Publication(spark, companies(spark), officers(spark), relationships(spark))
    split = Publication(spark, companies(spark).repartition(5), officers(spark).repartition(3),
                        relationships(spark).repartition(2))
    key = ["statement_id", "record_id", "record_type"]
    assert sorted(base.flat().select(*key).collect()) == sorted(split.flat().select(*key).collect())
    a = base.kept.select("record_id", F.col("details.name")).collect()
    b = split.kept.select("record_id", F.col("details.name")).collect()
    assert sorted(a) == sorted(b)


def test_statements_are_not_shuffled_to_find_the_first(spark, capsys):
    pub = Publication(spark, companies(spark), officers(spark), relationships(spark))
    pub.kept.explain()
    assert "Exchange hashpartitioning(record_id" not in capsys.readouterr().out


def test_records_of_a_ledger_are_left_out_without_shuffling_statements(spark, capsys):
    pub = Publication(spark, companies(spark), officers(spark), relationships(spark))
    ids = sorted(r["record_id"] for r in pub.kept.collect())
    rest = pub.kept_beyond(spark.createDataFrame([(ids[0],), (ids[2],)], "record_id string"))
    assert sorted(r["record_id"] for r in rest.collect()) == [ids[1], *ids[3:]]
    rest.explain()
    assert "Exchange hashpartitioning(record_id" not in capsys.readouterr().out
