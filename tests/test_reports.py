"""Reports on one small register, against rows worked out by hand.

The companies and people are made up for the tests.
"""

from __future__ import annotations

import pytest
from test_publish import OFFICER_DDL, companies, officers, relationships

from ownership_spark.plans import approx, parts

KEY = "openownership-register-"
HARROW, MARA, PAT = f"{KEY}gb-07310042", f"{KEY}gb-07310042-officer-p-302", f"{KEY}person-uid-9"
IVOR, CORBEL = f"{KEY}gb-07310042-officer-p-301", f"{KEY}gb-c-771"
PANES, PARCEL = f"{KEY}gb-08220177", f"{KEY}us_de-4410935"
ABSENT = f"{KEY}gb-99999999"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("register")
    file = "officers-20230101-1.csv"
    more = [
        # The janitor of another company, known by a person identifier, also holds shares here.
        ("222", "07310042", "GB ", "Pat Lee", " Pat ", " ", "Shareholder", "5 Jan 2020", "2021", "Martian; British", None, None, "Person",
         "1 Deep Road", "1 Deep Road", None, None, " Atlantis", "uid-9", file, 7),
        # A second appointment of the secretary.
        ("p-302", "07310042", "gb", "Mara Quill", None, None, "Director", None, None, None, None, None, None, None, None, None, None, None, None, file, 8),
    ]
    companies(spark).write.parquet(str(path / "companies.parquet"))
    officers(spark).unionByName(spark.createDataFrame(more, OFFICER_DDL)).write.parquet(str(path / "officers.parquet"))
    relationships(spark).write.parquet(str(path / "relationships.parquet"))
    wanted = [(1, "officer_search", "GB", "  lee PAT "), (2, "officer_search", None, " "), (3, "officer_search", "dk", "penhale"), (4, "officer_search", " ", "quil"), (5, "search", None, "quil")]
    spark.createDataFrame(wanted, "request_id long, kind string, jurisdiction_code string, query string").write.parquet(str(path / "requests.parquet"))
    return str(path)


def rows(df, *columns):
    """The rows of some columns in a fixed order, nulls first."""
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=lambda r: [(v is not None, v) for v in r])


def test_interests_names_and_addresses_of_officers(spark, folder):
    board, holder = ("appointmentOfBoard", False, None), ("shareholding", True, None)
    assert rows(parts.officer_interests(spark, folder), "line_no", "interest_type", "beneficial", "details", "start_date", "end_date") == [
        (2, *board, "2020-01-15", None), (3, *board, None, None), (4, "seniorManagingOfficial", False, None, "2019-06-01", None),
        (6, "otherInfluenceOrControl", False, "Officer position: Janitor", None, None), (7, *holder, "2020-01-05", "2021"), (8, *board, None, None),
    ]
    assert rows(parts.person_names(spark, folder), "line_no", "name_type", "full_name", "given_name", "family_name") == [
        (2, "legal", "Ivor Penhale", "Ivor", "Penhale"), (4, "legal", "Mara Quill", None, None), (6, "legal", "Pat Lee", None, None),
        (7, "legal", "Pat Lee", "Pat", None), (8, "legal", "Mara Quill", None, None),
    ]
    # Without an address of service the country of residence stands in; an unknown country leaves the text.
    assert rows(parts.person_addresses(spark, folder), "line_no", "address_type", "address", "post_code", "country_code") == [
        (2, "service", "9 Ferry Row, Hull, HU1 9ZZ", "HU1 9ZZ", "GB"), (4, "residence", None, None, "IE"), (7, "service", "1 Deep Road", None, None),
    ]


def test_addresses_of_companies(spark, folder):
    assert rows(parts.entity_addresses(spark, folder)) == [
        ("companies-20230101-1.csv", 2, "registered", "7 Kiln Lane, Leeds, West Yorkshire, LS2 8XX", "LS2 8XX", "GB", "United Kingdom")
    ]


def test_every_statement_names_its_source(spark, folder):
    got = {r["record_id"]: r for r in parts.stamp_provenance(spark, folder).collect()}
    assert {(r["publication_date"], r["version"], r["publisher_name"], r["retrieved_at"]) for r in got.values()} == {
        ("2024-01-15", "0.4", "Test Publisher", "2024-01-15T10:00:00Z")
    }
    kinds = {HARROW: ("- data", "07310042"), CORBEL: ("- data", "07310042"), PANES: ("- data", "08220177"), IVOR: ("- officer data", "07310042/officers"),
             f"{HARROW}-rel-{IVOR}": ("- officer data", "07310042/officers"), f"{HARROW}-rel-{PANES}": ("- ownership data", "07310042")}
    for record, (data, page) in kinds.items():
        assert data in got[record]["source_description"] and got[record]["source_url"].endswith(f"/gb/{page}")
