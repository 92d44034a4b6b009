"""Current records, officer links and API coverage on rows and responses made up here."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import functions as F

from ownership_spark.operators.ingest import canonical_companies, canonical_officers
from ownership_spark.plans import coverage, current
from ownership_spark.plans.officer_links import linked_officers

PREFIX = "openownership-register"


def test_the_record_retrieved_last_wins(spark):
    rows = [
        ("a", "export", "2024-01-01T10:00:00+02:00", "f", 1, "earlier instant"), ("a", "export", "2024-01-01T09:00:00", "f", 0, "no offset is UTC"),
        ("b", "export", "2024-01-01T09:00:00Z", "z", 9, "export"), ("b", "api", "2024-01-01T10:00:00+01:00", "a", 0, "tied, but of the API"),
        ("c", "export", "soon", "f", 1, "unreadable"), ("c", "export", None, "f", 2, "missing, of a later line"),
        ("d", "api", None, "x", 1, "no time"), ("d", "export", "1999-01-01", "f", 1, "any time is later than none"),
    ]
    table = spark.createDataFrame(rows, "k string, source string, retrieved_at string, file_name string, line_no long, name string")
    got = current.latest(table, {"k": F.col("k")}, {"name": F.col("name")}).withColumn("at", F.unix_seconds("retrieved_at")).collect()
    at = lambda *when: int(datetime(*when, tzinfo=timezone.utc).timestamp())
    assert {r["k"]: (r["source"], r["name"], r["at"]) for r in got} == {
        "a": ("export", "no offset is UTC", at(2024, 1, 1, 9)), "b": ("api", "tied, but of the API", at(2024, 1, 1, 9)),
        "c": ("export", "missing, of a later line", None), "d": ("export", "any time is later than none", at(1999, 1, 1)),
    }


def response(i, endpoint, key, page, status, body):
    return (i, endpoint, f"https://register.example/{endpoint}/{key}/{page}", "gb", key, None, page, datetime(2024, 1, 1, 0, i), status, body if isinstance(body, str) else json.dumps(body))


PAGES_DDL = (
    "fetch_id long, endpoint string, request_url string, request_jurisdiction_code string, request_company_number string, query string, page int, "
    "fetched_at timestamp, http_status int, body string"
)


def company(number: str, **more) -> dict:
    return {"results": {"company": {"company_number": number, "jurisdiction_code": "gb", "name": f"Company {number}", **more}}}


def officers(total: int | None, people: int = 1) -> dict:
    pages = {} if total is None else {"total_pages": total}
    return {"results": {"officers": [{"id": i, "name": f"Person {i}"} for i in range(people)]} | pages}


def responses(spark):
    return spark.createDataFrame([
        response(1, "company", "1", 1, 200, company("1")), response(2, "officers", "1", 1, 200, officers(2)), response(3, "officers", "1", 2, 200, officers(2)),
        response(4, "officers", "1", 2, 200, officers(2)),
        response(5, "company", "2", 1, 200, company("2")), response(6, "officers", "2", 1, 200, officers(5)), response(7, "officers", "2", 4, 200, officers(5)),
        response(8, "company", "3", 1, 500, "{}"), response(9, "officers", "3", 1, 200, officers(None, 0)),
        response(10, "company", "4", 1, 404, "{}"), response(11, "officers", "5", 1, 200, '{"results": {"officers": ['),
        response(12, "company_search", "none", 1, 200, {"results": {"companies": [{"company": company("5")["results"]["company"]}]}}),
        response(13, "company", "6", 1, 200, company("6")), response(14, "officers", "6", 2, 200, officers(3)), response(15, "officers", "6", 3, 404, "{}"),
    ], PAGES_DDL)


def test_coverage_tells_complete_answers_from_gaps(spark):
    keys = [("gb", str(i)) for i in range(1, 7)] + [("gb", "7"), (None, "1"), ("gb", None)]
    requests = spark.createDataFrame([("requests", i + 1, *k) for i, k in enumerate(keys)], "source string, request_id long, jurisdiction string, number string")
    got = {r["request_id"]: tuple(r)[2:] for r in coverage.dossier_coverage(requests, responses(spark)).collect()}
    assert got == {
        1: (True, 2, True, False, "full"), 2: (True, 2, False, False, "partial"), 3: (False, 1, True, False, "none"), 4: (False, 0, False, False, "none"),
        5: (False, 0, False, True, "none"), 6: (True, 1, False, False, "partial"), 7: (False, 0, False, False, "none"),
        8: (False, 0, False, False, "none"), 9: (False, 0, False, False, "none"),
    }


def test_only_missing_pages_are_queued(spark):
    wanted = spark.createDataFrame([("gb", str(i)) for i in range(1, 8)], "jurisdiction string, number string")
    got = sorted(tuple(r)[1:] for r in coverage.fetch_queue(wanted, responses(spark)).collect())
    assert got == [
        ("2", "officers", 2, 3), ("2", "officers", 5, 5), ("3", "company", 1, 1), ("5", "company", 1, 1), ("5", "officers", 1, 1),
        ("6", "officers", 1, 1), ("7", "company", 1, 1), ("7", "officers", 1, 1),
    ]


def test_officers_are_linked_to_the_only_company_of_their_name(spark):
    companies = [
        ("1", "gb", "Alder  Mills Ltd", "Old Alder|Shared", "c1", 2), ("1", "GB", "ALDER MILLS LTD", None, "c2", 2),
        ("2", "gb", "Birch", "shared ", "c1", 3), ("3", "gb", " ", None, "c1", 4), ("4", "gb", "Café", None, "c1", 5),
    ]
    table = spark.createDataFrame(companies, "company_number string, jurisdiction_code string, name string, previous_names string, file_name string, line_no long")
    names = [" alder mills ltd", "old  ALDER", "Shared", "Cafe", None, "Birch"]
    rows = [(f"o{i}", "9", "gb", name, "Company", "o1", i) for i, name in enumerate(names)]
    rows += [("o5", "9", "gb", "Old Alder", "company", "o2", 1), ("p", "9", "gb", "Birch", "Person", "o1", 9)]
    officers_table = spark.createDataFrame(rows, "id string, company_number string, jurisdiction_code string, full_name string, officer_type string, file_name string, line_no long")
    found = linked_officers(canonical_officers(officers_table), canonical_companies(table)).collect()
    link = lambda number: f"{PREFIX}-gb-{number}"
    assert {r["record_id"]: tuple(r)[1:] for r in found} == {
        f"{PREFIX}-gb-o0": ("alder mills ltd", 1, link(1)), f"{PREFIX}-gb-o1": ("old  ALDER", 1, link(1)), f"{PREFIX}-gb-o2": ("Shared", 2, None),
        f"{PREFIX}-gb-o3": ("Cafe", 0, None), f"{PREFIX}-gb-o4": (None, 0, None), f"{PREFIX}-gb-o5": ("Birch", 1, link(2)),
    }
