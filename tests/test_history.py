"""Interests over time and published changes on rows made up here."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from ownership_spark.plans.history import company_changes, in_force, merged_periods
from ownership_spark.plans.publish import Publication


def test_dates_exclude_by_their_own_precision(spark):
    spans = {
        ("2020", None): True, ("2021", None): False, ("2020-06", None): True, ("2020-07", None): False, ("2020-06-15", None): True,
        ("2020-06-16", None): False, (None, "2020"): True, (None, "2019"): False, (None, "2020-06"): True, (None, "2020-05"): False,
        (None, "2020-06-15"): True, (None, "2020-06-14"): False, (None, None): True, ("2020-06-15", "2020-06-15"): True, ("2021", "2019"): False,
    }
    rows = spark.createDataFrame([(*k, v) for k, v in spans.items()], "a string, b string, want boolean")
    assert rows.where(in_force(F.col("a"), F.col("b"), "2020-06-15") != F.col("want")).collect() == []


def test_filings_merge_into_periods_without_gaps(spark):
    filings = {
        "adjoining": [("2020-01", "2020-02"), ("2020-03-01", "2020-04"), ("2020-05-02", "2020")],
        "inside": [("2019", "2021"), ("2020-02", "2020-03"), ("2021-12-31", None)],
        "open": [(None, "2018"), ("2019-01-02", "9999-12-31"), ("2020-15-01", "2017")],
        "backwards": [("2021", "2020")],
        "repeated": [("2020", "2020")] * 3,
    }
    rows = [("c", "p", kind, a, b) for kind, spans in filings.items() for a, b in spans]
    found = merged_periods(spark.createDataFrame(rows, "subject string, interested_party string, interest_type string, start_date string, end_date string"))
    got = sorted((r["interest_type"], r["valid_from"] or date.min, r["valid_to"], r["interests"]) for r in found.collect())
    assert got == [
        ("adjoining", date(2020, 1, 1), date(2020, 4, 30), 2), ("adjoining", date(2020, 5, 2), date(2020, 12, 31), 1),
        ("inside", date(2019, 1, 1), None, 3),
        ("open", date.min, date(2018, 12, 31), 2), ("open", date(2019, 1, 2), None, 1),
        ("repeated", date(2020, 1, 1), date(2020, 12, 31), 3),
    ]


def test_each_change_is_published_once(spark):
    def row(file: str, line: int, name: str, status: str = "x", former: str | None = None):
        return ("01", "GB ", name, status, former, f"companies-{file}.csv", line)

    rows = [
        row("20230101-1", 2, "First"), row("20230101-1", 2, "First"),  # a copy
        row("20230101-2", 2, "Later that day"),
        row("20230201-1", 2, "Later that day", "another status"),  # the status is no part of the statement
        row("20230301-1", 9, "Changed", former="Later that day"), row("20230401-1", 3, "Later that day"),
        row("20230401-1", 2, "not the last line"),
    ]
    table = spark.createDataFrame(rows, "company_number string, jurisdiction_code string, name string, current_status string, previous_names string, file_name string, line_no long")
    changes = company_changes(Publication(spark, companies=table).company_rows)
    got = [tuple(r) for r in changes.orderBy("statement_date").select("statement_date", "record_status", "name", "changed").collect()]
    assert got == [
        ("2023-01-01", "new", "Later that day", []),
        ("2023-03-01", "updated", "Changed", ["alternate_names", "name"]),
        ("2023-04-01", "updated", "Later that day", ["alternate_names", "name"]),
    ]
