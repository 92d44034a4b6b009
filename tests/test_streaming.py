"""Streams of deliveries and API responses that are stopped, restarted and replayed, against one publication of everything.

The companies, people and responses are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from test_publish import companies, officers, relationships
from ownership_spark.streaming import api


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


@pytest.fixture(scope="module")
def tables(spark):
    """Relationship lines arrive a month before the company that they name, so a stub comes first."""
    later = companies(spark).withColumn("file_name", F.replace("file_name", F.lit("20230101"), F.lit("20230202")))
    return {"companies": later, "officers": officers(spark), "relationships": relationships(spark)}


@pytest.fixture(scope="module")
def deliveries(tables):
    named = [table.withColumn("source", F.lit(name)) for name, table in tables.items()]
    return named[0].unionByName(named[1], allowMissingColumns=True).unionByName(named[2], allowMissingColumns=True)


def test_repeated_responses_are_published_once(spark, tmp_path):
    company = json.dumps({"results": {"company": {"name": "Harrow Glass", "company_number": "07310042", "jurisdiction_code": "gb"}}})
    person = {"id": 5, "name": "Ivor Penhale", "position": "Director"}
    people = json.dumps({"results": {"officers": [{"officer": person}]}})
    address = "https://register.example/companies/gb/07310042"
    ddl = (
        "fetch_id long, endpoint string, request_url string, request_jurisdiction_code string, request_company_number string, "
        "query string, page int, fetched_at timestamp, http_status int, body string"
    )
    responses = [("company", address, 200, company), ("company", address, 200, company), ("officers", f"{address}/officers", 200, people),
                 ("company", address, 200, company), ("officers", f"{address}/officers", 503, "{}"), ("officers", f"{address}/officers", 200, people)]
    start = datetime(2024, 1, 1)
    pages = [(i, end, url, "gb", "07310042", None, 1, start + timedelta(hours=i), status, body) for i, (end, url, status, body) in enumerate(responses)]
    arrived, out, checkpoint = (str(tmp_path / name) for name in ("arrived", "out", "checkpoint"))
    for some in (pages[:2], pages[2:]):
        spark.createDataFrame(some, ddl).write.mode("append").parquet(arrived)
        api.start(spark, arrived, spark.createDataFrame([], ddl).schema, out, checkpoint).awaitTermination()
    assert [r[0] for r in rows(api.statements(spark, out), "record_type")] == ["entity", "person", "relationship"]
    assert [r[0] for r in rows(api.errors(spark, out), "fetch_id")] == [4]
