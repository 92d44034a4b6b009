"""Invariants of the registered jobs over the smallest generated tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from ownership_spark.plans.publish import Publication


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def test_rejected_and_accepted_partition_the_tables(spark, folder):
    pub = Publication.from_folder(spark, folder)
    raw = spark.read.parquet(os.path.join(folder, "companies.parquet")).select("file_name", "line_no").distinct()
    rejected = pub.rejected.where(F.col("source") == "companies").count()
    assert rejected + pub.companies.count() == raw.count()
