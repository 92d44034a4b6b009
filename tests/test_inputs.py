"""Ranks over many tasks, file profiles and malformed API responses."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from ownership_spark.operators.ingest import source_rows
from ownership_spark.operators.ordinal import ordinal_within
from ownership_spark.sources.csv_files import profile_files, scan_csv


def test_ranks_cover_every_row_of_many_tasks(spark):
    rows = spark.range(0, 1_200_000, 1, 12).select(F.when(F.col("id") % 3 > 0, 0).otherwise(F.col("id") % 7).alias("g"), F.xxhash64("id").alias("v"))
    ranked = ordinal_within(rows, ["g"], ["v"])
    expected = F.row_number().over(Window.partitionBy("g").orderBy("v"))
    assert ranked.withColumn("e", expected).agg(F.count(F.lit(1)), F.count_if(F.col("rank") == F.col("e"))).first() == (1_200_000, 1_200_000)


def test_copies_are_removed_without_moving_other_rows(spark):
    task = F.spark_partition_id().cast("string")
    rows = spark.range(0, 4000, 1, 4).select(F.lit("a.csv").alias("file_name"), (F.col("id") % 3999).alias("line_no"), task.alias("company_number"), F.lit("x").alias("name"))
    again = [("a.csv", 5, "0", "x"), ("a.csv", 6, "0", "x"), ("a.csv", 6, "0", "y"), (None, 1, "0", "z"), (None, 1, "0", "z")]
    again = spark.createDataFrame(again, "file_name string, line_no long, company_number string, name string")
    got = source_rows(rows.union(again), "companies").withColumn("task", task).collect()
    assert len(got) == 4000 + 2  # lines 0 and 6 have two texts each, and the rows without a file name are equal
    assert all(r["task"] == r["company_number"] for r in got if r["file_name"] and r["line_no"] not in (0, 5, 6))


def test_rows_that_only_share_their_line_number_stay_in_place(spark):
    task = F.spark_partition_id().cast("string")
    rows = spark.range(0, 4000, 1, 4).select(F.lit("a.csv").alias("file_name"), (F.col("id") % 10).alias("line_no"), task.alias("company_number"), F.col("id").cast("string").alias("name"))
    got = source_rows(rows, "companies").withColumn("task", task).collect()
    assert len(got) == 4000 and all(r["task"] == r["company_number"] for r in got)


def test_more_copies_than_a_join_broadcasts_move_no_other_row(spark):
    task = F.spark_partition_id().cast("string")
    rows = spark.range(0, 4000, 1, 4).select(F.lit("a.csv").alias("file_name"), F.col("id").alias("line_no"), task.alias("company_number"), F.lit("x").alias("name"))
    copies = rows.where("line_no % 10 = 0")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100")
    try:
        got = source_rows(rows.union(copies), "companies").withColumn("task", task).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r["line_no"] for r in got) == list(range(4000))
    assert sum(r["task"] != r["company_number"] for r in got if r["line_no"] % 10) < 10


def test_lines_are_numbered_without_moving_them(spark, tmp_path, capsys):
    (tmp_path / "a.csv").write_text("name\nOne\nTwo\n")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = scan_csv(spark, str(tmp_path))
        rows.explain()
        assert [(r["line_no"], r["name"]) for r in rows.orderBy("line_no").collect()] == [(2, "One"), (3, "Two")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "SortMergeJoin" not in capsys.readouterr().out


def test_profile_tells_latin_1_from_utf_8(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes("name;town\nZoë;Århus\n".encode("latin-1"))
    (tmp_path / "b.csv").write_bytes("name,town\nZoë,�\n".encode())
    got = {r["file_path"][-5:]: (r["encoding"], r["delimiter"]) for r in profile_files(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")]).collect()}
    assert got == {"a.csv": ("latin-1", ";"), "b.csv": ("utf-8", ",")}
