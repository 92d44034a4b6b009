"""Reading delivered CSV export files: line numbers, stripped values, and each file by its own format.

Spark's CSV reader parses the files in parallel splits.  Line numbers are
restored without a per-file window: each split's rows are numbered in order,
and a small table of per-split row counts gives every split its offset in
its file.

Files of one drop may differ in encoding, delimiter and header.  A first pass
over the lines finds the format of each file; files that share one are read
together.  Only a file with a line break inside quotes has to be read as a
whole by one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownership_spark.functions.text import clean

DELIMITERS = (",", ";", "|", "\t")


def with_line_numbers(df: DataFrame, first_line: int) -> DataFrame:
    """Adds ``file_path`` and ``line_no`` (``first_line`` for the first row of each file) to a file scan.

    Spark names files by URL; ``file_path`` holds the plain path, which its readers take.
    """
    path = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
    rows = df.select(
        "*", path.alias("file_path"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    spans = rows.groupBy("file_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    # One row per split, which Spark plans on the driver anyway; without the hint it would shuffle the lines.
    out = rows.join(F.broadcast(spans.drop("_n")), ["file_path", "_block"])
    line = F.col("_before") + F.col("_mid") - F.col("_first") + first_line
    return out.withColumn("line_no", line.cast("long")).drop("_block", "_mid", "_first", "_before")


def scan_csv(
    spark: SparkSession, paths: list[str] | str, sep: str = ",", encoding: str = "utf-8", multiline: bool = False
) -> DataFrame:
    """CSV files with one header as strings: stripped header names and values, empty cells null, surplus cells dropped.

    Doubled quotes escape a quote.  Adds ``file_path`` and ``line_no`` (the
    header is line 1).  ``multiline`` allows line breaks inside quotes; such
    a record counts as one line.
    """
    df = (
        spark.read.option("header", True).option("sep", sep).option("encoding", encoding).option("multiLine", multiline)
        .option("quote", '"').option("escape", '"').option("mode", "PERMISSIVE").csv(paths)
    )
    df = df.toDF(*[c.strip() for c in df.columns])
    df = with_line_numbers(df, 2)
    values = [clean(F.col(f"`{c}`")).alias(c) for c in df.columns if c not in ("file_path", "line_no")]
    return df.select("file_path", "line_no", *values)


def _occurrences(text: str, mark: str) -> Column:
    """How often a one-byte character occurs; counts bytes, since the text may be in any encoding."""
    return F.octet_length(text) - F.octet_length(F.replace(F.col(text), F.lit(mark), F.lit("")))


def profile_files(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """The format of each file: ``file_path, encoding, delimiter, header, multiline``.

    ``encoding`` is 'utf-8' when every byte sequence decodes, else 'latin-1'.
    ``delimiter`` is the one that the header line holds most often, ``header``
    a checksum of that line.  ``multiline`` tells whether a quote is still
    open at the end of a line.
    """
    lines = with_line_numbers(spark.read.text(paths), 1)
    whole = lines.groupBy("file_path").agg(
        F.bool_and(F.is_valid_utf8("value")).alias("_utf8"), F.bool_or(_occurrences("value", '"') % 2 == 1).alias("multiline")
    )
    counts = F.array(*[_occurrences("value", d) for d in DELIMITERS])
    first = F.array_position(counts, F.array_max(counts)).cast("int")
    headers = lines.where(F.col("line_no") == 1).select(
        "file_path", F.element_at(F.array(*map(F.lit, DELIMITERS)), first).alias("delimiter"), F.sha2("value", 256).alias("header")
    )
    encoding = F.when(F.col("_utf8"), F.lit("utf-8")).otherwise(F.lit("latin-1"))
    return headers.join(whole, "file_path").select("file_path", encoding.alias("encoding"), "delimiter", "header", "multiline")


def scan_profiled(spark: SparkSession, paths: list[str] | str, value_columns: list[str] | None = None) -> DataFrame:
    """Scans a mixed drop of files, each by its own encoding, delimiter and header.

    Returns ``file_path, line_no, encoding, delimiter`` and ``value_columns``,
    or every column that some header names; a column that a file lacks is
    null.  Files of one format are one parallel scan.  Only their paths, which
    Spark lists on the driver anyway, are collected.
    """
    form = ["encoding", "delimiter", "header", "multiline"]
    groups = profile_files(spark, paths).groupBy(*form).agg(F.sort_array(F.collect_list("file_path")).alias("files")).collect()
    out = spark.createDataFrame([], "file_path string, line_no long, encoding string, delimiter string")
    scans = []
    for g in sorted(groups, key=lambda g: g["files"]):
        rows = scan_csv(spark, g["files"], g["delimiter"], "ISO-8859-1" if g["encoding"] == "latin-1" else "UTF-8", g["multiline"])
        scans.append(rows.withColumns({"encoding": F.lit(g["encoding"]), "delimiter": F.lit(g["delimiter"])}))
    if scans:
        out = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)
    if value_columns is None:
        return out
    values = [F.col(f"`{c}`") if c in out.columns else F.lit(None).cast("string").alias(c) for c in value_columns]
    return out.select("file_path", "line_no", "encoding", "delimiter", *values)


def read_exports(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """Delivered files of one export table as raw rows: ``file_name``, ``line_no`` and the columns of all headers."""
    rows = scan_profiled(spark, paths).drop("encoding", "delimiter")
    return rows.withColumn("file_name", F.element_at(F.split("file_path", "/"), -1)).drop("file_path")
