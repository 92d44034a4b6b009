"""Ownership and companies over time: interests on a date, unbroken periods, and published changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownership_spark.config import FIXED_CONFIG
from ownership_spark.functions.dates import first_day, last_day
from ownership_spark.functions.ids import statement_id
from ownership_spark.operators.prune import prune_json
from ownership_spark.operators.statements import company_frame, nested_statement
from ownership_spark.plans.parts import company_statement_columns
from ownership_spark.plans.publish import Publication
from ownership_spark.plans.sinks import write_json_lines
from ownership_spark.session import scratch_path, written
from ownership_spark.sources.tables import delivery_date

DEFAULT_DATE = "2020-01-01"
HOLDING = ["subject", "interested_party", "interest_type"]
# Day numbers that stand for an open start and an open end.
_EVER, _FOREVER = -(1 << 30), 1 << 30


def in_force(start: Column, end: Column, date: str) -> Column:
    """Whether an interest is in force on a day: neither starts later nor ends earlier.

    Dates of month or year precision are compared with the day's month or
    year; a missing date excludes nothing.
    """
    on = lambda d: F.substring(F.lit(date), F.lit(1), F.length(d))
    return ~F.coalesce(start > on(start), F.lit(False)) & ~F.coalesce(end < on(end), F.lit(False))


def with_party_names(holdings: DataFrame, parties: DataFrame) -> DataFrame:
    """Adds ``subject_name`` and ``party_name``, the published names of both parties; null without a statement."""
    for end, name in (("subject", "subject_name"), ("interested_party", "party_name")):
        holdings = holdings.join(parties.select(F.col("record_id").alias(end), F.col("name").alias(name)), end, "left")
    return holdings


def interests_on_date(spark: SparkSession, folder: str, date: str = DEFAULT_DATE) -> DataFrame:
    """Who held which interest in each company on a date, the largest share stated, and how many filings say so."""
    pub = Publication.from_folder(spark, folder)
    held = pub.interests.where(in_force(F.col("start_date"), F.col("end_date"), date))
    held = held.groupBy(*HOLDING).agg(F.max("share").alias("max_share"), F.count(F.lit(1)).alias("interests"))
    return with_party_names(held, pub.parties).select(*HOLDING, "subject_name", "party_name", "max_share", "interests")


def merged_periods(interests: DataFrame) -> DataFrame:
    """Periods without a gap: ``HOLDING, valid_from, valid_to, interests`` of interests with ``start_date`` and ``end_date``.

    An interest runs from the first day that its start allows to the last that
    its end allows.  Missing and unreal dates and ends in the year 9999 are
    open; interests that end before they start are left out.  Equal spans are
    counted first, so one holding filed over and over stays small.
    """
    start = F.coalesce(F.unix_date(first_day(F.col("start_date"))), F.lit(_EVER))
    end = F.when(F.col("end_date") < "9999", F.unix_date(last_day(F.col("end_date"))))
    spans = interests.select(*HOLDING, start.alias("a"), F.coalesce(end, F.lit(_FOREVER)).alias("b")).where("a <= b")
    spans = spans.groupBy(*HOLDING, "a", "b").agg(F.count(F.lit(1)).alias("n"))
    order = Window.partitionBy(*HOLDING).orderBy("a", "b")
    before = F.max("b").over(order.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("new", F.when(F.col("a") <= before + 1, 0).otherwise(1)).withColumn("period", F.sum("new").over(order))
    periods = spans.groupBy(*HOLDING, "period").agg(F.min("a").alias("a"), F.max("b").alias("b"), F.sum("n").alias("interests"))
    day = lambda c, open_: F.when(F.col(c) != open_, F.date_from_unix_date(c))
    return periods.select(*HOLDING, day("a", _EVER).alias("valid_from"), day("b", _FOREVER).alias("valid_to"), "interests")


def ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Who held which interest in each company from when to when, overlapping and adjoining filings merged."""
    pub = Publication.from_folder(spark, folder)
    periods = with_party_names(merged_periods(pub.interests), pub.parties)
    return periods.select(*HOLDING, "subject_name", "party_name", "valid_from", "valid_to", "interests")


# Columns that tell where a version comes from, not what it says.
_ORIGIN = ("file_name", "line_no", "statement_id", "source_url")


def company_changes(rows: DataFrame) -> DataFrame:
    """The versions of each company that differ from the one before, with ``statement_date, record_status, changed``.

    ``rows`` are company rows (``operators.statements.company_rows``).  The last
    row of a delivery date is that date's version.  ``changed`` names the
    columns of the company's statement that differ, in order; it is empty for
    the first version.  All columns of the rows stay.
    """
    said = {name: c for name, c in company_statement_columns().items() if name not in _ORIGIN}
    day = delivery_date()
    date = F.concat_ws("-", F.substring(day, 1, 4), F.substring(day, 5, 2), F.substring(day, 7, 2))
    versions = rows.select("record_id", date.alias("statement_date"), F.struct("file_name", "line_no", F.struct("*").alias("row"), F.struct(*[c.alias(n) for n, c in said.items()]).alias("said")).alias("v"))
    versions = versions.groupBy("record_id", "statement_date").agg(F.max("v").alias("v"))
    former = F.lag("v.said").over(Window.partitionBy("record_id").orderBy("statement_date"))
    versions = versions.withColumn("former", former)
    differ = [F.when(~F.col(f"v.said.{c}").eqNullSafe(F.col(f"former.{c}")), F.lit(c)) for c in sorted(said)]
    changed = F.when(F.col("former").isNull(), F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differ)))
    status = F.when(F.col("former").isNull(), F.lit("new")).otherwise(F.lit("updated"))
    versions = versions.select("v.row.*", "statement_date", status.alias("record_status"), changed.alias("changed"))
    return versions.where((F.col("record_status") == "new") | (F.size("changed") > 0))


def publish_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Each company's first statement and an updated one for every later change, written as JSON lines and listed."""
    changes = company_changes(Publication.from_folder(spark, folder, ("companies",)).company_rows)
    key = statement_id(FIXED_CONFIG, F.col("record_id"), F.col("statement_date"), F.col("record_status"))
    changes = written(changes.withColumn("statement_id", key), "company-changes")
    # A statement's frame carries no dates of its own: the change's follow by its id, which no other change has.
    stamped = company_frame(changes).join(changes.select("statement_id", "statement_date", "record_status"), "statement_id")
    statement = nested_statement(FIXED_CONFIG).withField("statementDate", F.col("statement_date")).withField("recordStatus", F.col("record_status"))
    write_json_lines(prune_json(stamped.select(statement.alias("statement")), "statement"), scratch_path(spark, "company-updates"))
    return changes.select("record_id", "statement_date", "record_status", "statement_id", "name", "changed")
