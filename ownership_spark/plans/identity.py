"""Officer identity resolution learned from the rows that carry a person identifier.

Officer rows without ``person_uid`` get a company-scoped person id, so one
person serving several companies appears several times.  Rows that do carry
``person_uid`` show which rows denote the same person; they are used to
choose a blocking rule (which fields must agree), and the rule then groups
the rows without one.

Scoring never lists pairs.  For a rule, the pairs it would link are
``n(n-1)/2`` per block, and the correct ones ``m(m-1)/2`` per block and
identifier, so precision and recall come from grouped counts; a block
holding a third of all rows costs no more than any other group.  Labelled
rows are split by a hash of the identifier into training rows (to choose
the rule) and held-out rows (to report its accuracy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.plans.publish import Publication

HOLD_OUT_PERCENT = 30


def _name_key(c: Column) -> Column:
    """Lower-cased name with punctuation and repeated spaces removed."""
    return F.trim(F.regexp_replace(F.regexp_replace(F.lower(c), r"[^\p{L}\p{N}]+", " "), r"\s+", " "))


def blocking_rules() -> dict[str, list[str]]:
    """Candidate rules: the fields two rows must share to be taken as one person."""
    return {
        "name": ["_name"],
        "name_birth": ["_name", "_birth"],
        "name_birth_nationality": ["_name", "_birth", "_nat"],
    }


def _pairs(n: Column) -> Column:
    return (n * (n - 1) / 2).cast("double")


def _score(rows: DataFrame, fields: list[str]) -> DataFrame:
    """One row: linked pairs, correct linked pairs and all true pairs of a rule over labelled rows."""
    block = F.concat_ws("\u0001", *[F.coalesce(F.col(f), F.lit("")) for f in fields]).alias("_block")
    b = rows.select(block, "person_uid")
    linked = b.groupBy("_block").agg(F.count(F.lit(1)).alias("n")).agg(F.sum(_pairs(F.col("n"))).alias("linked"))
    correct = b.groupBy("_block", "person_uid").agg(F.count(F.lit(1)).alias("m")).agg(
        F.sum(_pairs(F.col("m"))).alias("correct")
    )
    true = b.groupBy("person_uid").agg(F.count(F.lit(1)).alias("k")).agg(F.sum(_pairs(F.col("k"))).alias("true"))
    return linked.crossJoin(correct).crossJoin(true)


def officer_identity_resolution(spark: SparkSession, folder: str) -> DataFrame:
    """For each officer row without a person identifier: the person it is resolved to, and the rule's accuracy."""
    rows = Publication.from_folder(spark, folder, ("officers",)).officer_rows.where(F.col("branch") == "person")
    rows = rows.select(
        "file_name", "line_no", F.col("party_record_id").alias("record_id"), "person_uid",
        _name_key(F.col("full_name")).alias("_name"), F.col("birth_date_coarse").alias("_birth"),
        F.get(F.col("nationality_codes"), 0).alias("_nat"),
    )
    # A row without a name can't be matched: it stays a person of its own.
    rows = rows.withColumn("_name", F.when(F.col("_name") != "", F.col("_name")).otherwise(F.concat_ws("\u0002", F.lit(""), "file_name", "line_no")))
    labelled = rows.where(F.col("person_uid").isNotNull())
    held_out = (F.abs(F.xxhash64("person_uid")) % 100) < HOLD_OUT_PERCENT
    train, test = labelled.where(~held_out), labelled.where(held_out)
    scores = []
    for name, fields in blocking_rules().items():
        s = _score(train, fields).first()
        precision = s["correct"] / s["linked"] if s["linked"] else 0.0
        recall = s["correct"] / s["true"] if s["true"] else 0.0
        f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
        scores.append((f1, name))
    best = max(scores)[1]
    fields = blocking_rules()[best]
    t = _score(test, fields).first()
    precision = t["correct"] / t["linked"] if t["linked"] else None
    recall = t["correct"] / t["true"] if t["true"] else None
    block = F.concat_ws("\u0001", *[F.coalesce(F.col(f), F.lit("")) for f in fields])
    keyed = rows.withColumn("_block", block)
    majority = (
        keyed.where(F.col("person_uid").isNotNull()).groupBy("_block", "person_uid").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("_block").agg(F.max(F.struct("n", "person_uid")).alias("w"))
        .select("_block", F.col("w.person_uid").alias("matched_person_uid"))
    )
    sizes = keyed.groupBy("_block").agg(F.count(F.lit(1)).alias("group_rows"))
    unlabelled = keyed.where(F.col("person_uid").isNull())
    out = unlabelled.join(sizes, "_block").join(majority, "_block", "left")
    return out.select(
        "file_name", "line_no", "record_id",
        F.concat(F.lit("resolved-"), F.sha2("_block", 256)).alias("resolved_id"),
        "matched_person_uid", "group_rows", F.lit(best).alias("rule"),
        F.lit(precision).cast("double").alias("held_out_precision"),
        F.lit(recall).cast("double").alias("held_out_recall"),
    )
