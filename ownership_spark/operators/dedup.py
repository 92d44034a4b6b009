"""First-seen deduplication of entity and person statements.

The first candidate per ``record_id`` in ``(phase, file_name, line_no, slot)``
order wins whole.  It is computed as a grouped ``min`` over a struct whose
leading fields are the order key, so each map task reduces its candidates to
one per record before the shuffle: a record id held by a third of all rows
(a professional nominee, a holding group) costs one row per task, not one
task holding all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = ("phase", "file_name", "line_no", "slot")


def first_seen(candidates: DataFrame, count_col: str | None = None) -> DataFrame:
    """One row per ``record_id``: the whole first candidate, optionally with the candidate count."""
    payload = [c for c in candidates.columns if c not in ORDER and c != "record_id"]
    aggs = [F.min(F.struct(*ORDER, *payload)).alias("_w")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = candidates.groupBy("record_id").agg(*aggs)
    cols = [F.col(f"_w.{c}").alias(c) for c in ORDER] + [F.col(f"_w.{c}").alias(c) for c in payload]
    extra = [F.col(count_col)] if count_col else []
    return out.select("record_id", *cols, *extra).select(*candidates.columns, *extra)


def first_seen_keys(candidates: DataFrame) -> DataFrame:
    """Narrow form: ``record_id``, record type, winner order key and number of candidates."""
    out = candidates.groupBy("record_id").agg(
        F.min(F.struct(*ORDER, "record_type")).alias("_w"), F.count(F.lit(1)).alias("candidates")
    )
    return out.select(
        "record_id", F.col("_w.record_type").alias("record_type"),
        *[F.col(f"_w.{c}").alias(c) for c in ORDER], "candidates",
    )
