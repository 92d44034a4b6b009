"""1-based position of each row within its group, in a given order, without a per-group task.

A window partitioned by the group puts every row of a group in one task, so
a group holding a third of all rows would run alone.  Instead the rows are
sorted globally (range partitioning splits a large group across tasks),
each task's rows are numbered in sort order, and a small table of per-task,
per-group counts turns those numbers into positions within the group.  The
numbered rows are written once and read for both, since a sort that ran again
could cut the tasks elsewhere.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownership_spark.session import written



def ordinal_within(df: DataFrame, group: list[str], order: list[Column | str], out: str = "rank") -> DataFrame:
    """Adds ``out``: the row's 1-based position within ``group`` by ``order`` (ties broken by sort order)."""
    rows = df.orderBy(*[F.col(g) for g in group], *order).withColumn("_mid", F.monotonically_increasing_id())
    rows = written(rows, "ordered").withColumn("_part", F.shiftright("_mid", 33))
    spans = rows.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    joined = rows.join(spans.select(*group, "_part", "_before", "_first"), [*group, "_part"])
    return joined.withColumn(out, (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int")).drop(
        "_part", "_mid", "_before", "_first"
    )
