"""Mixing sources to target weights by systematic sampling.

Every document of a source is expected ``target / source_size`` times in the
mix.  The expected copies are summed up along the source, one random offset is
added, and a document is emitted once for each whole number that its stretch
of the sum passes.  The documents stand in order of size, so the words taken
stay close to the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownership_spark.llm.columns import WORD
from ownership_spark.session import written

# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# Words in the mix as a share of the words there are.
MIX_SHARE = 1.5
# No source is taken more often than this on average, and no document more often.
MOST_COPIES = 2
SEED = 17


def _source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: int) -> DataFrame:
    """``source, source_size, target`` from one row per source with its size.

    The targets are the weights times one common level, except that no source
    exceeds ``most`` times its size.  The level is found along the sources in
    the order in which they reach that limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*map(F.lit, weights))
    weighed = sources.withColumn("weight", F.get(cycle, F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
    limit = F.col("source_size") * most
    by_limit = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    at_limit = F.coalesce(F.sum(limit).over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = weighed.withColumn("level", (F.sum("source_size").over(everything) * share - at_limit) / open_weight)
    # A source is at its limit if the level that holds when all before it are at theirs would carry it further.
    full = F.col("level") * F.col("weight") >= limit
    common = F.min(F.when(~full, F.struct(limit / F.col("weight"), "level"))).over(everything)["level"]
    target = F.when(full, limit).otherwise(common * F.col("weight"))
    return levels.select("source", "source_size", target.cast("double").alias("target"))


def copies_in_mix(documents: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = MIX_SHARE, most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """How often each document stands in the mix: ``doc_id, source, size, source_size, target, copies``.

    Sizes are words; a null text has none, and a source without words is left
    out of the mix.  Null is a source of its own, the last.  Every row counts,
    repeated rows too.  The same rows give the same mix again.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = documents.select("doc_id", "source", size.alias("size"))
    # Sorting across tasks and numbering within them ranks a source of any size without gathering it.
    ordered = rows.repartitionByRange("source", "size", "doc_id").sortWithinPartitions("source", "size", "doc_id")
    ordered = written(ordered.withColumn("at", F.monotonically_increasing_id()), "mix-order")
    task = F.shiftright("at", 33)
    spans = ordered.groupBy("source", task.alias("task")).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    spans = written(spans, "mix-spans")
    targets = _source_targets(spans.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, most)
    earlier = Window.partitionBy("source").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    spans = spans.alias("s").join(targets.alias("t"), F.col("s.source").eqNullSafe(F.col("t.source"))).select(F.col("s.source").alias("of"), "task", "first", "before", "source_size", "target")
    placed = ordered.join(spans, F.col("source").eqNullSafe(F.col("of")) & (task == F.col("task")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64(F.col("source"), F.lit(seed)), F.lit(1 << 20)) / float(1 << 20)
    rank = F.col("before") + F.col("at") - F.col("first")
    copies = F.floor((rank + 1) * rate + offset) - F.floor(rank * rate + offset)
    return placed.select("doc_id", "source", "size", "source_size", "target", F.least(copies, F.lit(most)).alias("copies"))


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes from it."""
    return copies_in_mix(documents).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def mixed(documents: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it stands in the mix, with its columns.

    Rows are ranked by what they hold, so the same rows in other partitions give the same mix.
    """
    place = F.struct("doc_id", F.xxhash64("text", "source").alias("hash"), F.monotonically_increasing_id().alias("row"))
    rows = written(documents.select(F.struct(*documents.columns).alias("document"), place.alias("doc_id")), "mix-input")
    copies = copies_in_mix(rows.select("doc_id", "document.source", "document.text")).where("copies > 0").select("doc_id", "copies")
    again = rows.withColumn("row", F.col("doc_id.row")).join(copies.select("copies", "doc_id.row"), "row").select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
    return again.select("document.*")
