"""Connected groups of linked ids, found by joins that shorten all paths at once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownership_spark.session import written


def _linked_to_least(pairs: DataFrame, least_of: str) -> DataFrame:
    """Hangs the ids around each id on the least of them; ``pairs`` holds ``a > b``.

    ``larger`` moves an id's larger neighbours, ``smaller`` its smaller ones
    and itself.  Taking turns, they end with every id linked to the least id
    of its group.
    """
    if least_of == "larger":
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), F.least("a", "least").alias("least"))
        moved = pairs.join(written(least, "least"), F.col("b") == F.col("of")).select("a", F.col("least").alias("b"))
    else:
        least = pairs.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("of"), "least")
        least = written(least, "least")
        moved = pairs.join(least, F.col("a") == F.col("of")).select(F.col("b").alias("a"), F.col("least").alias("b"))
        moved = moved.unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b")))
    return written(moved.where("a > b").distinct(), "links")


def connected(links: DataFrame) -> DataFrame:
    """``id, component`` of every id in the links ``a, b``: the least id that it reaches.  Null ends are ignored."""
    pairs = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    pairs = written(pairs, "links")
    state = lambda df: df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.shiftright(F.xxhash64("a", "b"), 20))).first()
    before, now = None, state(pairs)
    while now != before:
        pairs = _linked_to_least(_linked_to_least(pairs, "larger"), "smaller")
        before, now = now, state(pairs)
    roots = pairs.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return pairs.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
