"""Sets of numbers as bits, to find rows of a large table without moving the table.

A set takes one row for every 64 neighbouring numbers that hold a member, so
that row numbers cost about a bit each.  Spark sends the set to the rows; only
beyond ``BROADCAST_ROWS``, half a billion neighbouring numbers, are the rows
moved to the set instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownership_spark.session import written

BROADCAST_ROWS = 1 << 23
# Hashes cut to this many values fill a bitmap of bounded size; rows that meet in it by chance are compared in vain.
HASHES = 1 << 26


def bitmap(numbers: DataFrame, name: str) -> DataFrame:
    """The set of the non-null longs in column ``number``, written once: ``_word, _bits``."""
    word, bit = F.shiftright("number", 6).alias("_word"), F.expr("shiftleft(1L, int(number & 63))")
    bits = written(numbers.groupBy(word).agg(F.bit_or(bit).alias("_bits")), name)
    return F.broadcast(bits) if bits.count() <= BROADCAST_ROWS else bits


def with_membership(rows: DataFrame, number: Column, members: DataFrame, out: str) -> DataFrame:
    """Adds the boolean ``out``: whether ``number`` is in the set ``members`` (see ``bitmap``)."""
    rows = rows.withColumn("_number", number)
    rows = rows.join(members, F.shiftright("_number", 6) == F.col("_word"), "left")
    inside = F.coalesce(F.expr("getbit(_bits, int(_number & 63)) = 1"), F.lit(False))
    return rows.withColumn(out, inside).drop("_number", "_word", "_bits")
