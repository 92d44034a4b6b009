"""Removal of nulls and empty containers at every depth of a nested column.

Statements share one wide schema, so most fields of any one statement are
null.  Pruning walks the schema: each struct keeps its non-null pruned
fields, each array its non-null pruned items, and a struct or array left
empty becomes null in turn.  ``to_json`` then leaves out the null fields.
``''``, ``false`` and ``0`` are values and stay.  Everything is a column
expression, so pruning runs inside the task that builds the statement.  The
expressions are written as SQL text, which Spark takes in one call; built field
by field they would take seconds to plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _left(c: str, dt: T.DataType, depth: int = 0) -> str:
    """SQL that tells whether pruning leaves anything of ``c``; never null."""
    if isinstance(dt, T.StructType):
        return "(" + " OR ".join(["false", *(_left(f"{c}.`{f.name}`", f.dataType, depth) for f in dt.fields)]) + ")"
    if isinstance(dt, T.ArrayType):
        return f"coalesce(exists({c}, item{depth} -> {_left(f'item{depth}', dt.elementType, depth + 1)}), false)"
    return f"{c} IS NOT NULL"


def _value(c: str, dt: T.DataType, depth: int = 0) -> str:
    """SQL for the pruned value of ``c``, null when nothing is left."""
    if isinstance(dt, T.StructType):
        fields = ", ".join(f"{_value(f'{c}.`{f.name}`', f.dataType, depth)} AS `{f.name}`" for f in dt.fields)
        return f"if({_left(c, dt, depth)}, struct({fields}), null)"
    if isinstance(dt, T.ArrayType):
        item = f"item{depth}"
        kept = f"filter({c}, {item} -> {_left(item, dt.elementType, depth + 1)})"
        return f"if({_left(c, dt, depth)}, transform({kept}, {item} -> {_value(item, dt.elementType, depth + 1)}), null)"
    return c


def _removed(c: str, dt: T.DataType, depth: int = 0) -> str:
    """SQL for the number of paths that ``c`` loses: every one inside it, and itself when nothing is left."""
    if isinstance(dt, T.StructType):
        inside = " + ".join(["0", *(_removed(f"{c}.`{f.name}`", f.dataType, depth) for f in dt.fields)])
    elif isinstance(dt, T.ArrayType):
        inside = f"aggregate({c}, 0, (sum{depth}, item{depth}) -> sum{depth} + {_removed(f'item{depth}', dt.elementType, depth + 1)})"
    else:
        return f"int({c} IS NULL)"
    return f"if({c} IS NULL, 1, {inside} + int(NOT {_left(c, dt, depth)}))"


def pruned_column(df: DataFrame, column: str) -> tuple[Column, Column]:
    """The pruned value of a struct column and the number of paths removed inside it."""
    dt, c = df.schema[column].dataType, f"`{column}`"
    return F.expr(_value(c, dt)), F.expr(f"{_removed(c, dt)} - int(NOT {_left(c, dt)})")


def prune_json(df: DataFrame, column: str) -> DataFrame:
    """Adds ``json`` (the pruned struct as JSON text) and ``empty_paths`` (paths removed)."""
    value, removed = pruned_column(df, column)
    return df.withColumn("_pruned", value).select(
        "*", F.coalesce(F.to_json("_pruned"), F.lit("{}")).alias("json"), removed.cast("long").alias("empty_paths")
    ).drop("_pruned")
