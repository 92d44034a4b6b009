"""Small fixed tables as local relations.

A local relation is held in the plan itself and its size is known to
Catalyst, so joins to it are broadcast without a job to collect it first.
Rows go through Arrow when the session enables it, which is much faster
than parsing an inline ``VALUES`` list for tables of thousands of rows.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd

from pyspark.sql import DataFrame, SparkSession


def _literal(v) -> str:
    if v is None:
        return "NULL"
    if isinstance(v, bool):
        return "TRUE" if v else "FALSE"
    if isinstance(v, (int, float)):
        return repr(v)
    s = str(v).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{s}'"


def local_table(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """A DataFrame of ``rows`` with schema ``ddl`` (``"a string, b int"``)."""
    fields = [f.strip().split() for f in ddl.split(",")]
    names = [f[0] for f in fields]
    rows = list(rows)
    if not rows:
        return spark.createDataFrame([], ddl)
    if spark.conf.get("spark.sql.execution.arrow.pyspark.enabled", "false") == "true":
        return spark.createDataFrame(pd.DataFrame(rows, columns=names), ddl)
    values = ", ".join("(" + ", ".join(_literal(v) for v in r) + ")" for r in rows)
    casts = ", ".join(f"CAST({n} AS {t}) AS {n}" for n, t in fields)
    return spark.sql(f"SELECT {casts} FROM VALUES {values} AS t({', '.join(names)})")
