"""How companies are connected to companies under investigation.

The search spreads from all companies under investigation at once, one
relationship at a time.  A record keeps only where its shortest chain goes on,
so records hold no lists while the search runs; the chains wanted are put
together afterwards, from their far ends inward.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.config import FIXED_CONFIG
from ownership_spark.functions.ids import company_key
from ownership_spark.functions.text import is_blank
from ownership_spark.plans.publish import Publication
from ownership_spark.plans.search import graph_edges, requests_of
from ownership_spark.session import written
from ownership_spark.sources.tables import read_table


def shortest_chains(edges: DataFrame, starts: DataFrame, targets: DataFrame) -> DataFrame:
    """``record_id, path``: the shortest chain from each start to any target, both ends included.

    ``edges`` holds every link in both directions as ``a, b``; the other two
    tables hold ``record_id``.  Among equally short chains the one whose path
    comes first counts, compared item by item.  A start that is a target is a
    chain by itself; one that no chain connects to a target has no row.
    """
    edges = written(edges.select("a", "b"), "links")
    starts = written(starts.select("record_id").distinct(), "starts")
    levels = [written(targets.select("record_id", F.lit(None).cast("string").alias("next")).distinct(), "reached")]
    while not levels[-1].isEmpty():
        # Chains from equally distant neighbours differ in their first item, so the least neighbour has the first chain.
        further = edges.join(levels[-1].select(F.col("record_id").alias("a")), "a").groupBy(F.col("b").alias("record_id")).agg(F.min("a").alias("next"))
        # A link joins records whose distances differ by one at most: what is further back can't come up again.
        known = reduce(DataFrame.unionByName, levels[-2:])
        levels.append(written(further.join(known, "record_id", "left_anti"), "reached"))

    under_way = None
    for level in reversed(levels[1:]):
        here = starts.join(level, "record_id").select("record_id", F.array("record_id").alias("path"), "next")
        if under_way is not None:
            onward = level.select(F.col("record_id").alias("next"), F.col("next").alias("then"))
            here = here.unionByName(under_way.join(onward, "next").select("record_id", F.array_append("path", F.col("next")).alias("path"), F.col("then").alias("next")))
        under_way = here if level is levels[-1] else written(here, "chains")
    arrived = [starts.join(levels[0], "record_id", "left_semi").select("record_id", F.array("record_id").alias("path"))]
    if under_way is not None:
        arrived.append(under_way.select("record_id", F.array_append("path", F.col("next")).alias("path")))
    return reduce(DataFrame.unionByName, arrived)


def exposure_chains(spark: SparkSession, folder: str) -> DataFrame:
    """For each company looked up, the shortest chain of relationships to a company that a network request names."""
    def keyed(rows: DataFrame) -> DataFrame:
        known = rows.where(~is_blank("jurisdiction_code") & ~is_blank("company_number"))
        return known.withColumn("record_id", company_key(FIXED_CONFIG, F.col("jurisdiction_code"), F.col("company_number")))

    lookups = keyed(read_table(spark, folder, "company_lookups")).select("lookup_id", "record_id")
    edges = graph_edges(Publication.from_folder(spark, folder, ("officers", "relationships")))
    chains = shortest_chains(edges, lookups, keyed(requests_of(spark, folder, "network")))
    return lookups.join(chains, "record_id", "left").select(
        "lookup_id", "record_id", F.element_at("path", -1).alias("target"), (F.size("path") - 1).cast("int").alias("hops"), "path"
    )
