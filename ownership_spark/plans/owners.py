"""Who ultimately stands behind a company, and where a trail of owners ends.

A link leads from a company to whoever holds shares or votes in it.  Both jobs
search backward from the ends of the chains, one link at a time for all
companies at once, and write what a step finds before the next one starts.
Something found is never looked at again, so circles end by themselves and
chains may have any length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.functions.classify import BENEFICIAL_TYPES
from ownership_spark.plans.publish import Publication
from ownership_spark.session import written


def owner_links(pub: Publication) -> DataFrame:
    """``company, owner``: who is stated to hold shares or votes in whom, each pair once."""
    beneficial = pub.interests.where(F.col("interest_type").isin(*BENEFICIAL_TYPES))
    return beneficial.select(F.col("subject").alias("company"), F.col("interested_party").alias("owner")).distinct()


def owners_behind(links: DataFrame, people: DataFrame) -> DataFrame:
    """``company, person, depth``: every person that a chain of ``company, owner`` links leads to, with the fewest links.

    ``people`` holds the persons' ids as ``record_id``.
    """
    links = written(links, "owner-links")
    level = links.join(people.select(F.col("record_id").alias("owner")), "owner", "left_semi").select("company", F.col("owner").alias("person"))
    levels = [written(level.distinct(), "owners")]
    while not levels[-1].isEmpty():
        further = levels[-1].withColumnRenamed("company", "owner").join(links, "owner").select("company", "person").distinct()
        known = reduce(DataFrame.unionByName, levels)
        levels.append(written(further.join(known, ["company", "person"], "left_anti"), "owners"))
    return reduce(DataFrame.unionByName, [found.withColumn("depth", F.lit(i + 1)) for i, found in enumerate(levels)])


def ultimate_beneficial_owners(spark: SparkSession, folder: str) -> DataFrame:
    """For every company the natural persons who own it, directly or through any chain of owning companies."""
    pub = Publication.from_folder(spark, folder)
    people = written(pub.parties.where("record_type = 'person'").select("record_id", "name"), "people")
    found = owners_behind(owner_links(pub), people)
    return found.join(people.withColumnRenamed("record_id", "person"), "person").select(F.col("company").alias("record_id"), "person", "depth", "name")


def trail_ends(links: DataFrame, people: DataFrame) -> DataFrame:
    """Where the trail of each company ends that no chain of links connects to a person.

    Returns ``company, last_owner, depth`` for every such company with a link:
    the nearest owner without a link of its own, the least id among equally
    near ones, or nulls if all chains run in circles.
    """
    links = written(links, "owner-links")
    traced = written(links.join(people.select(F.col("record_id").alias("owner")), "owner", "left_semi").select("company").distinct(), "traced")
    reached = [traced]
    while not reached[-1].isEmpty():
        further = links.join(reached[-1].withColumnRenamed("company", "owner"), "owner", "left_semi").select("company").distinct()
        reached.append(written(further.join(reduce(DataFrame.unionByName, reached), "company", "left_anti"), "traced"))
    links = written(links.join(reduce(DataFrame.unionByName, reached), "company", "left_anti"), "untraced-links")

    companies = links.select("company").distinct()
    level = links.join(companies.withColumnRenamed("company", "owner"), "owner", "left_anti")
    levels = [written(level.groupBy("company").agg(F.min("owner").alias("last_owner")), "trail-ends")]
    while not levels[-1].isEmpty():
        further = links.join(levels[-1].withColumnRenamed("company", "owner"), "owner").groupBy("company").agg(F.min("last_owner").alias("last_owner"))
        levels.append(written(further.join(reduce(DataFrame.unionByName, levels), "company", "left_anti"), "trail-ends"))
    ends = reduce(DataFrame.unionByName, [found.withColumn("depth", F.lit(i + 1)) for i, found in enumerate(levels)])
    return companies.join(ends, "company", "left")


def unidentified_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Every published entity that no chain of owners connects to a person, why, and the last owner known."""
    pub = Publication.from_folder(spark, folder)
    parties = written(pub.parties, "parties")
    links = written(owner_links(pub), "owner-links")
    ends = trail_ends(links, parties.where("record_type = 'person'")).withColumn("untraced", F.lit(True))
    owned = links.select("company").distinct().withColumn("owned", F.lit(True))
    out = parties.where("record_type = 'entity'").withColumnRenamed("record_id", "company").join(owned, "company", "left").join(ends, "company", "left")
    reason = F.when(F.col("owned").isNull(), "no_owner").when(F.col("last_owner").isNotNull(), "chain_ends").otherwise("circle")
    return out.where("owned is null or untraced").select(F.col("company").alias("record_id"), "name", reason.alias("reason"), "last_owner", "depth")
