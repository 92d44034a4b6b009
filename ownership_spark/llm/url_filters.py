"""Allows or blocks web pages: by rules for hosts and paths, else by their host's standing in the link graph.

Hosts are linked by the links between them on their pages, and each host with the
domain that it belongs to if that has pages too.  Trust starts at hosts where
rules allow most pages and flows along the links (personalised PageRank).
Distrust starts at hosts where rules block most pages and flows against the
links, to those who link there.  A page without a rule is blocked if its host
is distrusted more than trusted by a margin.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownership_spark.session import written

# Host and path of each rule, and its verdict.
RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))
# Share of the score that flows on along links, and how much of it may still be on its way at the end.
FLOW = 0.6
REST = 1e-4
# How much more distrust than trust blocks a host; both sum to one over all hosts.
MARGIN = 0.0

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINK = r"""(?i)\s(?:href|src)\s*=\s*["']?(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, in lower case; empty if there is none."""
    return F.translate(F.coalesce(F.regexp_extract(url, _URL, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """The path without query and fragment; empty if there is none."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def _rule(host: Column, path: Column, rules) -> Column:
    """The longest rule that fits, as a struct ``rule, verdict``; null if none does."""
    fits = lambda h, p: ((host == h) | host.endswith("." + h)) & path.startswith(p)
    longest = sorted(rules, key=lambda r: -len(r[0] + r[1]))
    answer = lambda h, p, v: F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict"))
    return reduce(lambda out, r: out.when(fits(r[0], r[1]), answer(*r)), longest[1:], F.when(fits(*longest[0][:2]), answer(*longest[0])))


def _edges(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``kind, a, b, share``: how the score of host ``a`` is dealt out to ``b``, for trust and for distrust."""
    links = pages.where(F.contains("html", F.lit("//"))).select(F.col("host").alias("a"), F.explode(F.regexp_extract_all("html", F.lit(_LINK), F.lit(1))).alias("b"))
    links = links.select("a", F.translate("b", _UPPER, _LOWER).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"))
    # A host's domain is what follows its first label.
    domains = hosts.select(F.col("host").alias("a"), F.regexp_extract("host", r"^[^.]+\.(.+\..+)$", 1).alias("b"), F.lit(1).cast("long").alias("n"))
    domains = domains.join(hosts.select(F.col("host").alias("b")), "b", "left_semi").select("a", "b", "n")
    both = domains.unionByName(domains.select(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    links = links.unionByName(both).where("a <> b and a <> '' and b <> ''").groupBy("a", "b").agg(F.sum("n").alias("n"))
    ways = links.withColumn("kind", F.lit("trust")).unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "n", F.lit("distrust").alias("kind")))
    ways = written(ways, "host-links")
    totals = ways.groupBy("kind", "a").agg(F.sum("n").alias("total"))
    return ways.join(totals, ["kind", "a"]).select("kind", "a", "b", (F.col("n") / F.col("total")).alias("share"))


def host_standing(pages: DataFrame, hosts: DataFrame, flow: float = FLOW, rest: float = REST) -> DataFrame:
    """``host, trust, distrust`` of every host that scores, with ``allowed`` and ``blocked`` of ``hosts`` as seeds.

    Scores flow on until they reach no new host and change by ``rest`` at most.
    """
    edges = written(_edges(pages, hosts), "host-shares")
    seeds = hosts.select("host", F.explode(F.create_map(F.lit("trust"), "allowed", F.lit("distrust"), "blocked")).alias("kind", "n")).where("n > 0")
    totals = seeds.groupBy("kind").agg(F.sum("n").alias("total"))
    seeds = written(seeds.join(F.broadcast(totals), "kind").select("kind", "host", (F.col("n") / F.col("total")).alias("score")), "host-seeds")
    scores, moving, before, reached = seeds, 1.0, 0, seeds.count()
    while reached > before or (moving > rest and reached):
        passed = scores.join(edges, (scores.kind == edges.kind) & (scores.host == edges.a)).select(edges.kind, F.col("b").alias("host"), (F.col("score") * F.col("share") * flow).alias("score"))
        kept = seeds.withColumn("score", F.col("score") * (1 - flow))
        scores = written(kept.unionByName(passed).groupBy("kind", "host").agg(F.sum("score").alias("score")), "host-scores")
        moving, before, reached = moving * flow, reached, scores.count()
    of = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("score"))), F.lit(0.0)).alias(kind)
    return scores.groupBy("host").agg(of("trust"), of("distrust"))


def judge_pages(pages: DataFrame, rules=RULES, margin: float = MARGIN) -> DataFrame:
    """A verdict for every page: ``page_id, host, path, rule, verdict``.

    ``rule`` is the longest rule that fits, null if none does; the verdict is
    then the method's.  A url that is null or has no ``://`` has an empty host
    and path, and is allowed, as is a host of which nothing is known.
    """
    rows = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"), "html")
    rows = rows.withColumn("found", _rule(F.col("host"), F.col("path"), rules))
    judged = written(rows.drop("html"), "page-rules")
    most = lambda verdict: F.when(2 * F.count_if(F.col("found.verdict") == verdict) > F.count(F.lit(1)), 1).otherwise(0).alias(f"{verdict}ed")
    hosts = written(judged.where("host <> ''").groupBy("host").agg(most("allow"), most("block")), "page-hosts")
    standing = host_standing(rows, hosts)
    bad = written(standing.where(F.col("distrust") > F.col("trust") + margin).select(F.col("host").alias("bad")), "bad-hosts")
    verdict = F.coalesce("found.verdict", F.when(F.col("bad").isNotNull(), F.lit("block")).otherwise(F.lit("allow")))
    return judged.join(bad, F.col("host") == F.col("bad"), "left").select("page_id", "host", "path", F.col("found.rule").alias("rule"), verdict.alias("verdict"))
