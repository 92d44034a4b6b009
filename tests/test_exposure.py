"""Shortest chains to companies under investigation, against a search one record at a time."""

from __future__ import annotations

import random

from ownership_spark.plans.exposure import exposure_chains, shortest_chains


def chains_by_search(links, targets):
    """The first of the shortest paths of every record that a target can be reached from."""
    near = {}
    for a, b in links:
        near.setdefault(a, set()).add(b)
        near.setdefault(b, set()).add(a)
    found = {t: [t] for t in targets}
    level = dict(found)
    while level:
        offers = {}
        for v, path in level.items():
            for u in near.get(v, ()):
                if u not in found:
                    offers[u] = min(offers.get(u, [u, *path]), [u, *path])
        found |= offers
        level = offers
    return found


def both_ways(spark, links):
    return spark.createDataFrame(sorted({(a, b) for a, b in links if a != b} | {(b, a) for a, b in links if a != b}), "a string, b string")


def ids(spark, values):
    return spark.createDataFrame([(v,) for v in values], "record_id string")


def test_chains_equal_a_search_of_each_record(spark):
    pick = random.Random(3)
    names = [f"c{i}" for i in range(60)]
    links = [(pick.choice(names), pick.choice(names)) for _ in range(55)] + [(f"far{i}", f"far{i + 1}") for i in range(7)]
    targets = ["c1", "c2", "far0", "not linked"]
    starts = [*names, "far7", "not linked", "unknown", "c3"]
    got = {r["record_id"]: r["path"] for r in shortest_chains(both_ways(spark, links), ids(spark, starts), ids(spark, targets)).collect()}
    want = chains_by_search(links, targets)
    assert got == {s: want[s] for s in starts if s in want}
    assert got["far7"] == [f"far{i}" for i in range(7, -1, -1)] and got["not linked"] == ["not linked"]


def test_no_targets_or_links(spark):
    none = spark.createDataFrame([], "a string, b string")
    assert shortest_chains(none, ids(spark, ["a"]), ids(spark, ["a"])).collect() == [("a", ["a"])]
    assert shortest_chains(both_ways(spark, [("a", "b")]), ids(spark, ["a"]), ids(spark, ["b"]).where("false")).collect() == []


def test_every_usable_lookup_has_a_row(spark, data_dir):
    rows = exposure_chains(spark, f"{data_dir}/sf0.001").collect()
    assert len({r["lookup_id"] for r in rows}) == len(rows) > 0
    for r in rows:
        assert (r["path"] is None) == (r["target"] is None) == (r["hops"] is None)
        if r["path"]:
            assert r["path"][0] == r["record_id"] and r["path"][-1] == r["target"] and len(r["path"]) == r["hops"] + 1
