"""People behind companies and ends of ownership trails, on links worked out by hand."""

from __future__ import annotations

from ownership_spark.plans.owners import owners_behind, trail_ends


def tables(spark, links, people):
    return spark.createDataFrame(links, "company string, owner string"), spark.createDataFrame([(p,) for p in people], "record_id string")


def test_people_are_found_through_chains_and_circles(spark):
    # a is owned by b, b by c and by person p; c and b own each other; c by itself and by q; d only by e, e by nobody.
    links = [("a", "b"), ("a", "b"), ("b", "c"), ("c", "b"), ("b", "p"), ("c", "c"), ("c", "q"), ("d", "e"), ("a", "q")]
    got = sorted(map(tuple, owners_behind(*tables(spark, links, ["p", "q", "unseen"])).collect()))
    assert got == [("a", "p", 2), ("a", "q", 1), ("b", "p", 1), ("b", "q", 2), ("c", "p", 2), ("c", "q", 1)]


def test_a_long_chain_keeps_its_depth(spark):
    links = [(f"c{i:02}", f"c{i + 1:02}") for i in range(12)] + [("c12", "p")]
    got = {r["company"]: r["depth"] for r in owners_behind(*tables(spark, links, ["p"])).collect()}
    assert got == {f"c{i:02}": 13 - i for i in range(13)}


def test_trails_end_at_the_nearest_owner(spark):
    links = [
        ("a", "p"), ("b", "a"),  # traced to a person
        ("c", "d"), ("d", "z"), ("d", "y"), ("c", "e"), ("e", "x"), ("f", "c"), ("f", "w"),  # equally near ends: the least id
        ("g", "h"), ("h", "g"), ("i", "i"), ("j", "g"),  # nothing but circles
        ("k", "k"), ("k", "v"),
    ]
    got = {r["company"]: (r["last_owner"], r["depth"]) for r in trail_ends(*tables(spark, links, ["p"])).collect()}
    nowhere = (None, None)
    assert got == {
        "c": ("x", 2), "d": ("y", 1), "e": ("x", 1), "f": ("w", 1), "g": nowhere, "h": nowhere, "i": nowhere, "j": nowhere, "k": ("v", 1),
    }
