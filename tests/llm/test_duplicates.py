"""Near copies, repeated passages and near-duplicate vectors against brute-force versions over made-up rows."""

from __future__ import annotations

import re

import numpy as np

from ownership_spark.llm import embeddings, near_dedup, passages
from ownership_spark.llm.links import connected

WORDS = [f"w{i}" for i in range(400)]


def text(random, n):
    return " ".join(random.choice(WORDS, n))


def edit_distance(x, y):
    row = list(range(len(y) + 1))
    for i, a in enumerate(x, 1):
        new = [i]
        for j, b in enumerate(y, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return row[-1]


def test_alignment_equals_edit_distance():
    random = np.random.default_rng(1)
    for _ in range(300):
        x, y = random.integers(0, 4, random.integers(0, 12)), random.integers(0, 4, random.integers(0, 12))
        near = edit_distance(x, y)
        for most in range(6):
            assert near_dedup.edits_within(x, y, most) == (near <= most)
            if abs(len(x) - len(y)) <= most:
                assert not len(x) or near_dedup._by_bits(x, y, most) == (near <= most)
                assert near_dedup._by_rows(x, y, most) == near_dedup._by_diagonals(x, y, most) == (near <= most)


def test_near_copies_are_grouped_and_others_left_alone(spark):
    random = np.random.default_rng(2)
    shared = text(random, 40)
    rows, group = [], {}
    for g in range(12):  # copies with a few words changed; all documents share a passage
        words = text(random, 160).split()
        for c in range(4):
            changed = [("new" if random.random() < 0.03 else w) for w in words]
            group[len(rows)] = g
            rows.append((len(rows), " ".join(changed) + " " + shared))
    odd = [(100, None), (101, ""), (102, "  "), (103, "two words"), (104, "two\n words"), (105, "two other"), (105, "two other"), (None, "two words")]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(spark.createDataFrame([*rows, *odd], "doc_id long, text string")).collect()}
    assert {i: got[i]["component_id"] for i in group} == {i: 4 * g for i, g in group.items()}
    assert {i: got[i]["component_id"] for i in range(100, 106)} == {100: 100, 101: 101, 102: 102, 103: 103, 104: 103, 105: 105}
    kept = near_dedup.keep_one_of_each(spark.createDataFrame([(*r, "x", 1) for r in [*rows, *odd]], "doc_id long, text string, component_id string, _kept int"))
    assert kept.columns == ["doc_id", "text", "component_id", "_kept"] and kept.count() == 12 + 5 + 1


def test_copies_that_share_most_sequences_meet():
    random = np.random.default_rng(9)
    met = []
    while len(met) < 400:  # pairs whose five-word sequences are 80% to 85% the same
        hashes = random.integers(1, 1 << 62, 300).astype(np.uint64)
        copy = np.where(random.random(300) < 0.022, random.integers(1, 1 << 62, 300).astype(np.uint64), hashes)
        one, other = (set(near_dedup.word_sequences(x, np.array([0, 300]), near_dedup.SEQUENCE)[0].tolist()) for x in (hashes, copy))
        if 0.8 <= len(one & other) / len(one | other) <= 0.85:
            both = near_dedup.sketches(np.concatenate((hashes, copy)), np.array([0, 300, 600]))
            met.append((both[0] == both[1]).any())
    assert np.mean(met) > 0.99


def test_copies_meet_whatever_comes_first_in_their_group(spark, monkeypatch):
    random = np.random.default_rng(5)
    rows, want = [], {}
    for g in range(200):  # growing versions: the last is near the second only
        words = text(random, 145).split()
        for n in (100, 120, 145):
            want[len(rows)] = 3 * g
            rows.append((len(rows), " ".join(words[:n])))
    template = text(random, 150)
    for g in range(200):  # pages with a common template, each with a later version
        own = text(random, 50).split()
        for changed in (own, own[:30] + text(random, 20).split()):
            want[len(rows)] = 600 + 2 * g
            rows.append((len(rows), f"{template} {' '.join(changed)}"))
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for block in (near_dedup.BLOCK, 16):  # groups whole, and cut into blocks
        monkeypatch.setattr(near_dedup, "BLOCK", block)
        assert {r["doc_id"]: r["component_id"] for r in near_dedup.near_duplicates(documents).collect()} == want


def test_removed_words_equal_a_search_for_all_windows(spark):
    random = np.random.default_rng(3)
    passage = text(random, 30)
    rows = [(i, f"{text(random, 20)}\n{passage if i % 3 else ''} {text(random, 9)}") for i in range(30)]
    rows += [(40, "the " * 50), (41, "so the " + "the " * 30), (42, rows[5][1]), (43, None), (44, ""), (45, "short text"), (46, "short text"), (None, passage)]
    first, want = {}, {}
    for i, t in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        covered = set()
        for j in range(len(words) - 12):
            if first.setdefault(tuple(words[j:j + 13]), i) < i:
                covered.update(range(j, j + 13))
        want[i] = (len(words), len(covered), " ".join(w for j, w in enumerate(words) if j not in covered))
    want[None] = (30, 0, passage)
    got = passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_words"], r["n_removed"], r["text"]) for r in got} == want


def test_vector_links_equal_all_cosines(spark):
    random = np.random.default_rng(4)
    centres = random.standard_normal((20, 32))
    vectors = [(i, (centres[i % 20] + 0.08 * random.standard_normal(32)).tolist(), i % 2) for i in range(300)]
    vectors += [(300, vectors[0][1], 0), (301, None, 0), (302, [0.0] * 32, 0), (303, [float("nan")] * 32, 0), (304, vectors[1][1], None), (305, [1.0, None], 1), (306, [1.0, 2.0], 1)]
    usable = [v for v in vectors if v[0] <= 300]
    unit = np.array([v[1] for v in usable])
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    label = np.array([v[2] for v in usable])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    got = {r["vec_id"]: r for r in embeddings.near_duplicates(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(vectors) and near.sum() > 100
    found = sum(got[i]["n_links"] for i in range(301))
    assert 0.98 * near.sum() <= found <= near.sum()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(301, 307))


def test_vector_links_within_a_large_group_of_near_copies(spark):
    random = np.random.default_rng(6)
    vectors = random.standard_normal((900, 64))
    vectors[::3] = vectors[0] + 0.12 * random.standard_normal((300, 64))
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98).sum() - len(unit)
    rows = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    found = sum(r["n_links"] for r in embeddings.near_duplicates(rows).collect())
    assert near > 50_000 and 0.98 * near <= found <= near


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(1, 60)] + [(80, 70), (70, 90), (5, 5), (None, 3)]
    got = {r["id"]: r["component"] for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 1 for i in range(1, 61)}, 70: 70, 80: 70, 90: 70}
