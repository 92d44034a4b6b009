"""Quality measures, secrets, source mixes and url verdicts over made-up rows; the credentials are invented for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

from ownership_spark.llm import mixing, quality, secrets, url_filters

PLAIN = "some quiet words that carry on and on about nothing much while every one of them differs from what came before it "


def test_measures_equal_a_plain_count(spark):
    texts = ["a b c a b c x", "a a a a a", "one\n\none\n one\none", "## $5 | <b>", None, "", " \t\n", PLAIN * 5, "x" * 20_000]
    rows = {r["doc_id"]: r for r in quality.quality_verdicts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        lines = [x for x in (t or "").split("\n") if x.strip()]
        at = defaultdict(list)
        for j in range(len(words) - 2):
            at[tuple(words[j:j + 3])].append(j)
        again = {k for places in at.values() if len(places) > 1 for j in places for k in (j, j + 1, j + 2)}
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(again))
        assert tuple(rows[i][1:6]) == want
        assert rows[i]["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))


def test_clean_text_stays_and_shouting_goes(spark):
    pick = random.Random(6)
    words = ["".join(pick.choices("abcdefghijklmnop", k=6)) for _ in range(200)]
    clean, loud, marked = " ".join(words), " ".join(words).upper(), " ".join(w + "%%%" for w in words)
    rows = spark.createDataFrame([(1, clean, "s"), (2, loud, "s"), (3, marked, "s")], "doc_id long, text string, kept string")
    kept = quality.keep_good(rows)
    assert kept.columns == rows.columns and [(r["doc_id"], r["kept"]) for r in kept.collect()] == [(1, "s")]


def test_secrets_are_found_and_masked(spark):
    key = "AKIA" + "QX7Z2M4K9P1L8R5T"
    token = "q7Rz+V0pLk3XwT9sB1nYhG5uJd8EaC2mFi6OxQ4vKtZ"
    texts = [f"é password = hunter2hunter2, id {key}.", f"see {token} here", "ordinary words and secret: short", None, "", "f" * 40 + " tokens"]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, spans string")
    got = {r["doc_id"]: r for r in secrets.secret_digests(rows).collect()}
    assert got[0]["spans"] == f"assign:2:27,access:32:{32 + len(key)}"
    assert got[1]["spans"] == f"random:4:{4 + len(token)}"
    assert [got[i]["spans"] for i in (2, 3, 4, 5)] == ["", "", "", "hex:0:40"]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows).collect()}
    assert masked == {0: "é [secret], id [secret].", 1: "see [secret] here", 2: texts[2], 3: None, 4: "", 5: "[secret] tokens"}


def test_mix_reaches_its_targets(spark):
    pick = random.Random(7)
    rows = [(i, "w " * pick.randint(0, 60), pick.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    documents = spark.createDataFrame([*rows, (5000, None, "a"), (5001, "", "empty")], "doc_id long, text string, source string")
    taken = mixing.copies_in_mix(documents).collect()
    assert len(taken) == len(rows) + 2 and max(r["copies"] for r in taken) <= 2
    total, target, size = defaultdict(int), {}, {}
    for r in taken:
        total[r["source"]] += r["copies"] * r["size"]
        target[r["source"]], size[r["source"]] = r["target"], r["source_size"]
    everything = sum(size.values())
    assert abs(sum(target.values()) - 1.5 * everything) < 1 or all(target[s] <= 2 * size[s] for s in size)
    assert all(abs(total[s] - target[s]) <= 0.02 * target[s] + 120 for s in size)
    again = {r["doc_id"]: r["copies"] for r in mixing.copies_in_mix(documents.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in taken}
    assert mixing.mixed(documents).count() == sum(r["copies"] for r in taken)


def test_longest_rule_wins_and_distrust_spreads_to_those_who_link(spark):
    link = '<a href="https://bad.net/x">'
    pages = [
        (1, "https://WWW.Example.NET/en/1?q", None), (2, "http://a.example.net/de/1", None), (3, "https://bad.net/", ""), (4, "https://friend.example/a", link * 3),
        (5, "https://calm.example/a#t", "<p>"), (6, None, link), (7, "no url", None), (8, "https://x.org/fr/", None), (9, "https://notnet/en", None),
    ]
    got = {r["page_id"]: tuple(r)[1:] for r in url_filters.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[1] == ("www.example.net", "/en/1", "example.net/en/", "allow") and got[2][2:] == ("net/", "block")
    assert got[4][2:] == (None, "block") and got[5][2:] == (None, "allow")
    assert got[6] == got[7] == ("", "", None, "allow") and got[8][2:] == ("org/fr/", "allow") and got[9][2:] == (None, "allow")


def test_bare_keys_are_found_among_ordinary_tokens(spark):
    # Keys and tokens are invented: slugs, paths, joined words and numbered names, with few keys of several lengths among them.
    pick = random.Random(11)
    word = lambda: "".join(pick.choices("etaoinshrdlucmfwypvbgk", [12, 9, 8, 8, 7, 7, 6, 6, 6, 4, 4, 3, 3, 2, 2, 2, 2, 2, 1, 1, 2, 1], k=pick.randint(3, 9)))
    joined = [lambda w: "-".join(w), lambda w: "/".join(w), lambda w: "_".join(w), lambda w: "".join(x.capitalize() for x in w), lambda w: "".join(w)]
    ordinary = [pick.choice(joined)([word() for _ in range(pick.randint(4, 7))]) + str(pick.randint(0, 99_999)) for _ in range(20_000)]
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    keys = ["".join(pick.choices(alphabet, k=k)) for k in (24, 32, 40) for _ in range(20)]
    texts = [" ".join(ordinary[i:i + 20]) for i in range(0, 20_000, 20)] + [f"see {key} here" for key in keys]
    rows = secrets.secret_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r["doc_id"]: r["spans"] for r in rows if "random" in r["spans"]}
    lengths = [len(keys[i - 1000]) for i in found if i >= 1000]
    assert lengths.count(24) >= 10 and lengths.count(32) >= 16 and lengths.count(40) == 20
    assert sum(i < 1000 for i in found) <= 1


def test_the_mix_does_not_depend_on_partitions(spark):
    pick = random.Random(12)
    rows = [(pick.randint(0, 400), "w " * pick.randint(0, 9), pick.choice(["a", "b", None])) for _ in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    one, other = (sorted(map(str, mixing.mixed(d).collect())) for d in (documents.repartition(3), documents.repartition(7, "text")))
    assert one == other and len(one) > 1500


def test_distrust_reaches_hosts_far_from_any_rule(spark):
    # Twelve hosts link on to each other, the last to a blocked one; another links nowhere.
    link = lambda i: f'<a href="//h{i + 1}.example/x">' if i < 12 else '<a href="http://bad.net/">'
    rows = [(i, f"https://h{i}.example/", link(i)) for i in range(13)] + [(20, "http://bad.net/a", ""), (21, "http://alone.example/", "<p>"), (22, None, None)]
    got = {r["page_id"]: r["verdict"] for r in url_filters.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**dict.fromkeys(range(13), "block"), 20: "block", 21: "allow", 22: "allow"}
