"""Collocations against a plain count over made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from ownership_spark.llm import automata, collocations


def counted_plainly(rows: list[tuple[str | None, str | None]], least: int, best: int) -> list[tuple]:
    found, words = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0A-\x0D]", lower):
            piece = re.findall("[^\x20\x09]+", piece)
            words[lang or "und"] += len(piece)
            for k in range(1, 5):
                found[lang or "und"].update(zip(*[piece[i:] for i in range(k)]))
    out = []
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inner = {q[i:i + k] for q, b in phrases.items() for k in range(2, len(q)) for i in range(len(q) - k + 1) if 100 * b >= 80 * f[q[i:i + k]]}
        rated = []
        for p, a in phrases.items():
            if p not in inner:
                score, _, l, r = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                rated.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, words[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rated)[:best])]
    return sorted(out)


def test_phrases_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE", collocations.PIECE)  # several ranges, whose ends share phrases
    pick = random.Random(3)
    words = ["red", "Red", "blue", "été", "x", "of", "the", "\x00z", "日本", *[f"w{i}" for i in range(80)]]
    ends = [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\x0b", "! "]
    rows = [("".join(pick.choice(words[:9] if pick.random() < 0.4 else words) + pick.choice(ends) for _ in range(pick.randint(0, 400))), pick.choice(["en", "en", "en", "fr", None])) for _ in range(700)]
    rows += [(None, "en"), ("", None), (" , . ", "de"), ("a b " * 20_000, "en"), ("same words again here now", "fr")] + [("same words again here now", "fr")] * 40
    documents = spark.createDataFrame([(t, g, 1) for t, g in rows], "text string, lang string, rank long").repartition(3)
    got = sorted(map(tuple, collocations.collocations(documents, least=5, best=150).collect()))
    assert got == counted_plainly(rows, 5, 150)
    assert len(got) > 300


def test_no_documents_have_no_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], "text string, lang string")).collect() == []


def test_counting_takes_little_more_memory_than_the_text():
    import tracemalloc

    import pyarrow as pa

    text = " ".join(["x" * 50] * 40_000)
    tracemalloc.start()
    collocations.phrase_counts(pa.array([text]), pa.array(["en"]))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(text)


def test_automata_keep_and_add_sequences():
    import numpy as np
    import pyarrow as pa

    words = pa.array(["", "a", "b", "c"])
    one = automata.counted(words, np.array([[1, 1, 2, 1], [2, 1, 0, 2]]), np.array([1, 2, 3, 4]))
    assert one.sequences().tolist() == [[1, 1, 2], [1, 2, 0]] and one.weights.tolist() == [2, 5, 3]
    other = automata.unpack(automata.counted(words, np.array([[3, 1], [3, 2]]), np.array([7, 1])).pack())
    both = automata.union([one, other])
    named = [tuple(both.vocabulary[i].as_py() for i in s) for s in both.sequences().T]
    assert dict(zip(named, both.weights.tolist())) == {("a", "a"): 2, ("a", "b"): 6, ("b", ""): 3, ("c", "c"): 7}
