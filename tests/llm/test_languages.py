"""Language identification on sentences of invented languages."""

from __future__ import annotations

import random
import zlib

from ownership_spark.llm import languages


def spoken(pick: random.Random, syllables: list[str], words: int) -> str:
    return " ".join("".join(pick.choices(syllables, k=pick.randint(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    pick = random.Random(8)
    tongues = {"aa": ["ka", "lo", "mi", "tu", "ne"], "bb": ["sch", "er", "ung", "lo", "ein"], "cc": ["日", "本", "語", "山", "川"], "dd": ["ção", "lha", "mi", "os", "que"]}
    rows = [(i, spoken(pick, tongues[g], pick.randint(5, 40)), g) for i, g in enumerate(pick.choices(list(tongues), [90, 5, 3, 2], k=1500))]
    rows += [(9000, None, "aa"), (9001, "12 %% 34 ́", "bb"), (9002, "", None), (9003, "ZYXW", None), (None, "kalo mitu", "aa"), (9004, "kalomi " * 50_000, "aa")]
    got = {r["doc_id"]: r for r in languages.predict_held_out(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert len(got) == len(rows)
    held_out = [(i, g) for i, _, g in rows[:1500] if zlib.crc32(str(i).encode()) % 3 == 1]
    assert {i for i, r in got.items() if i is not None and i < 9000 and r["held_out"]} == {i for i, _ in held_out}
    assert sum(got[i]["lang_pred"] == g for i, g in held_out) > 0.98 * len(held_out)
    assert [got[i]["lang_pred"] for i in (9000, 9001, 9002)] == ["und"] * 3 and got[9004]["lang_pred"] == got[None]["lang_pred"] == "aa"
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_unlabelled_documents_teach_nothing(spark):
    rows = spark.createDataFrame([(1, "some words", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert {tuple(r) for r in languages.predict_held_out(rows).select("doc_id", "lang_pred", "score").collect()} == {(1, "und", 0.0), (2, "und", 0.0)}
    assert languages.predict_held_out(rows.limit(0)).collect() == []
