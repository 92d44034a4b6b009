"""Quality rules over whole documents, run as a short-circuit cascade.

Every rule states when a document is rejected.  How long each rule takes and
how much it rejects is estimated on a small sample; the rules then run in the
order of rejection per cost, and the first that rejects ends the work on a
document.  The order changes only the speed: a document is kept if no rule
rejects it.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ownership_spark.llm.columns import WORD, let, words_of
from ownership_spark.session import written

MIN_WORDS = 50
# Documents on which the cost and the selectivity of the rules are estimated.
SAMPLE_DOCUMENTS = 1000


@dataclass(frozen=True)
class Rule:
    """A named condition on ``text`` and the measures of a document that rejects it."""

    name: str
    rejects: Column


def default_rules() -> list[Rule]:
    """Rules for running text in any language written with letters."""
    letters = F.greatest(F.regexp_count("text", F.lit(r"\p{L}")), F.lit(1))
    return [
        Rule("symbols", F.col("n_symbols") * 2 > F.col("n_words")),
        Rule("repeated_lines", (F.col("n_dup_lines") * 2 > F.regexp_count("text", F.lit(r"[^\n]+")))),
        Rule("word_length", (F.col("word_chars") < 2 * F.col("n_words")) | (F.col("word_chars") > 20 * F.col("n_words"))),
        Rule("capitals", F.regexp_count("text", F.lit(r"\p{Lu}")) * 2 > letters),
        Rule("few_letters", letters * 2 < F.col("word_chars")),
    ]


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in the list."""

    def covered(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = let(ordered, lambda s: F.filter(s, lambda e, i: (e.h == F.get(s, i - 1).h) | (e.h == F.get(s, i + 1).h)))
        places = F.sort_array(F.transform(again, lambda e: e.i))
        return let(places, lambda p: F.aggregate(F.transform(p, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(p, i + 1) - x, F.lit(3)))), F.lit(0), lambda a, x: a + x))

    windows = F.transform(F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))), lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))
    return let(windows, lambda t: F.when(F.size(F.array_distinct(t)) == F.size(t), F.lit(0)).otherwise(covered(t)))


def measured(documents: DataFrame) -> DataFrame:
    """``documents`` with the measures that the rules use.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``, the
    characters among ``#*$%&|<>``; ``n_dup_lines``, lines with a word that
    equal an earlier line; ``n_repeat_words``, words in three-word windows
    that the text holds twice or more; ``base_failed``, whether there are
    fewer than 50 words or more than half of them repeat.  A null text has no
    words.  Columns of these names are replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    measures = let(
        words_of(F.col("text")),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.char_length(F.array_join(w, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
            let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    rows = documents.withColumn("_measures", measures)
    rows = rows.withColumns({c: F.col("_measures")[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")})
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).drop("_measures")


def cascade_order(documents: DataFrame, rules: list[Rule], sample: int = SAMPLE_DOCUMENTS) -> list[Rule]:
    """The rules by how much they reject per second, estimated on some of the documents."""
    # A narrow range of hashes comes first: a limit alone would send that many texts from every partition.
    share = min(1.0, 2 * sample / max(1, documents.count()))
    some = documents.select("text").where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < int(share * (1 << 30)))
    some = written(measured(some.limit(sample)), "rule-sample")
    worth = {}
    for rule in rules:
        begun = time.perf_counter()
        rejected = some.agg(F.count_if(rule.rejects)).first()[0]
        worth[rule.name] = rejected / (time.perf_counter() - begun)
    return sorted(rules, key=lambda r: -worth[r.name])


def judge(documents: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    """``documents`` with their measures and ``kept``: whether neither the base rule nor any other rejects them."""
    ordered = cascade_order(documents, default_rules() if rules is None else rules)
    verdict = F.when(F.col("base_failed"), F.lit(False))
    for rule in ordered:
        verdict = verdict.when(rule.rejects, F.lit(False))
    return measured(documents).withColumn("kept", verdict.otherwise(F.lit(True)))


def quality_verdicts(documents: DataFrame) -> DataFrame:
    """One row of measures and the verdict for every row of ``documents``, repeated rows and null keys included."""
    rows = judge(documents.select("doc_id", "text"))
    return rows.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def keep_good(documents: DataFrame) -> DataFrame:
    """The documents that all rules keep, with the columns that they came with."""
    rows = documents.select(F.struct(*documents.columns).alias("document"), "text")
    return judge(rows).where("kept").select("document.*")
