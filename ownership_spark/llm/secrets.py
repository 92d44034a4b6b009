"""Finds secrets in whole texts: by known patterns, and by tests of randomness.

Long tokens that no pattern names are put through a battery of tests in the
alphabet that they seem to be encoded in.  A chi-squared test measures how far
the use of the alphabet is from uniform: ordinary words and numbers use few
symbols often.  A runs test counts how often capitals, small letters and digits
take turns: in ordinary tokens they keep together.  The chances that an
ordinary token looks as random as this one in both tests are combined to its
p-value (Fisher).  Runs and serial correlation of the symbols' values rule out
sequences such as ``abcdef`` or ``0101``.

The share of false finds is then controlled (Benjamini and Hochberg) among
tokens of the same encoding and about the same length, so that short tokens,
which tell less, do not hide long ones.  The p-values are counted in narrow
steps; no ranking of single tokens is needed.

Places are in characters (code points), the end exclusive.  Everything runs in
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownership_spark.llm.columns import let
from ownership_spark.session import written

# Kind, pattern, which group is measured, its least length, and a text that must be there for any match.
PATTERNS = (
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8, "[:=]"),
    ("access", r"AKIA[A-Z0-9]+", 0, 16, "AKIA"),
    ("hex", r"[0-9a-f]+", 0, 32, "[0-9a-f]{32}"),
)
RANDOM = "random"
# Tokens that are tested: letters and digits mixed, this long at least.
TOKEN = r"[A-Za-z0-9+/_=-]{20,}"
# Alphabets: pattern, symbols in the order of their values, and how many of them an ordinary token uses evenly.
ENCODINGS = (
    ("^[0-9a-fA-F]+$", "0123456789abcdef", 10),
    ("^[A-Z2-7=]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 14),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 20),
)
# Share of false finds among all finds, the z-score at which a sequence test fails, and steps of the p-values' logarithm.
FALSE_SHARE = 0.01
MAX_Z = 3.3
STEPS = 50
# How often the next character of an ordinary token is of another class.
TURNS = 0.2
# Lengths are told apart in steps of so many characters, up to so many steps.
LENGTH_STEP, LENGTHS = 8, 12

_SPAN = "array<struct<kind:string,start:int,end:int>>"


def _places(text: Column, pattern: str, keep) -> Column:
    """Structs ``start, end, match`` of the leftmost non-overlapping matches that ``keep(match, i)`` accepts."""

    def spans(parts: Column) -> Column:
        # The text between the matches and the matches themselves add up to the places.
        gaps, matches = parts["gaps"], parts["matches"]
        zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
        steps = F.transform(matches, lambda m, i: F.struct(F.char_length(F.get(gaps, i)).alias("gap"), F.char_length(m).alias("size")))
        added = F.aggregate(
            steps,
            zero,
            lambda a, s: F.struct(
                (a["at"] + s["gap"] + s["size"]).alias("at"),
                F.concat(a["spans"], F.array(F.struct((a["at"] + s["gap"]).alias("start"), (a["at"] + s["gap"] + s["size"]).alias("end")))).alias("spans"),
            ),
        )["spans"]
        found = F.transform(F.arrays_zip(added.alias("span"), matches.alias("match")), lambda x: F.struct(x["span"]["start"].alias("start"), x["span"]["end"].alias("end"), x["match"].alias("match")))
        return let(found, lambda f: F.filter(f, keep))

    return let(F.struct(F.split(text, pattern, -1).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("matches")), spans)


def _by_pattern(text: Column, kind: str, pattern: str, group: int, least: int, needs: str) -> Column:
    def long_enough(match: Column) -> Column:
        measured = match["match"] if group == 0 else F.regexp_extract(match["match"], pattern, group)
        return F.char_length(measured) >= least

    if kind == "hex":  # runs are maximal, so only long ones need to be looked for
        pattern = f"[0-9a-f]{{{least},}}"
    found = F.transform(_places(text, pattern, long_enough), lambda m: F.struct(F.lit(kind).alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    return F.when(text.rlike(needs) & text.rlike(pattern), found).otherwise(F.array().cast(_SPAN))


def randomness(token: Column) -> Column:
    """Minus the decimal logarithm of the chance that an ordinary token looks this random; 0 if a sequence test fails."""

    def tested(symbols: str, even: int) -> Column:
        size = len(symbols)
        text = F.lower(token) if size == 16 else F.translate(token, "-_", "+/")
        text = F.regexp_replace(text, "=+$", "")

        def score(t: Column) -> Column:
            n = F.char_length(t).cast("double")
            values = F.transform(F.split(t, ""), lambda c: (F.instr(F.lit(symbols), c) - 1).cast("double"))
            squares = F.aggregate(F.array_distinct(F.split(t, "")), F.lit(0.0), lambda a, c: a + F.pow(n - F.char_length(F.replace(t, c, F.lit(""))), F.lit(2)))
            uneven = squares * size / n - n
            skew = size / even - 1
            ordinary = (uneven - (size - 1 + n * skew)) / F.sqrt(2 * (size - 1 + 2 * n * skew))
            middle = (size - 1) / 2

            def sequence(v: Column) -> Column:
                pairs = F.transform(F.slice(v, 2, F.greatest(F.size(v) - 1, F.lit(0))), lambda x, i: F.struct(F.get(v, i).alias("a"), x.alias("b")))
                changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + F.when((p["a"] > middle) != (p["b"] > middle), 1.0).otherwise(0.0))
                runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
                products = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle))
                serial = products / ((size * size - 1) / 12) / F.sqrt(n - 1)
                return (F.abs(runs) < MAX_Z) & (F.abs(serial) < MAX_Z)

            # Natural logarithms: the normal tail is at most half of exp(-z * z / 2), the binomial one that of Chernoff's bound.
            even_tail = ordinary * ordinary / 2 + F.log(F.lit(2.0))
            share = F.least((F.regexp_count(F.translate(t, "+/", ""), F.lit("[A-Z]+|[a-z]+|[0-9]+")) - 1) / (n - 1), F.lit(0.999))
            bound = (n - 1) * (share * F.log(share / TURNS) + (1 - share) * F.log((1 - share) / (1 - TURNS)))
            both = even_tail + F.when(share > TURNS, bound).otherwise(0.0)
            return F.when((ordinary < 0) & (n > 2) & let(values, sequence), (both - F.log(1 + both)) / F.log(F.lit(10.0))).otherwise(0.0)

        return let(text, score)

    out = None
    for pattern, symbols, even in ENCODINGS:
        fits = token.rlike(pattern)
        out = F.when(fits, tested(symbols, even)) if out is None else (out.when(fits, tested(symbols, even)) if pattern else out.otherwise(tested(symbols, even)))
    return out


def _text_of(spans: Column) -> Column:
    """Spans as ``kind:start:end``, by start and then kind as listed, joined by commas."""
    kinds = F.array(*[F.lit(p[0]) for p in PATTERNS], F.lit(RANDOM))
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(kinds, s["kind"]), s["end"], s["kind"].alias("kind"))))
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _group(token: Column) -> Column:
    """A number for the token's encoding and length; false finds are controlled among tokens that share it."""
    encoding = F.when(token.rlike(ENCODINGS[0][0]), 0).when(token.rlike(ENCODINGS[1][0]), 1).otherwise(2)
    return encoding * LENGTHS + F.least(F.floor(F.char_length(token) / LENGTH_STEP), F.lit(LENGTHS - 1)).cast("int")


def _thresholds(tested: DataFrame) -> DataFrame:
    """One row: for each group the least score at which the expected share of false finds is within the limit."""
    steps = tested.select(F.explode("tokens").alias("t")).groupBy("t.group", F.floor(F.col("t.score") * STEPS).alias("step")).agg(F.count(F.lit(1)).alias("n"))
    # Scores are at most a few hundred, so there are few steps however many tokens there are.
    above = Window.partitionBy("group").orderBy(F.desc("step"))
    finds = steps.select("group", "step", F.sum("n").over(above).alias("finds"), F.sum("n").over(Window.partitionBy("group")).alias("tests"))
    false = F.col("tests") * F.pow(F.lit(10.0), -F.col("step") / STEPS)
    least = finds.where(false <= FALSE_SHARE * F.col("finds")).groupBy("group").agg(F.min(F.col("step") / STEPS).alias("least"))
    return least.agg(F.map_from_entries(F.collect_list(F.struct("group", "least"))).alias("least"))


def find_secrets(documents: DataFrame, *keep: str) -> DataFrame:
    """Secrets of every document: ``doc_id``, the columns ``keep``, ``base`` and ``spans``.

    ``base`` lists the spans that the patterns find, ``spans`` those and the
    random-looking tokens that overlap none of them.  Every row of
    ``documents`` yields a row; a null text has no secrets.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[_by_pattern(text, *p) for p in PATTERNS])
    mixed = lambda m: m["match"].rlike("[0-9]") & m["match"].rlike("[A-Za-z]")
    tokens = F.when(text.rlike(TOKEN), _places(text, TOKEN, mixed)).otherwise(F.array().cast("array<struct<start:int,end:int,match:string>>"))
    found = documents.select("doc_id", *keep, base.alias("base"), tokens.alias("tokens"))
    clear = lambda t: ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"]))
    scored = F.transform(F.filter("tokens", clear), lambda t: F.struct(t["start"].alias("start"), t["end"].alias("end"), randomness(t["match"]).alias("score"), _group(t["match"]).alias("group")))
    tested = written(found.withColumn("tokens", scored), "secrets")
    more = F.transform(F.filter("tokens", lambda t: F.coalesce(t["score"] >= F.try_element_at("least", t["group"]), F.lit(False))), lambda t: F.struct(F.lit(RANDOM).alias("kind"), t["start"].alias("start"), t["end"].alias("end")))
    return tested.crossJoin(F.broadcast(_thresholds(tested))).select("doc_id", *keep, "base", F.concat("base", more).alias("spans"))


def secret_digests(documents: DataFrame) -> DataFrame:
    """Counts by pattern, a checksum of the pattern finds and the list of all finds for every document."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents).select("doc_id", *[count(p[0]) for p in PATTERNS], F.sha2(_text_of(F.col("base")), 256).alias("base_sha256"), _text_of(F.col("spans")).alias("spans"))


def mask_secrets(documents: DataFrame, mask: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in ``text`` replaced by ``mask``; nothing else changes."""
    found = find_secrets(documents.select(F.struct(*documents.columns).alias("doc_id"), "text")).select(F.col("doc_id").alias("_document"), "spans")
    whole = F.col("_document.text")
    ordered = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))
    # Overlapping finds of two kinds are masked once.
    step = lambda a, s: F.when(s["end"] <= a["at"], a).otherwise(
        F.struct(
            s["end"].alias("at"),
            F.when(s["start"] < a["at"], a["text"]).otherwise(F.concat(a["text"], F.substring(whole, a["at"] + 1, s["start"] - a["at"]), F.lit(mask))).alias("text"),
        )
    )
    done = let(F.aggregate(ordered, start, step), lambda a: F.concat(a["text"], F.substring(whole, a["at"] + 1, F.char_length(whole))))
    text = F.when(F.size("spans") > 0, done).otherwise(whole)
    return found.select(*[(text if c == "text" else F.col("_document")[c]).alias(c) for c in documents.columns])
