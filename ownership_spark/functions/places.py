"""Country, jurisdiction, nationality and registry-scheme resolution.

Every rule is an equi-join against a small, fixed dimension table whose size
does not depend on the data: the ISO 3166 lists shipped with the package, the
alias, demonym and scheme vocabularies, and the keys of the fuzzy country
rule.  The fuzzy rule is precomputed too: the texts it can match are country
or subdivision names and substrings of four or more characters of country
names, so its answers form a table of about 20 thousand keys, each resolved
once with the tie-break rule.  Resolving a column is therefore one or two
broadcast hash joins inside the scan's stage: no shuffle, no second pass
over the data.

Nationality text holds several values per cell, so it is resolved over the
distinct texts (few, whatever the data size) and joined back.  The lookup is
written once, so that Spark knows its size: a small one is broadcast, and the
officers are not dealt by nationality, where those of the commonest one, or
without any, would all fall to one task.
"""

from __future__ import annotations

import csv
import unicodedata
from dataclasses import dataclass
from functools import lru_cache
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ownership_spark.functions.local import local_table
from ownership_spark.functions.text import clean, strip
from ownership_spark.functions.vocab import COUNTRY_ALIASES, DEMONYMS, REGISTRY_SCHEMES
from ownership_spark.session import written


@dataclass(frozen=True)
class Country:
    alpha2: str
    alpha3: str
    name: str
    official_name: str
    common_name: str


def _data_rows(name: str) -> list[dict[str, str]]:
    with resources.files("ownership_spark.functions").joinpath("data", name).open(encoding="utf-8") as f:
        return list(csv.DictReader(f))


@lru_cache(maxsize=1)
def iso_countries() -> tuple[Country, ...]:
    """ISO 3166-1: alpha-2, alpha-3, short name, official and common names."""
    return tuple(Country(**r) for r in _data_rows("iso_3166_1.csv"))


@lru_cache(maxsize=1)
def iso_subdivisions() -> tuple[tuple[str, str], ...]:
    """ISO 3166-2 subdivision codes (``XX-YY``) and names."""
    return tuple((r["code"], r["name"]) for r in _data_rows("iso_3166_2.csv"))


def _accent_table() -> tuple[str, str]:
    """Lower-case Latin letters with diacritics and the plain letter they fold to."""
    src, dst = [], []
    for cp in range(0xC0, 0x250):
        ch = chr(cp)
        base = unicodedata.normalize("NFKD", ch)[0]
        if ch == ch.lower() and base != ch and base.isascii() and base.isalpha():
            src.append(ch)
            dst.append(base.lower())
    return "".join(src), "".join(dst)


_ACCENTS_FROM, _ACCENTS_TO = _accent_table()
_FOLD = str.maketrans(_ACCENTS_FROM, _ACCENTS_TO)


def fold_text(s: str) -> str:
    """Python twin of :func:`fold`, used to build the fuzzy keys."""
    return s.lower().translate(_FOLD)


def fold(c: Column) -> Column:
    """Lower-cased text with Latin diacritics removed."""
    return F.translate(F.lower(c), _ACCENTS_FROM, _ACCENTS_TO)


# ------------------------------------------------------------- fixed tables

@lru_cache(maxsize=1)
def exact_country_keys() -> dict[str, str]:
    """Lower-case text -> alpha-2 by the first exact rule: alpha-2, alpha-3, alias, ISO short or official name."""
    keys: dict[str, str] = {}
    rules = [
        [(c.alpha2.lower(), c.alpha2) for c in iso_countries()],
        [(c.alpha3.lower(), c.alpha2) for c in iso_countries()],
        list(COUNTRY_ALIASES.items()),
        [(c.name.lower(), c.alpha2) for c in iso_countries()]
        + [(c.official_name.lower(), c.alpha2) for c in iso_countries() if c.official_name],
    ]
    for rule in rules:
        for key, code in rule:
            keys.setdefault(key, code)
    return keys


@lru_cache(maxsize=1)
def fuzzy_country_keys() -> dict[str, str]:
    """Folded text -> alpha-2 by the fuzzy rule.

    In order: equal to a country's short, official or common name; equal to
    a subdivision name (its country); four or more characters contained in a
    country name.  Ties go to the earliest match position, then the shortest
    name, then the code.
    """
    names = sorted(
        {(fold_text(n), c.alpha2) for c in iso_countries() for n in (c.name, c.official_name, c.common_name) if n}
    )
    best: dict[str, tuple] = {}

    def offer(key: str, rank: tuple) -> None:
        if key not in best or rank < best[key]:
            best[key] = rank

    for name, code in names:
        offer(name, (1, 0, len(name), code))
    for sub_code, sub_name in iso_subdivisions():
        key = fold_text(sub_name)
        offer(key, (2, 0, len(key), sub_code.split("-", 1)[0]))
    for name, code in names:
        for i in range(len(name)):
            for j in range(i + 4, len(name) + 1):
                offer(name[i:j], (3, i, len(name), code))
    return {k: r[3] for k, r in best.items()}


class PlaceTables:
    """The fixed dimension tables of one session, built once and reused by every job."""

    _by_session: dict[int, "PlaceTables"] = {}

    def __init__(self, spark: SparkSession):
        names = {c.alpha2: c.name for c in iso_countries()}
        self.countries = local_table(
            spark, sorted(names.items()), "alpha2 string, country_name string"
        )
        self.subdivisions = local_table(spark, list(iso_subdivisions()), "sub_code string, sub_name string")
        self.exact = local_table(
            spark, sorted((k, c, names[c]) for k, c in exact_country_keys().items()),
            "exact_key string, exact_code string, exact_name string",
        )
        self.fuzzy = local_table(
            spark, sorted((k, c, names[c]) for k, c in fuzzy_country_keys().items()),
            "fuzzy_key string, fuzzy_code string, fuzzy_name string",
        )
        self.demonyms = local_table(
            spark, sorted((k, c, names[c]) for k, c in DEMONYMS.items() if c in names),
            "demonym string, demonym_code string, demonym_name string",
        )
        self.schemes = local_table(
            spark, sorted((k, s, n) for k, (s, n) in REGISTRY_SCHEMES.items()),
            "scheme_key string, scheme string, scheme_name string",
        )

    @classmethod
    def of(cls, spark: SparkSession) -> "PlaceTables":
        key = id(spark)
        if key not in cls._by_session:
            cls._by_session[key] = cls(spark)
        return cls._by_session[key]


# ------------------------------------------------------------- countries

def with_country(spark: SparkSession, df: DataFrame, column: str, code_col: str, name_col: str) -> DataFrame:
    """Adds the ISO alpha-2 code and short name of a free-text country column.

    Exact rules (alpha-2, alpha-3, alias, ISO name; any case), else the fuzzy
    rule on accent-folded text, else null.  Two broadcast joins, no shuffle.
    """
    pt = PlaceTables.of(spark)
    k = f"__{code_col}_text"
    df = df.withColumn(k, clean(F.col(column)))
    df = df.join(F.broadcast(pt.exact), F.lower(F.col(k)) == F.col("exact_key"), "left")
    df = df.join(F.broadcast(pt.fuzzy), fold(F.col(k)) == F.col("fuzzy_key"), "left")
    keep = [c for c in df.columns if c not in {k, "exact_key", "exact_code", "exact_name", "fuzzy_key", "fuzzy_code", "fuzzy_name"}]
    return df.select(
        *keep,
        F.coalesce("exact_code", "fuzzy_code").alias(code_col),
        F.coalesce("exact_name", "fuzzy_name").alias(name_col),
    )


def with_fuzzy_country(spark: SparkSession, df: DataFrame, column: str, code_col: str, name_col: str) -> DataFrame:
    """Adds the fuzzy-rule match alone (null when the rule finds nothing)."""
    pt = PlaceTables.of(spark)
    df = df.join(F.broadcast(pt.fuzzy), fold(clean(F.col(column))) == F.col("fuzzy_key"), "left")
    return df.withColumnRenamed("fuzzy_code", code_col).withColumnRenamed("fuzzy_name", name_col).drop("fuzzy_key")


def with_exact_country(spark: SparkSession, df: DataFrame, column: str, code_col: str) -> DataFrame:
    """Adds the exact-rule match alone (null when no exact rule applies)."""
    pt = PlaceTables.of(spark)
    df = df.join(F.broadcast(pt.exact.select("exact_key", "exact_code")), F.lower(clean(F.col(column))) == F.col("exact_key"), "left")
    return df.withColumnRenamed("exact_code", code_col).drop("exact_key")


# ------------------------------------------------------------- jurisdictions

def with_jurisdiction(
    spark: SparkSession, df: DataFrame, column: str, code_col: str, name_col: str, parent_col: str | None = None
) -> DataFrame:
    """Adds the ISO code and name of a register jurisdiction code, and optionally its parent country code.

    ``xx_yy`` gives ``XX-YY`` with the ISO 3166-2 name, else ``"<country> (YY)"``
    when ``XX`` is a country, else null.  A plain code is an alpha-2 code,
    else the fuzzy rule.  The parent is the upper-cased prefix, unvalidated.
    """
    pt = PlaceTables.of(spark)
    p = f"__{code_col}"
    s = F.lower(clean(F.col(column)))
    prefix = F.upper(F.substring_index(s, "_", 1))
    suffix = F.when(F.instr(s, "_") > 0, F.upper(F.substring(s, F.instr(s, "_") + 1, F.length(s))))
    df = df.withColumns({
        f"{p}_s": s, f"{p}_prefix": prefix, f"{p}_suffix": suffix, f"{p}_sub": F.concat_ws("-", prefix, suffix),
    })
    df = df.join(F.broadcast(pt.countries), F.col(f"{p}_prefix") == F.col("alpha2"), "left")
    df = df.join(
        F.broadcast(pt.subdivisions), F.col(f"{p}_suffix").isNotNull() & (F.col(f"{p}_sub") == F.col("sub_code")), "left"
    )
    df = df.join(
        F.broadcast(pt.fuzzy),
        F.col(f"{p}_suffix").isNull() & F.col("alpha2").isNull() & (fold(F.col(f"{p}_s")) == F.col("fuzzy_key")),
        "left",
    )
    has_suffix = F.col(f"{p}_suffix").isNotNull()
    blank = F.col(f"{p}_s").isNull() | (F.col(f"{p}_s") == "")
    code = (
        F.when(blank, F.lit(None))
        .when(has_suffix, F.when(F.col("sub_name").isNotNull() | F.col("alpha2").isNotNull(), F.col(f"{p}_sub")))
        .when(F.col("alpha2").isNotNull(), F.col("alpha2"))
        .otherwise(F.col("fuzzy_code"))
    )
    name = (
        F.when(blank, F.lit(None))
        .when(
            has_suffix,
            F.coalesce(
                F.col("sub_name"),
                F.concat(F.col("country_name"), F.lit(" ("), F.col(f"{p}_suffix"), F.lit(")")),
            ),
        )
        .when(F.col("alpha2").isNotNull(), F.col("country_name"))
        .otherwise(F.col("fuzzy_name"))
    )
    helper = {f"{p}_s", f"{p}_prefix", f"{p}_suffix", f"{p}_sub", "alpha2", "country_name", "sub_code", "sub_name",
              "fuzzy_key", "fuzzy_code", "fuzzy_name"}
    out = [c for c in df.columns if c not in helper] + [code.cast("string").alias(code_col), name.cast("string").alias(name_col)]
    if parent_col:
        out.append(F.nullif(F.col(f"{p}_prefix"), F.lit("")).alias(parent_col))
    return df.select(*out)


# ------------------------------------------------------------- nationalities

def nationality_lookup(spark: SparkSession, texts: DataFrame) -> DataFrame:
    """``nationality -> codes, names`` for the distinct stripped texts of column ``nationality``.

    Parts split on ``,``, ``;`` and ``/``, stripped and lower-cased; each part
    resolves by demonym, else by the country rules; unresolved parts drop out;
    order and repeats are kept.
    """
    pt = PlaceTables.of(spark)
    t = texts.select(clean(F.col("nationality")).alias("nationality")).where(F.col("nationality").isNotNull()).distinct()
    parts = t.select("nationality", F.posexplode(F.split("nationality", "[,;/]")).alias("pos", "part"))
    parts = parts.withColumn("part", F.lower(strip(F.col("part")))).where(F.col("part") != "")
    parts = parts.join(F.broadcast(pt.demonyms), F.col("part") == F.col("demonym"), "left")
    parts = parts.join(F.broadcast(pt.exact), F.col("part") == F.col("exact_key"), "left")
    parts = parts.join(F.broadcast(pt.fuzzy), fold(F.col("part")) == F.col("fuzzy_key"), "left")
    parts = parts.select(
        "nationality",
        "pos",
        F.coalesce("demonym_code", "exact_code", "fuzzy_code").alias("c"),
        F.coalesce("demonym_name", "exact_name", "fuzzy_name").alias("n"),
    ).where(F.col("c").isNotNull())
    agg = parts.groupBy("nationality").agg(F.array_sort(F.collect_list(F.struct("pos", "c", "n"))).alias("l"))
    return t.join(agg, "nationality", "left").select(
        "nationality",
        F.coalesce(F.transform("l", lambda x: x["c"]), F.array().cast("array<string>")).alias("codes"),
        F.coalesce(F.transform("l", lambda x: x["n"]), F.array().cast("array<string>")).alias("names"),
    )


def nationality_parts(spark: SparkSession, df: DataFrame, column: str) -> DataFrame:
    """One row per non-blank part of a nationality column: ``pos``, ``part`` (as given, stripped) and ``code``."""
    pt = PlaceTables.of(spark)
    parts = df.select("*", F.posexplode(F.split(clean(F.col(column)), "[,;/]")).alias("pos", "part_raw"))
    parts = parts.withColumn("part_raw", strip(F.col("part_raw"))).where(F.col("part_raw") != "")
    parts = parts.withColumn("part", F.lower(F.col("part_raw")))
    parts = parts.join(F.broadcast(pt.demonyms.select("demonym", "demonym_code")), F.col("part") == F.col("demonym"), "left")
    parts = parts.join(F.broadcast(pt.exact.select("exact_key", "exact_code")), F.col("part") == F.col("exact_key"), "left")
    parts = parts.join(F.broadcast(pt.fuzzy.select("fuzzy_key", "fuzzy_code")), fold(F.col("part")) == F.col("fuzzy_key"), "left")
    return parts.withColumn("code", F.coalesce("demonym_code", "exact_code", "fuzzy_code")).drop(
        "demonym", "demonym_code", "exact_key", "exact_code", "fuzzy_key", "fuzzy_code"
    )


def with_nationalities(spark: SparkSession, df: DataFrame, column: str, lookup: DataFrame | None = None) -> DataFrame:
    """Adds ``nationality_codes`` and ``nationality_names`` (ordered arrays, empty when nothing resolves)."""
    if lookup is None:
        lookup = nationality_lookup(spark, df.select(F.col(column).alias("nationality")))
    lookup = written(lookup, "nationalities")
    k = f"__{column}_nat"
    lk = lookup.select(
        F.col("nationality").alias(k), F.col("codes").alias("nationality_codes"), F.col("names").alias("nationality_names")
    )
    df = df.withColumn(k, clean(F.col(column))).join(lk, k, "left").drop(k)
    empty = F.array().cast("array<string>")
    return df.withColumn("nationality_codes", F.coalesce("nationality_codes", empty)).withColumn(
        "nationality_names", F.coalesce("nationality_names", empty)
    )


# ------------------------------------------------------------- schemes

def with_scheme(spark: SparkSession, df: DataFrame, jurisdiction_col: str) -> DataFrame:
    """Adds ``scheme`` and ``scheme_name`` keyed by the whole stripped, lower-cased jurisdiction."""
    pt = PlaceTables.of(spark)
    df = df.join(F.broadcast(pt.schemes), F.lower(strip(F.col(jurisdiction_col))) == F.col("scheme_key"), "left")
    return df.select([c for c in df.columns if c != "scheme_key"])
