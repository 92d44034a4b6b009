"""Phrases whose words stand together more often than their parts would suggest.

Each slice of the corpus becomes a weighted automaton of its four-word
sequences, led by the document's language.  Sequences that begin alike lie in
one range of it, so the count of every shorter phrase is the sum over a range.
Automata are cut at common bounds, and the pieces between two bounds are united
by one task.  The bounds are taken from all slices' sequences at equal
distances: a word, pair or language that makes up much of the corpus is spread
over many tasks.  Only phrases at the ends of a range are counted in parts.

A frequent phrase has frequent parts, so the counts that its score needs are
those of other frequent phrases; they are looked up by joins.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ownership_spark.llm import automata
from ownership_spark.llm.words import slices
from ownership_spark.operators.ordinal import ordinal_within
from ownership_spark.session import written

# Words of the longest phrase.
LONGEST = 4
# Occurrences that a phrase needs.
LEAST_COUNT = 30
# Percentage of a phrase's occurrences that a longer phrase needs to replace it.
REPLACED = 80
# Phrases returned for each language.
BEST = 2000
UNKNOWN = "und"
# Sequences in one stored piece of a slice, and in a range that one task unites, on average.
PIECE = 1 << 15
RANGE = 1 << 20
# Bounds sent to all tasks: some megabytes. A corpus of more than this many ranges has larger ones.
BOUNDS = 100_000

_BLANK, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x09, 0x20]] = _BLANK
_KIND[[*b".,;:!?\n\v\f\r"]] = _BREAK
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The words of all texts with A-Z in lower case, the document of each, and the number of its piece."""
    texts = pc.fill_null(texts, "")
    at = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0]:at[-1]]
    kind = _KIND[data]
    starts = at[:-1] - at[0]
    starts = starts[starts < len(data)]
    word = kind == 0
    edge = np.ones(len(data) + 1, bool)  # between bytes of which one alone is in a word, and between texts
    edge[1:-1] = word[1:] != word[:-1]
    edge[starts] = True
    begins = np.flatnonzero(edge[:-1] & word)
    ends = np.flatnonzero(edge[1:] & word) + 1
    document = np.searchsorted(at - at[0], begins, side="right") - 1
    piece = np.searchsorted(np.flatnonzero(kind == _BREAK), begins) + document
    offsets = np.zeros(len(begins) + 1, np.int32)
    np.cumsum(ends - begins, out=offsets[1:])
    return pa.StringArray.from_buffers(len(begins), pa.py_buffer(offsets), pa.py_buffer(_LOWER[data[word]])), document.astype(np.int32), piece.astype(np.int32)


def phrase_counts(texts: pa.Array, languages: pa.Array) -> automata.Automaton:
    """Counts of every word with the three after it, led by its language; the empty word fills up what a piece lacks."""
    words, document, piece = _words(texts)
    encoded, spoken = words.dictionary_encode(), languages.dictionary_encode()
    names = pc.unique(pa.chunked_array([pa.array([""]), encoded.dictionary, spoken.dictionary]))
    names = names.take(pc.sort_indices(names))
    label = lambda x: pc.index_in(x.dictionary, names).to_numpy()[x.indices.to_numpy()]
    codes = label(encoded)
    labels = np.zeros((LONGEST + 1, len(codes)), np.int32)
    labels[0] = label(spoken)[document]
    for i in range(LONGEST):
        labels[i + 1, :len(codes) - i] = np.where(piece[i:] == piece[:len(codes) - i], codes[i:], 0)
    return automata.counted(names, labels, np.ones(len(codes), np.int64))


def _named(counts: automata.Automaton, labels: np.ndarray) -> pa.Array:
    """Sequences, one row for each depth, as lists of words."""
    ends = pa.array(np.arange(labels.shape[1] + 1, dtype=np.int32) * len(labels))
    return pa.ListArray.from_arrays(ends, counts.vocabulary.take(pa.array(labels.T.ravel())))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The automaton of each slice, in pieces that follow each other: first sequence and packed automaton."""
    for batch in slices(batches, "text"):
        counts = phrase_counts(batch.column("text"), batch.column("lang"))
        labels = counts.sequences() if len(counts) else np.zeros((LONGEST + 1, 0), np.int64)
        for i in range(0, len(counts), PIECE):
            piece = automata.build(counts.vocabulary, labels[:, i:i + PIECE], counts.weights[i:i + PIECE])
            yield pa.RecordBatch.from_arrays([_named(counts, labels[:, i:i + 1]), pa.array([piece.pack()])], ["first", "body"])


def _range_counts(counts: automata.Automaton, least: int) -> pa.Table:
    """The phrases of a range with their counts: frequent ones, and those that its neighbours may hold too."""
    out = []
    labels = counts.sequences()
    for depth in range(LONGEST + 1):
        first = counts.spans(depth)
        total = np.add.reduceat(counts.weights, first)
        kept = total >= least
        kept[[0, -1]] = True
        kept &= (counts.arcs[depth] > 0) | (depth == 0)  # a phrase ends before the filling
        sequences = _named(counts, labels[:depth + 1, first[kept]])
        out.append(pa.table({"sequence": sequences, "count": total[kept]}))
    return pa.concat_tables(out)


def frequent_phrases(documents: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``lang, words array<string>, count`` of each phrase of up to four words found ``least`` times or more in a language.

    The empty phrase stands for all words of the language.
    """
    rows = documents.select("text", F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"))
    pieces = written(rows.mapInArrow(_counted, "first array<string>, body binary"), "phrase-counts")
    stored = pieces.count()
    step = max(RANGE // PIECE, -(-stored // BOUNDS))
    bounds = []
    if stored > step:
        placed = ordinal_within(pieces.select("first"), [], ["first"], "place")
        bounds = sorted({tuple(r["first"]) for r in placed.where(F.col("place") % step == 0).select("first").collect()})
    shared = documents.sparkSession.sparkContext.broadcast(bounds)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = shared.value
        for batch in batches:
            for body in batch.column("body").to_pylist():
                counts = automata.unpack(body)
                labels, names = counts.sequences(), counts.vocabulary
                sequence = lambda i: tuple(names.take(pa.array(labels[:, i])).to_pylist())
                one, other = bisect_right(bounds, sequence(0)), bisect_right(bounds, sequence(-1))
                ends = [0, *[bisect_left(range(len(counts)), bounds[r], key=sequence) for r in range(one, other)], len(counts)]
                for r, a, b in zip(range(one, other + 1), ends, ends[1:]):
                    if a < b:
                        part = body if one == other else automata.build(names, labels[:, a:b], counts.weights[a:b]).pack()
                        yield pa.RecordBatch.from_arrays([pa.array([r], pa.int32()), pa.array([part])], ["range", "body"])

    def unite(rows: pa.Table) -> pa.Table:
        return _range_counts(automata.union([automata.unpack(x.as_py()) for x in rows.column("body")]), least)

    ranges = pieces.select("body").mapInArrow(cut, "range int, body binary").repartition(len(bounds) + 1, "range").groupBy("range")
    found = ranges.applyInArrow(unite, "sequence array<string>, count long")
    total = found.groupBy("sequence").agg(F.sum("count").alias("count")).where((F.col("count") >= least) | (F.size("sequence") == 1))
    return total.select(F.col("sequence")[0].alias("lang"), F.slice("sequence", 2, LONGEST).alias("words"), "count")


def _whole(c: str) -> Column:
    """A count as a number whose products cannot overflow."""
    return F.col(c).cast("decimal(20,0)")


def collocations(documents: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Texts are cut at ``. , ; : ! ?`` and line ends, and A-Z count as a-z.  A
    phrase has two to four words and occurs ``a >= least`` times.  Cut in two
    parts that occur ``l`` and ``r`` times, it scores 2,000,000 a / (l + r), a
    million if the parts occur nowhere else; its worst cut counts.  A phrase
    that lies in a longer one at least 80% of the time is left out.  ``n`` is
    the number of words in the language.  A null language counts as ``und``, a
    null or empty text has no words, repeated rows count again, and other
    columns are not read.  Phrases of equal score are ranked by ``a``, then by
    their text.
    """
    counts = written(frequent_phrases(documents, least), "phrases")
    phrases = counts.where(F.size("words") > 1).withColumnRenamed("count", "a")
    length = F.size("words")

    longer = phrases.where(length > 2).select("lang", "a", F.explode(F.array(F.slice("words", F.lit(1), length - 1), F.slice("words", F.lit(2), length - 1))).alias("words"))
    longer = longer.groupBy("lang", "words").agg(F.max("a").alias("within"))
    left = phrases.join(longer, ["lang", "words"], "left").where(F.col("within").isNull() | (_whole("within") * 100 < _whole("a") * REPLACED))

    cuts = left.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), length - 1)).alias("k"))
    cuts = cuts.withColumns({"before": F.slice("words", F.lit(1), F.col("k")), "after": F.slice("words", F.col("k") + 1, length - F.col("k"))})
    part = lambda name, count: counts.select("lang", F.col("words").alias(name), F.col("count").alias(count))
    cuts = cuts.join(part("before", "l"), ["lang", "before"]).join(part("after", "r"), ["lang", "after"])
    cuts = cuts.withColumn("score", F.expr("cast(a as decimal(20,0)) * 2000000 div (cast(l as decimal(20,0)) + r)"))
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("worst"))

    rows = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "worst.l", "worst.r", "worst.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    rows = rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    words = counts.where(F.size("words") == 0).select("lang", F.col("count").alias("n"))
    return rows.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
