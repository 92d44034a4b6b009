"""The language of texts, from known words first and from parts of words where these are unknown.

A word seen in training adds its log frequency in each language.  For any other
word the longest character sequences that training has seen decide: those of
five letters, else of four, and so on down to single letters.  The start and
the end of a word count as letters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownership_spark.llm.words import slices
from ownership_spark.session import written

UNKNOWN = "und"
# Documents of each language to learn from, about; a rarer language is learned from all it has.
DOCUMENTS = 5000
# The languages with the most documents are learned.
LANGUAGES = 500
# Words and letter sequences that the model holds, for all languages together.
FEATURES = 1_000_000
LONGEST = 5
# Text looked at together, in bytes.
SLICE_BYTES = 8 << 20
_EDGE = "_"


@dataclass
class Model:
    """Log frequencies of words and of letter sequences, one row each with a column for every language."""

    languages: list[str]
    words: pa.Array
    word_scores: np.ndarray
    sequences: dict[str, int]
    sequence_scores: np.ndarray
    known: dict[str, list[int]] = field(default_factory=dict)

    def _backed_off(self, word: str) -> list[int]:
        """The rows of the longest known letter sequences in a word; none if even its letters are new."""
        edged = f"{_EDGE}{word}{_EDGE}"
        for size in range(LONGEST, 0, -1):
            found = [self.sequences[x] for i in range(len(edged) - size + 1) if (x := edged[i:i + size]) in self.sequences]
            if found:
                return found
        return []

    def score_words(self, words: pa.Array) -> np.ndarray:
        """Each distinct word's log frequency in every language."""
        at = pc.fill_null(pc.index_in(words, self.words), -1).to_numpy()
        out = np.zeros((len(words), len(self.languages)))
        out[at >= 0] = self.word_scores[at[at >= 0]]
        new = np.flatnonzero(at < 0)
        rows = [self._backed_off(w) for w in words.take(pa.array(new)).to_pylist()]
        sizes = np.fromiter(map(len, rows), np.int64, len(rows))
        new, sizes = new[sizes > 0], sizes[sizes > 0]
        if len(new):
            scores = self.sequence_scores[np.fromiter((r for x in rows for r in x), np.int64, sizes.sum())]
            out[new] = np.add.reduceat(scores, np.cumsum(sizes) - sizes) / sizes[:, None]
        return out

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The likeliest language of each text and its probability among all learned ones."""
        lists = _words(texts)
        starts = lists.offsets.to_numpy().astype(np.int64)
        encoded = lists.values.dictionary_encode()
        codes, blank = encoded.indices.to_numpy(), pc.index(encoded.dictionary, "").as_py()
        scores = self.score_words(encoded.dictionary)
        if blank >= 0:
            scores[blank] = 0
        has_words = np.diff(np.concatenate(([0], np.cumsum(codes != blank)))[starts]) > 0
        if not self.languages:
            return pa.array([UNKNOWN] * len(texts), pa.string()), np.zeros(len(texts))
        total = np.stack([np.diff(np.concatenate(([0], np.cumsum(column[codes])))[starts]) for column in scores.T], axis=1)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        names = pa.array(self.languages, pa.string()).take(pa.array(best))
        return pc.if_else(pa.array(has_words), names, UNKNOWN), np.where(has_words, share, 0.0)


def _words(texts: pa.Array) -> pa.ListArray:
    """The lower-case runs of letters in each text, among them empty strings at its ends."""
    lists = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\P{L}+")
    return pa.ListArray.from_arrays(pa.array(lists.offsets.to_numpy() - lists.offsets[0].as_py()), lists.flatten())


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text", SLICE_BYTES):
        lists = _words(batch.column("text"))
        owner = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
        rows = pa.table({"lang": batch.column("lang").take(pa.array(owner)), "word": lists.values})
        counts = rows.group_by(["lang", "word"]).aggregate([([], "count_all")])
        yield from counts.rename_columns(["lang", "word", "n"]).combine_chunks().to_batches()


def _table(counts: DataFrame, name: str, languages: list[str], most: int) -> tuple[list[str], np.ndarray]:
    """The ``most`` most frequent features of each language, and their log frequencies in all languages."""
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), name)
    chosen = counts.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= most).select(name).distinct()
    rows = counts.join(chosen, name).toArrow()
    if not len(rows):
        return [], np.zeros((0, len(languages)))
    features = rows.column(name).combine_chunks().dictionary_encode()
    n = np.full((len(features.dictionary), len(languages)), 0.5)  # a feature new to a language counts as half a find
    n[features.indices.to_numpy(), pc.index_in(rows.column("lang"), pa.array(languages, pa.string())).to_numpy()] += rows.column("n").to_numpy()
    return features.dictionary.to_pylist(), np.log(n / n.sum(axis=0))


def fit(labelled: DataFrame, documents: int = DOCUMENTS) -> Model:
    """Learns from the ``text`` and ``lang`` of labelled documents; rows that lack either are left out.

    About ``documents`` texts of each language are read, chosen by a hash of
    the text, so that the order and the layout of the table play no part.
    """
    rows = labelled.where("text is not null and lang is not null").select("text", "lang")
    sizes = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(LANGUAGES).collect()
    languages = sorted(r["lang"] for r in sizes)
    if not languages:
        return Model([], pa.array([], pa.string()), np.zeros((0, 0)), {}, np.zeros((0, 0)))
    share = labelled.sparkSession.createDataFrame([(r["lang"], min(1.0, documents / r["count"])) for r in sizes], "lang string, share double")
    chosen = rows.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20))
    counts = chosen.select("lang", "text").mapInArrow(_word_counts, "lang string, word string, n long")
    counts = written(counts.where("word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("n")), "word-counts")
    most = FEATURES // 2 // len(languages)
    words, word_scores = _table(counts.where("n > 1"), "word", languages, most)

    edged = F.concat(F.lit(_EDGE), "word", F.lit(_EDGE))
    places = lambda size: F.filter(F.sequence(F.lit(1), F.length("word") + 2), lambda i: i + size <= F.length("word") + 3)
    every = [F.transform(places(size), lambda i, size=size: F.substring(edged, i, F.lit(size))) for size in range(1, LONGEST + 1)]
    parts = counts.select("lang", "n", F.explode(F.flatten(F.array(*every))).alias("part")).groupBy("lang", "part").agg(F.sum("n").alias("n"))
    parts, part_scores = _table(written(parts.where("n > 1"), "letter-counts"), "part", languages, most)
    return Model(languages, pa.array(words, pa.string()), word_scores, {x: i for i, x in enumerate(parts)}, part_scores)


def predict(documents: DataFrame, model: Model) -> DataFrame:
    """``doc_id, lang_pred, score`` of every row: its language, ``und`` without letters, and how sure that is (0 to 1).

    Only the text counts.  A null text has no letters.  Repeated rows and null
    keys yield rows too.  A model without languages knows none.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE_BYTES):
            names, scores = shared.value.predict(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), names, pa.array(scores)], ["doc_id", "lang_pred", "score"])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double")


def predict_held_out(documents: DataFrame) -> DataFrame:
    """Predictions for all documents by a model that has not seen a third of them: ``doc_id, held_out, lang_pred, score``.

    A document is held out if the CRC-32 of its key as text leaves 1 when
    divided by three.  One without a key is neither held out nor learned from.
    """
    held_out = lambda key: F.crc32(F.col(key).cast("string")) % 3 == 1
    model = fit(documents.where(~held_out("doc_id")))
    return predict(documents, model).select("doc_id", F.coalesce(held_out("doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")
