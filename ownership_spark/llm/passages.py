"""Removes passages that an earlier document already holds.

Thirteen consecutive words are an edge of a De Bruijn graph: it leads from its
first twelve words to its last twelve.  An edge found in several documents
belongs to the one with the least key, its source; in the others it is a
repeat.  Along a passage such edges follow each other, so they are put
together to paths: one span of a document for all the words that they cover.

Few edges repeat, and most are ruled out early.  Each window of thirteen words
has an anchor, the five-word sequence in it with the least hash.  Equal
windows have equal anchors, so only windows whose anchor several documents
share are looked at as edges.  A document states an anchor once, so even one
that every document holds is a small part of all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownership_spark.llm.near_dedup import word_sequences
from ownership_spark.llm.words import Words, slices, split_words
from ownership_spark.session import written

WINDOW = 13
ANCHOR = 5


def _windows(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first word of every window in the flat word array, and its document."""
    counts = np.maximum(np.diff(starts) - WINDOW + 1, 0)
    at = np.concatenate(([0], np.cumsum(counts)))
    return np.arange(at[-1]) + np.repeat(starts[:-1] - at[:-1], counts), np.repeat(np.arange(len(counts)), counts)


def _anchors(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The least hash of the five-word sequences in each window."""
    if not len(first):
        return np.zeros(0, np.uint64)
    runs, _ = word_sequences(hashes, np.array([0, len(hashes)]), ANCHOR)
    left = WINDOW - ANCHOR + 1
    width = 1
    while width < left:  # minima over spans that grow up to the whole window
        step = min(width, left - width)
        runs = np.minimum(runs[:-step], runs[step:])
        width += step
    return runs[first]


def _within(values: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Hashes told apart by document."""
    return values ^ (document.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _stated_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The anchors of each document, once each."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        first, document = _windows(words.starts)
        anchors = _anchors(words.hashes(), first)
        new = np.flatnonzero(np.append(True, (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1]))[:len(anchors)])
        new = new[np.sort(np.unique(_within(anchors[new], document[new]), return_index=True)[1])]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(document[new])), pa.array(anchors[new].view(np.int64))], ["doc_id", "anchor"])


def _edge_hashes(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    if not len(first):
        return np.zeros(0, np.uint64)
    return word_sequences(hashes, np.array([0, len(hashes)]), WINDOW)[0][first]


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The windows with a shared anchor as edges, each at its first place in the document."""
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        hashes = words.hashes()
        first, document = _windows(words.starts)
        shared = batch.column("anchors")
        of = np.repeat(np.arange(batch.num_rows), pc.list_value_length(shared).to_numpy())
        found = np.isin(_within(_anchors(hashes, first), document), _within(shared.flatten().to_numpy().view(np.uint64), of))
        first, document = first[found], document[found]
        edges = _edge_hashes(hashes, first)
        new = np.sort(np.unique(_within(edges, document), return_index=True)[1])
        first, document, edges = first[new], document[new], edges[new]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(document)), pa.array((first - words.starts[document]).astype(np.int32)), pa.array(edges.view(np.int64))],
            ["doc_id", "at", "edge"],
        )


def covered_words(words: Words, edges: pa.Array) -> np.ndarray:
    """Which words lie on the paths of repeated edges, wherever these stand in the document.

    ``edges`` holds one place of each edge; -1 stands for a whole document.
    """
    places = edges.flatten().to_numpy()
    document = np.repeat(np.arange(len(edges)), pc.fill_null(pc.list_value_length(edges), 0).to_numpy())
    whole = document[places < 0]
    whole = whole[words.counts[whole] >= WINDOW]
    document, places = document[places >= 0], places[places >= 0]
    first, of = _windows(words.starts)
    searched = np.isin(of, document)
    first, of = first[searched], of[searched]
    hashes = words.hashes() if len(first) else None
    repeated = _within(_edge_hashes(hashes, words.starts[document] + places), document)
    first = first[np.isin(_within(_edge_hashes(hashes, first), of), repeated)]
    steps = np.bincount(np.concatenate((first, words.starts[whole])), minlength=len(words.codes) + 1)
    steps = steps - np.bincount(np.concatenate((first + WINDOW, words.starts[whole + 1])), minlength=len(words.codes) + 1)
    return np.cumsum(steps)[:-1] > 0


def _left_over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        words = split_words(batch.column("text"))
        covered = covered_words(words, batch.column("edges"))
        removed = np.diff(np.concatenate(([0], np.cumsum(covered)))[words.starts])
        starts = words.starts - np.concatenate(([0], np.cumsum(removed)))
        kept = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), words.vocabulary.take(pa.array(words.codes[~covered])))
        texts = pc.binary_join(kept, " ")
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(words.counts), pa.array(removed), texts], ["doc_id", "n_words", "n_removed", "text"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, text`` of every document without its repeated words.

    A word goes if a window of thirteen words covers it whose words, in the
    same order, also stand in a document with a smaller ``doc_id``.  Windows
    are judged on the texts as they come.  The words that stay are joined by
    single spaces.  A null text has no words; a document without a ``doc_id``
    stays whole and is nobody's source.  Rows that share a ``doc_id`` are
    taken to be equal.
    """
    rows = documents.select("doc_id", "text")  # as they are, so that both joins below share one exchange of the texts
    known, unknown = rows.where("doc_id is not null"), rows.where("doc_id is null")
    # Whole copies need no search: all their windows stand in the first of them.
    keys = known.where("text is not null").select("doc_id", *[F.xxhash64(F.lit(i), "text").alias(f"text{i}") for i in (1, 2)])
    firsts = keys.groupBy("text1", "text2").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = written(keys.join(written(firsts, "first-texts"), ["text1", "text2"]).where("doc_id > first").select("doc_id").distinct(), "copies")

    stated = known.mapInArrow(_stated_anchors, "doc_id long, anchor long")
    everywhere = Window.partitionBy("anchor")
    shared = stated.select("doc_id", "anchor", (F.min("doc_id").over(everywhere) < F.max("doc_id").over(everywhere)).alias("shared")).where("shared")
    shared = shared.join(copies, "doc_id", "left_anti").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    edges = known.join(shared, "doc_id").select("doc_id", "text", "anchors").mapInArrow(_edges, "doc_id long, at int, edge long")
    source = F.min("doc_id").over(Window.partitionBy("edge"))
    repeats = edges.select("doc_id", "at", source.alias("source")).where("source < doc_id").groupBy("doc_id").agg(F.collect_list("at").alias("edges"))
    repeats = repeats.unionByName(copies.select("doc_id", F.array(F.lit(-1)).alias("edges")))
    out = known.join(repeats, "doc_id", "left").select("doc_id", "text", "edges")
    out = out.unionByName(unknown.withColumn("edges", F.lit(None).cast("array<int>")))
    return out.mapInArrow(_left_over, "doc_id long, n_words long, n_removed long, text string")


def without_repeats(documents: DataFrame) -> DataFrame:
    """As ``remove_repeats``, with a checksum in place of the text that is left."""
    return remove_repeats(documents).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
