"""Near copies among documents by order min hashing and banded alignment.

A document is described by twelve sketches.  Each draws, by a hash of its own,
the two smallest of the document's five-word sequences, numbered where they
occur more than once, and keeps them in the order of the text.  Two documents
agree in a sketch about as often as they share their sequences in the same
order, so copies with scattered edits agree in some, while a shared passage or
the same words in another order seldom suffice.  Documents that share 80% or
more of their five-word sequences are all but sure to agree in one.  Below that
limit copies may go unseen, the more so the less they share: of those with one
word in ten changed about a tenth do.

Documents that agree in a sketch form a group, and each is compared with the
group's first.  This connects most copies.  In groups that still fall into
parts, every document then meets every document of the other parts, so no link
within a group is missed.  Most of these meetings end early: parts that another
link has joined need no more, and an edit changes two pairs of neighbouring
words at most, so counts of such pairs rule out most documents that differ.
Large groups are cut into blocks, and every two blocks meet in a task of their
own.  A comparison aligns the two word lists within the band that the allowed
edits span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ownership_spark.llm.links import connected
from ownership_spark.llm.words import slices, split_words
from ownership_spark.session import written

SEQUENCE = 5
SKETCHES = 12
# Least share of words that an alignment leaves unchanged.
SIMILARITY = 0.8
# Cells of a band that are laid out at once; longer documents are aligned row by row.
BAND_CELLS = 12_000_000
# Words up to which a document is aligned by bits, which is faster for short ones.
BITS = 1000
# Numbers into which pairs of neighbouring words are counted.
BUCKETS = 512
# Words and documents of a group that are compared with each other in one task, on average.
BLOCK_WORDS = 500_000
BLOCK = 256

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint64(0xFFFFFFFFFFFFFFFF)


def _mix(x: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit numbers so that every bit depends on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_sequences(hashes: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every run of ``length`` words of a document, and where each document's begin.

    A shorter document has one run, all its words; an empty one has none.
    """
    counts = np.diff(starts)
    runs = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    at = np.concatenate(([0], np.cumsum(runs)))
    first = np.arange(at[-1]) + np.repeat(starts[:-1] - at[:-1], runs)
    end = np.repeat(starts[1:], runs)
    out = np.zeros(len(first), np.uint64)
    for i in range(length):
        place = first + i
        word = hashes[np.minimum(place, len(hashes) - 1)] if len(hashes) else hashes
        out = out * _ODD + np.where(place < end, word, np.uint64(0))
    return _mix(out), at


def sketches(hashes: np.ndarray, starts: np.ndarray, count: int = SKETCHES) -> np.ndarray:
    """The order min hash sketches, one row for each document; documents without words have zeros."""
    runs, at = word_sequences(hashes, starts, SEQUENCE)
    out = np.zeros((len(starts) - 1, count), np.uint64)
    full = np.flatnonzero(np.diff(at))
    if not len(full):
        return out
    owner = np.repeat(np.arange(len(starts) - 1), np.diff(at)).astype(np.uint64)
    # Number the occurrences of a sequence within its document.
    own = runs ^ _mix(owner + np.uint64(1))
    order = np.argsort(own, kind="stable")
    same = np.append(False, own[order][1:] == own[order][:-1])
    place = np.arange(len(own))
    number = np.empty(len(own), np.uint64)
    number[order] = place - np.maximum.accumulate(np.where(same, 0, place))
    labelled = runs + number * _ODD
    begin, sizes = at[full], np.diff(at)[full]
    for k in range(count):
        drawn = _mix(labelled ^ _mix(np.uint64([k + 1])))
        least = np.minimum.reduceat(drawn, begin)
        where = drawn == np.repeat(least, sizes)
        drawn[where] = _LAST
        second = np.minimum.reduceat(drawn, begin)
        spot, other = (np.minimum.reduceat(np.where(x, place, len(place)), begin) for x in (where, drawn == np.repeat(second, sizes)))
        before = spot < other
        pair = np.where(before, least, second) * _ODD + np.where(before, second, least)
        out[full, k] = _mix(pair + np.uint64(k))
    return out


def text_keys(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Two hashes of each document's words in order."""
    counts = np.diff(starts)
    place = (np.arange(len(hashes)) - np.repeat(starts[:-1], counts)).astype(np.uint64)
    out = np.zeros((2, len(counts)), np.uint64)
    for k in range(2):
        terms = _mix(hashes ^ _mix(place * np.uint64(2) + np.uint64(k)))
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(terms)))
        out[k] = sums[starts[1:]] - sums[starts[:-1]]
    return out


def described(documents: DataFrame) -> DataFrame:
    """``doc_id, text1, text2, words, sketches`` of every document with words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            words = split_words(batch.column("text"))
            hashes = words.hashes()
            found = sketches(hashes, words.starts)
            one, two = text_keys(hashes, words.starts).view(np.int64)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(found.view(np.int64).ravel()), SKETCHES).cast(pa.list_(pa.int64()))
            rows = pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(one), pa.array(two), pa.array(words.counts, pa.int64()), lists], ["doc_id", "text1", "text2", "words", "sketches"])
            yield rows.filter(pa.array(words.counts > 0))

    rows = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, text1 long, text2 long, words long, sketches array<long>")


def edits_within(x: np.ndarray, y: np.ndarray, most: int) -> bool:
    """Whether at most ``most`` insertions, deletions and replacements turn ``x`` into ``y``."""
    if abs(len(x) - len(y)) > most:
        return False
    size = int(max(x.max(initial=0), y.max(initial=0))) + 1
    common = np.minimum(np.bincount(x, minlength=size), np.bincount(y, minlength=size)).sum() if size < 1 << 20 else min(len(x), len(y))
    if max(len(x), len(y)) - common > most:  # every word without a partner takes an edit
        return False
    if 0 < len(x) <= BITS:
        return _by_bits(x, y, most)
    band = min(most, max(8, abs(len(x) - len(y))))
    while True:
        wide = (2 * band + 1) * (len(x) + 1) > BAND_CELLS
        if (_by_rows if wide else _by_diagonals)(x, y, band):
            return True
        if band >= most:
            return False
        band = min(most, band * 4)


def _by_bits(x: np.ndarray, y: np.ndarray, most: int) -> bool:
    """As ``edits_within``: a column of the table of edits is held as the bits of its steps up and down (Myers, Hyyrö)."""
    places: dict[int, int] = {}
    for i, word in enumerate(x.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every, last = (1 << len(x)) - 1, len(x) - 1
    up, down, edits = every, 0, len(x)
    for left, word in zip(range(len(y) - 1, -1, -1), y.tolist()):
        same = places.get(word, 0)
        level = (((same & up) + up) ^ up) | same
        rise, fall = down | (every & ~(level | up)), up & level
        edits += (rise >> last & 1) - (fall >> last & 1)
        if edits - left > most:
            return False
        rise, same = rise << 1 | 1, same | down
        up, down = (fall << 1 | ~(same | rise)) & every, rise & same & every
    return edits <= most


def _by_diagonals(x: np.ndarray, y: np.ndarray, band: int) -> bool:
    """As ``edits_within``: how far each diagonal gets with no edit, with one, and so on."""
    n, m = len(x), len(y)
    padded = np.full(n + 2 * band + 1 + max(0, m - n), -2, np.int64)
    padded[band:band + m] = y[:len(padded) - band]
    differs = np.lib.stride_tricks.sliding_window_view(padded, n + 1)[:2 * band + 1] != np.append(x, -1)
    until = np.where(differs, np.arange(n + 1, dtype=np.int32), np.int32(n))
    until = np.minimum.accumulate(until[:, ::-1], axis=1)[:, ::-1]
    shift = np.arange(-band, band + 1)
    last = np.minimum(n, m - shift)  # a diagonal ends with either list
    every = np.arange(len(shift))
    nowhere = np.int64(-1 << 40)
    reach = np.full(len(shift) + 2, nowhere)
    reach[band + 1] = until[band, 0]
    goal = m - n + band
    for _ in range(band):
        if reach[goal + 1] >= n:
            return True
        step = np.maximum(np.maximum(reach[1:-1] + 1, reach[:-2]), reach[2:] + 1)
        step = np.minimum(step, last)
        open_ = (step >= 0) & (step + shift >= 0)
        reach[1:-1] = np.where(open_, until[every, np.clip(step, 0, n)], nowhere)
    return bool(reach[goal + 1] >= n)


def _by_rows(x: np.ndarray, y: np.ndarray, most: int) -> bool:
    """As ``edits_within``, with one row of the band in memory at a time."""
    n, m, width = len(x), len(y), 2 * most + 1
    far = np.int64(1 << 40)
    offset = np.arange(width)
    row = np.where((offset >= most) & (offset - most <= m), offset - most, far)
    padded = np.full(n + width + m, -2, np.int64)
    padded[most:most + m] = y
    for i in range(1, n + 1):
        column = i + offset - most
        replaced = row + (padded[i - 1:i - 1 + width] != x[i - 1])
        new = np.minimum(replaced, np.append(row[1:], far) + 1)
        new = np.where((column >= 1) & (column <= m), new, far)
        if column[0] <= 0 <= column[-1]:
            new[-column[0]] = i
        row = np.minimum.accumulate(new - offset) + offset  # insertions run along the row
        row = np.where((column >= 0) & (column <= m), row, far)
        if row.min() > most:
            return False
    return bool(row[m - n + most] <= most)


def _aligned(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """``a, b, near`` for pairs of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(iter([whole]), "text_a"):
                both = pa.chunked_array([batch.column("text_a"), batch.column("text_b")]).combine_chunks()
                words = split_words(both)
                each = np.split(words.codes.astype(np.int64), words.starts[1:-1])
                near = []
                for x, y in zip(each[:batch.num_rows], each[batch.num_rows:]):
                    near.append(edits_within(x, y, int((1 - least) * max(len(x), len(y)) + 1e-9)))
                yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(near, pa.bool_())], ["a", "b", "near"])

    rows = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
    rows = rows.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    return rows.mapInArrow(run, "a long, b long, near boolean")


def neighbour_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often pairs of neighbouring words fall into each bucket, one row for each document; its ends count as words."""
    counts = np.diff(starts)
    at = starts - starts[0] + np.arange(len(starts))  # one more pair than words
    left, right = np.zeros((2, at[-1]), np.uint64)
    place = np.arange(counts.sum()) + np.repeat(np.arange(len(counts)), counts)
    left[place + 1], right[place] = hashes, hashes
    bucket = (_mix(left * _ODD + right) % np.uint64(BUCKETS)).astype(np.int64)
    owner = np.repeat(np.arange(len(counts)), counts + 1)
    return np.bincount(owner * BUCKETS + bucket, minlength=len(counts) * BUCKETS).reshape(-1, BUCKETS).astype(np.int32)


def _joined(part: pa.Table, least: float) -> list[tuple[int, int]]:
    """Links that join the parts of a group, within a block of it or between two blocks."""
    ids, component, block = (part.column(c).to_numpy() for c in ("doc_id", "component", "block"))
    at, between = part.column("at")[0].as_py(), part.column("one")[0] != part.column("other")[0]
    drawn = part.column("sketches").combine_chunks().flatten().to_numpy().reshape(-1, SKETCHES)
    words = split_words(part.column("text").combine_chunks())
    codes, sizes = np.split(words.codes.astype(np.int64), words.starts[1:-1]), np.diff(words.starts)
    pairs = neighbour_counts(words.hashes(), words.starts)
    _, root = np.unique(component, return_inverse=True)
    found = []
    for i in range(len(ids) - 1):
        later = np.arange(i + 1, len(ids))
        later = later[(root[later] != root[i]) & ((block[later] != block[i]) | (not between))]
        # Two documents that agree in several sketches are compared in the group of the first.
        later = later[(drawn[later] == drawn[i]).argmax(axis=1) == at]
        most = ((1 - least) * np.maximum(sizes[later], sizes[i]) + 1e-9).astype(np.int64)
        change = pairs[later] - pairs[i]
        apart = np.maximum(np.maximum(change, 0).sum(axis=1), np.maximum(-change, 0).sum(axis=1))
        for j, edits in zip(later[apart <= 2 * most], most[apart <= 2 * most]):
            if root[i] != root[j] and edits_within(codes[i], codes[j], int(edits)):
                found.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return found


def _remaining_links(members: DataFrame, texts: DataFrame, links: DataFrame, least: float) -> DataFrame:
    """``a, b``: links between documents of a group that ``links`` leave unconnected."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("meeting", "ascending"), ("doc_id", "ascending")]).combine_chunks()
        meeting = rows.column("meeting").to_numpy()
        starts = np.flatnonzero(np.append(True, meeting[1:] != meeting[:-1]))
        found = [x for a, n in zip(starts, np.diff(np.append(starts, len(rows)))) for x in _joined(rows.slice(a, n), least)]
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()), "b": pa.array([b for _, b in found], pa.int64())})

    members = members.join(connected(links).withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    members = written(members, "group-members")
    blocks = F.ceil(F.greatest(F.sum("words") / BLOCK_WORDS, F.count(F.lit(1)) / BLOCK)).cast("int")
    parted = members.groupBy("key").agg(blocks.alias("blocks"), (F.count(F.lit(1)) * F.count(F.lit(1))).alias("pairs"), F.min("component").alias("low"), F.max("component").alias("high"))
    parted = written(parted.where("low < high").select("key", "blocks", "pairs"), "parted-groups")
    bundles = 1 + (parted.agg(F.sum("pairs")).first()[0] or 0) // (BLOCK * BLOCK)
    cut = members.join(parted.drop("pairs"), "key").withColumn("block", F.pmod(F.xxhash64("doc_id"), "blocks").cast("int"))
    cut = cut.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cut = cut.select("doc_id", "component", "at", "key", "sketches", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"))
    cut = cut.withColumn("meeting", F.xxhash64("key", "one", "other")).drop("key").join(texts, "doc_id")
    return written(cut.groupBy(F.pmod("meeting", F.lit(bundles))).applyInArrow(run, "a long, b long"), "remaining-links")


def near_duplicates(documents: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """``doc_id, component_id, kept`` of every document: its group's least ``doc_id``, and whether that is its own.

    Documents are near copies if they share 80% of their five-word sequences
    and aligning their words leaves the share ``least`` of the longer one
    unchanged; many that share fewer sequences are found as well.  Copies of
    copies belong to the same group.  Documents that differ in white space only are copies.  Null, empty
    and blank texts are nobody's copies.  Rows that share a ``doc_id`` are one
    document; rows without one are left out.
    """
    found = written(described(documents), "sketches")
    classes = found.groupBy("text1", "text2").agg(F.min(F.struct("doc_id", "words", "sketches")).alias("first"))
    classes = written(classes.select("text1", "text2", "first.*"), "texts")
    copies = found.join(classes.select("text1", "text2", F.col("doc_id").alias("b")), ["text1", "text2"]).select(F.col("doc_id").alias("a"), "b")

    members = classes.select("doc_id", "words", F.posexplode("sketches").alias("at", "sketch"), "sketches").withColumn("key", F.xxhash64("sketch", "at"))
    groups = written(members.groupBy("key").agg(F.min("doc_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1").select("key", "b"), "groups")
    members = written(members.drop("sketch").join(groups, "key"), "members")
    pairs = written(members.where("doc_id <> b").select(F.col("doc_id").alias("a"), "b").distinct(), "pairs")
    needed = members.select("doc_id").distinct()
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(needed, "doc_id", "left_semi")
    texts = written(texts, "needed-texts")
    near = written(_aligned(pairs, texts, least).where("near").select("a", "b"), "compared")
    links = copies.where("a <> b").unionByName(near).unionByName(_remaining_links(members.drop("b"), texts, near, least))
    groups = connected(links)
    out = documents.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id")).distinct().join(groups, F.col("doc_id") == F.col("id"), "left")
    component = F.coalesce("component", "doc_id")
    return out.select("doc_id", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """One document of each group of near copies, with its columns; rows without a ``doc_id`` all stay."""
    kept = near_duplicates(documents).where("kept").select("doc_id")
    rows = documents.select(F.struct(*documents.columns).alias("document"), "doc_id")
    again = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
    firsts = rows.join(kept, "doc_id", "left_semi").withColumn("again", again).where("again = 1")
    return firsts.select("document.*").unionByName(rows.where("doc_id is null").select("document.*"))
