"""Token-id files of whole corpora: grammar-compressed shards in document order, and their reader.

Documents are range partitioned by key, encoded with the tokenizers library
and cut into shards of whole documents.  A shard is one row of a Parquet
dataset, so Spark's committer decides which attempt of a task counts; its
``data`` holds the ids as described in ``grammar``.  ``part`` is the lowest
key of the task that wrote it and ``start`` its first id's place within that
task, which puts the shards of the whole corpus in order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ownership_spark.llm import vocabulary as vocabularies
from ownership_spark.llm.bpe import gather
from ownership_spark.llm.grammar import Shard, compress
from ownership_spark.llm.words import slices, split_words
from ownership_spark.session import scratch_path

SHARD_IDS = 1 << 20
# The id that ends each document.
END_ID = 2
# Distinct words whose ids a Python process remembers between batches.
REMEMBERED_WORDS = 800_000

_SHARDS = "part long, start long, doc_ids array<long>, sizes array<long>, data binary"


class LibraryEncoder:
    """Encodes texts with the tokenizers library, each distinct word once.

    White space never changes how its neighbours are encoded, so the ids of a
    text are those of its words in order.
    """

    def __init__(self, source: str):
        self.vocabulary = vocabularies.load(source)
        self.letters = {byte: letter for letter, byte in self.vocabulary.letters.items()}
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.table, self.at = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        pieces, starts, names = self.vocabulary.cut(pa.array(words, pa.string()))
        merge, letters = self.vocabulary.tokenizer.model.tokenize, self.letters
        ids = [
            [self.vocabulary.special.get(name[1:], 0)] if name[0] == "\n" else [t.id for t in merge("".join([letters[b] for b in name.encode()]))]
            for name in names
        ]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter((i for each in ids for i in each), np.uint32, int(sizes.sum()))
        table, at = gather(flat, np.concatenate(([0], np.cumsum(sizes))), pieces, starts)
        self.slots.update(zip(words, range(len(self.slots), len(self.slots) + len(words))))
        self.at = np.concatenate((self.at, self.at[-1] + at[1:]))
        self.table = np.concatenate((self.table, table))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text starts in it."""
        words = split_words(texts)
        vocabulary = words.vocabulary.to_pylist()
        if len(self.slots) > REMEMBERED_WORDS:
            self.forget()
        if new := [w for w in vocabulary if w not in self.slots]:
            self._learn(new)
        slots = np.fromiter(map(self.slots.__getitem__, vocabulary), np.int64, len(vocabulary))
        return gather(self.table, self.at, slots[words.codes], words.starts)


@lru_cache(maxsize=2)
def _encoder(source: str) -> LibraryEncoder:
    return LibraryEncoder(source)


def write_token_files(documents: DataFrame, path: str, tokenizer_path: str | None = None, end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Writes the ids of every document, each followed by ``end_id``, in ascending ``doc_id`` order.

    A null text counts as empty: only its end id is written.  Rows that share
    a ``doc_id`` are all written, next to each other; a null key comes first.
    A shard holds about ``shard_ids`` ids and at least one whole document.
    """
    source = vocabularies.shipped(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value)
        part, start, keys, texts, held = None, 0, [], [], 0

        def shard() -> pa.RecordBatch:
            nonlocal start, keys, texts, held
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            data = compress(np.concatenate(texts), encoder.vocabulary.size).to_bytes()
            columns = [[part], [start], [keys], [sizes.tolist()], [data]]
            start, keys, texts, held = start + int(sizes.sum()), [], [], 0
            types = (pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["part", "start", "doc_ids", "sizes", "data"])

        for batch in slices(batches, "text", vocabularies.SLICE_BYTES):
            ids, at = encoder.encode(batch.column("text"))
            ids, at = np.insert(ids, at[1:], end_id), at + np.arange(len(at))
            doc_ids = batch.column("doc_id").to_pylist()
            part = doc_ids[0] if not start and not keys else part
            begin = 0
            while begin < len(doc_ids):  # as many whole documents as the shard still takes
                to = max(begin + 1, int(np.searchsorted(at, at[begin] + shard_ids - held, side="right")) - 1)
                keys += doc_ids[begin:to]
                texts += [ids[a:b] for a, b in zip(at[begin:to], at[begin + 1:to + 1])]
                held += int(at[to] - at[begin])
                begin = to
                if held >= shard_ids or begin < len(doc_ids):
                    yield shard()
        if keys:
            yield shard()

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(run, _SHARDS).write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """What token files hold, per document: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.  The checksum covers
    the ids as little-endian unsigned 32-bit integers, read from the files.
    """
    shards = spark.read.schema(_SHARDS).parquet(path)
    # One row for each task that wrote: small enough to run through in order.
    parts = shards.select("part", F.aggregate("sizes", F.lit(0).cast("long"), lambda a, x: a + x).alias("ids")).groupBy("part").agg(F.sum("ids").alias("ids"))
    before = Window.orderBy(F.col("part").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(F.col("part").alias("of"), F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, start, keys, sizes, data in zip(*(batch.column(c) for c in ("part", "start", "doc_ids", "sizes", "data"))):
                shard = Shard.from_bytes(data.as_py())
                ids = shard.expand(shard.string).astype("<u4", copy=False)
                sizes = sizes.values.to_numpy()
                ends = np.cumsum(sizes)
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(ends - sizes, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part.as_py()] * len(sizes), pa.int64()), keys.values, pa.array(start.as_py() + ends - sizes), pa.array(sizes), pa.array(checks, pa.int64())],
                    ["part", "doc_id", "start", "n_tokens", "ids_crc32"],
                )

    rows = shards.mapInArrow(run, "part long, doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.join(parts, F.col("part").eqNullSafe(F.col("of"))).select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def read_ids(data: bytes, sizes: list[int], document: int) -> np.ndarray:
    """The ids of one document of a shard, without expanding the others."""
    start = sum(sizes[:document])
    return Shard.from_bytes(data).read(start, start + sizes[document])


def stored_and_read_back(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Writes token files into a fresh folder beside the checkpoints and reads them back."""
    path = scratch_path(documents.sparkSession, "token-files")
    write_token_files(documents, path, tokenizer_path)
    return read_token_files(documents.sparkSession, path)
