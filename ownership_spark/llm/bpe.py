"""Byte-pair encoding and decoding of whole documents with batched merge rounds.

The symbols of many words lie in one flat array.  A round looks up every
adjacent pair in the sorted pair keys of the merge rules by binary search,
merges each word's pair of lowest rank wherever it stands, and sets finished
words aside.  Documents are then put together from their words' ids.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownership_spark.llm import vocabulary as vocabularies
from ownership_spark.llm.words import slices, split_words

_NO_RANK = np.iinfo(np.int64).max


class Encoder:
    """Encodes texts with one vocabulary and decodes ids."""

    def __init__(self, source: str):
        self.vocabulary = vocabularies.load(source)
        merges = np.array(self.vocabulary.merges, np.int64).reshape(-1, 3)
        self.base = np.int64(self.vocabulary.size)
        keys = merges[:, 0] * self.base + merges[:, 1]
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.merged = keys[order], order, merges[order, 2]
        self.tokens = self.vocabulary.token_bytes()

    def merge_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all pieces in one array, and where each piece starts in it."""
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(sizes)
        flat = np.frombuffer(b"".join(pieces), np.uint8)
        symbols = self.vocabulary.first[flat]
        symbols[ends - 1] = self.vocabulary.last[flat[ends - 1]]
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), sizes)
        ranks, merged = self._look_up(symbols, owner, np.arange(len(symbols)))
        done_symbols, done_owner = [np.zeros(0, np.int64)], [np.zeros(0, np.int32)]
        while len(symbols):
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(symbols)))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            keep = lowest < _NO_RANK
            done_symbols.append(symbols[~keep])
            done_owner.append(owner[~keep])
            chosen = np.flatnonzero((ranks == lowest) & keep)
            # In a run such as "aaaa" the same pair stands at neighbouring places: merge every other one.
            first = np.append(True, np.diff(chosen) != 1)[:len(chosen)]
            run_start = np.maximum.accumulate(np.where(first, np.arange(len(chosen)), 0))
            chosen = chosen[(np.arange(len(chosen)) - run_start) % 2 == 0]
            symbols[chosen] = merged[chosen]
            keep[chosen + 1] = False
            stale = np.zeros(len(symbols), bool)
            stale[chosen] = True
            symbols, owner, ranks, merged, stale = symbols[keep], owner[keep], ranks[keep], merged[keep], stale[keep]
            stale[:-1] |= stale[1:]
            at = np.flatnonzero(stale)
            ranks[at], merged[at] = self._look_up(symbols, owner, at)
        all_owner = np.concatenate(done_owner)
        order = np.argsort(all_owner, kind="stable")
        return np.concatenate(done_symbols)[order], np.searchsorted(all_owner[order], np.arange(len(pieces) + 1))

    def _look_up(self, symbols: np.ndarray, owner: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged symbol of the pairs that start at the places ``at``; none starts at a piece's last place."""
        after = np.minimum(at + 1, len(symbols) - 1)
        keys = symbols[at] * self.base + symbols[after]
        found = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        hit = (self.keys[found] == keys) & (owner[at] == owner[after]) & (after > at)
        return np.where(hit, self.ranks[found], _NO_RANK), self.merged[found]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts as one unsigned 32-bit array, and where each text starts in it."""
        words = split_words(texts)
        pieces, starts, names = self.vocabulary.cut(words.vocabulary)
        plain = [x[0] != "\n" for x in names]
        ids, at = self.merge_pieces([x.encode() for x, p in zip(names, plain) if p])
        if not all(plain):  # special tokens follow the merged pieces
            special = [self.vocabulary.special.get(x[1:], 0) for x, p in zip(names, plain) if not p]
            ids, at = np.append(ids, special), np.append(at, at[-1] + 1 + np.arange(len(special)))
            order = np.argsort(~np.array(plain), kind="stable")
            place = np.empty(len(names), np.int64)
            place[order] = np.arange(len(names))
            pieces = place[pieces]
        return gather(*gather(ids.astype(np.uint32), at, pieces, starts), words.codes, words.starts)

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text of some ids: their tokens, separated by spaces."""
        tokens = self.tokens
        return b" ".join([tokens[i] for i in ids.tolist()])


def gather(table: np.ndarray, at: np.ndarray, codes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings together the table entries ``table[at[code]:at[code + 1]]`` of all codes.

    Returns them with the places where the groups of codes at ``starts`` begin.
    """
    lengths = np.diff(at)[codes]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    places = np.arange(ends[-1]) + np.repeat(at[codes] - ends[:-1], lengths)
    return table[places], ends[starts]


def encode_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Each document's token ids and count: ``doc_id, ids array<int>, n_tokens``.

    Every row of ``documents`` yields a row, repeated rows and null keys
    included.  A null text counts as empty and has no ids.  Other columns
    are not read.
    """
    source = vocabularies.shipped(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value)
        for batch in slices(batches, "text", vocabularies.SLICE_BYTES):
            ids, starts = encoder.encode(batch.column("text"))
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists, pa.array(np.diff(starts))], ["doc_id", "ids", "n_tokens"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, ids array<int>, n_tokens long")


def round_trip_digests(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Checksums of each document's ids and of the text that they decode to.

    ``ids_sha256`` covers the ids as little-endian unsigned 32-bit integers,
    ``decoded_sha256`` the decoded text in UTF-8.  Rows as in
    ``encode_documents``.
    """
    source = vocabularies.shipped(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(source.value)
        for batch in slices(batches, "text", vocabularies.SLICE_BYTES):
            ids, starts = encoder.encode(batch.column("text"))
            ids = ids.astype("<u4", copy=False)
            each = [ids[a:b] for a, b in zip(starts[:-1], starts[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(np.diff(starts)),
                    pa.array([hashlib.sha256(x).hexdigest() for x in each], pa.string()),
                    pa.array([hashlib.sha256(encoder.decode(x)).hexdigest() for x in each], pa.string()),
                ],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


@lru_cache(maxsize=2)
def _encoder(source: str) -> Encoder:
    """The process's encoder for the text of a vocabulary file."""
    return Encoder(source)
