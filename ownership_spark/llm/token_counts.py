"""Exact token counts of whole documents without making any ids.

A piece of a word is a linked list of symbols.  A heap holds its adjacent
pairs by merge rank and place; popping the lowest pair merges it and adds
the pairs that the new symbol forms with its neighbours.  Every merge removes
one symbol, so the count is the number of first symbols less the merges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownership_spark.llm import vocabulary as vocabularies
from ownership_spark.llm.words import slices, split_words

# Documents with more tokens than this are marked as over the limit.
TOKEN_LIMIT = 2048
# Distinct pieces whose counts a Python process remembers between batches.
REMEMBERED_PIECES = 1_000_000


class Counter:
    """Counts the tokens of texts with one vocabulary."""

    def __init__(self, source: str):
        self.vocabulary = vocabularies.load(source)
        self.rules = {(a, b): (rank, merged) for rank, (a, b, merged) in enumerate(self.vocabulary.merges)}
        self.first, self.last = self.vocabulary.first.tolist(), self.vocabulary.last.tolist()
        self.known: dict[str, int] = {}

    def count_piece(self, piece: bytes) -> int:
        """The number of tokens that one piece of a word merges into."""
        rules, n = self.rules, len(piece)
        symbols = [self.first[b] for b in piece]
        symbols[-1] = self.last[piece[-1]]
        heap = [(rules[pair], i) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in rules]
        if not heap:
            return n
        heapify(heap)
        before, after = list(range(-1, n - 1)), list(range(1, n + 1))
        merges = 0
        while heap:
            (rank, merged), i = heappop(heap)
            j = after[i]
            # An entry is out of date once either of its symbols has changed or gone.
            if symbols[i] < 0 or j >= n or rules.get((symbols[i], symbols[j]), (-1,))[0] != rank:
                continue
            merges += 1
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if rule := rules.get((merged, symbols[k])):
                    heappush(heap, (rule, i))
            h = before[i]
            if h >= 0 and (rule := rules.get((symbols[h], merged))):
                heappush(heap, (rule, h))
        return n - merges

    def count(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each text."""
        words = split_words(texts)
        pieces, starts, names = self.vocabulary.cut(words.vocabulary)
        known = self.known
        if len(known) > REMEMBERED_PIECES:
            known.clear()
        for name in names:
            if name not in known:
                known[name] = 1 if name[0] == "\n" else self.count_piece(name.encode())
        each = np.fromiter(map(known.__getitem__, names), np.int64, len(names))
        by_word = _sums(each[pieces], starts)
        return _sums(by_word[words.codes], words.starts)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The sum of ``values`` between each start and the next."""
    return np.diff(np.concatenate(([0], np.cumsum(values)))[starts])


@lru_cache(maxsize=2)
def _counter(source: str) -> Counter:
    return Counter(source)


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Each document's size in UTF-8 bytes and in tokens: ``doc_id, n_bytes, n_tokens, over_limit``.

    Every row of ``documents`` yields a row, repeated rows and null keys
    included.  A null text counts as empty: no bytes, no tokens.  Other
    columns are not read.
    """
    source = vocabularies.shipped(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(source.value)
        for batch in slices(batches, "text", vocabularies.SLICE_BYTES):
            texts = batch.column("text")
            tokens = counter.count(texts)
            size = pc.cast(pc.fill_null(pc.binary_length(texts), 0), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), size, pa.array(tokens), pa.array(tokens > limit)], ["doc_id", "n_bytes", "n_tokens", "over_limit"]
            )

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
