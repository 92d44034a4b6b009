"""White-space words of text columns as flat arrays, for functions that run over Arrow batches.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return.  Each distinct word of a slice is looked at
once; documents are held as codes into the slice's vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time, in bytes; one longer document is handled alone.
SLICE_BYTES = 4 << 20


@dataclass
class Words:
    """Words of some documents: document i has ``codes[starts[i]:starts[i + 1]]`` into ``vocabulary``."""

    starts: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word in text order, the same in every task."""
        if not len(self.vocabulary):
            return np.zeros(0, np.uint64)
        each = pd.util.hash_array(self.vocabulary.to_numpy(zero_copy_only=False), categorize=False)
        return each[self.codes]


def split_words(texts: pa.Array) -> Words:
    """The words of each text; null counts as empty."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    starts = lists.offsets.to_numpy().astype(np.int64)
    flat = lists.values[starts[0]:starts[-1]] if len(lists) else lists.values
    starts = starts - starts[0]
    encoded = flat.dictionary_encode()
    codes = encoded.indices.to_numpy(zero_copy_only=False)
    vocabulary = encoded.dictionary
    blank = pc.index(vocabulary, "").as_py()
    if blank >= 0:  # leading and trailing white space yields empty strings
        real = codes != blank
        starts = np.concatenate(([0], np.cumsum(real)))[starts]
        codes = codes[real]
    return Words(starts, codes, vocabulary)


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that ``column`` holds about ``size`` bytes at a time."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, to - at)
            at = to
