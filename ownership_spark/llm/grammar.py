"""Grammar-compressed arrays of token ids: frequent neighbours are replaced by new symbols, again and again.

A shard is a string of symbols and a list of rules.  Symbols below ``base``
are ids; symbol ``base + r`` stands for the two symbols of rule ``r``.  The
expansion length of every symbol is stored, so any stretch of ids can be read
without expanding what comes before it.

Bytes of a shard, little-endian: the four letters ``RPG1``; ``base``, the
number of rules and the number of symbols as unsigned 64-bit integers; then,
as unsigned 32-bit integers, the rules' left symbols, their right symbols,
their expansion lengths, and the string.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MAGIC = b"RPG1"
# A pair is replaced if it is found this often in a round.
MIN_PAIRS = 16
# Rounds end when one shortens the string by less than this share.
LEAST_GAIN = 0.03
_BUCKET_BITS = 20


@dataclass
class Shard:
    base: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    string: np.ndarray

    def to_bytes(self) -> bytes:
        head = np.array([self.base, len(self.left), len(self.string)], "<u8").tobytes()
        return b"".join([MAGIC, head, *(x.astype("<u4", copy=False).tobytes() for x in (self.left, self.right, self.lengths, self.string))])

    @classmethod
    def from_bytes(cls, data: bytes) -> Shard:
        if data[:4] != MAGIC:
            raise ValueError("not a grammar shard")
        base, rules, symbols = (int(x) for x in np.frombuffer(data, "<u8", 3, 4))
        body = np.frombuffer(data, "<u4", 3 * rules + symbols, 28)
        return cls(base, body[:rules], body[rules:2 * rules], body[2 * rules:3 * rules], body[3 * rules:])

    def expand(self, string: np.ndarray) -> np.ndarray:
        """The ids that some symbols stand for."""
        texts, at = self._texts()
        if not len(string):
            return np.zeros(0, np.uint32)
        lengths = np.diff(at)[string]
        ends = np.cumsum(lengths)
        return texts[np.arange(ends[-1]) + np.repeat(at[string] - (ends - lengths), lengths)]

    def _texts(self) -> tuple[np.ndarray, np.ndarray]:
        """The expansions of all symbols in one array, and where each begins."""
        sizes = np.concatenate((np.ones(self.base, np.int64), self.lengths.astype(np.int64)))
        at = np.concatenate(([0], np.cumsum(sizes)))
        flat = np.arange(self.base, self.base + len(self.left), dtype=np.uint32)
        while (rule := flat >= self.base).any():
            ends = np.cumsum(1 + rule)
            longer = np.empty(ends[-1], np.uint32)
            longer[ends - 1] = flat
            which = flat[rule] - self.base
            longer[ends[rule] - 2], longer[ends[rule] - 1] = self.left[which], self.right[which]
            flat = longer
        return np.concatenate((np.arange(self.base, dtype=np.uint32), flat)), at

    def read(self, start: int, stop: int) -> np.ndarray:
        """The ids from place ``start`` up to ``stop``; only the symbols that cover them are expanded."""
        sizes = np.ones(len(self.string), np.int64)
        rule = self.string >= self.base
        sizes[rule] = self.lengths[self.string[rule] - self.base]
        ends = np.cumsum(sizes)
        first, last = np.searchsorted(ends, [start, max(start, stop - 1)], side="right")
        skipped = int(ends[first - 1]) if first else 0
        return self.expand(self.string[first:last + 1])[start - skipped:stop - skipped]


def compress(ids: np.ndarray, base: int) -> Shard:
    """Replaces frequent neighbours by new symbols, many pairs in each round.

    A round counts all pairs, gives each frequent one a symbol, and replaces
    it wherever neither neighbouring pair is more frequent, so that no two
    replacements overlap.
    """
    string = ids.astype(np.uint32)
    left, right, lengths = ([np.zeros(0, np.uint32)] for _ in range(3))
    sizes = np.ones(base, np.uint32)
    while len(string) > 1:
        keys = (string[:-1].astype(np.uint64) << np.uint64(32)) | string[1:]
        buckets = (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _BUCKET_BITS)
        often = np.flatnonzero(np.bincount(buckets.view(np.int64), minlength=1 << _BUCKET_BITS)[buckets] >= MIN_PAIRS)
        pairs, which, counts = np.unique(keys[often], return_inverse=True, return_counts=True)
        weight = np.zeros(len(keys) + 2, np.int64)
        weight[often + 1] = np.where(counts >= MIN_PAIRS, counts, 0)[which]
        here = weight[1:-1]
        chosen = (here > weight[:-2]) & (here >= weight[2:])
        number = np.full(len(keys), -1, np.int64)
        number[often] = which
        uses = np.bincount(number[chosen], minlength=len(pairs))
        kept = uses >= MIN_PAIRS // 4
        symbol = len(sizes) + np.cumsum(kept) - 1
        at = np.flatnonzero(chosen)
        at = at[kept[number[at]]]
        if len(at) < LEAST_GAIN * len(string):
            break
        a, b = (pairs[kept] >> np.uint64(32)).astype(np.uint32), pairs[kept].astype(np.uint32)
        left.append(a)
        right.append(b)
        lengths.append(sizes[a] + sizes[b])
        sizes = np.concatenate((sizes, lengths[-1]))
        string[at] = symbol[number[at]]
        keep = np.ones(len(string), bool)
        keep[at + 1] = False
        string = string[keep]
    return Shard(base, np.concatenate(left), np.concatenate(right), np.concatenate(lengths), string)
