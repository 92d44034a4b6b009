"""Alignment of two tokenizers over the same texts, and which of their tokens go together.

Both token lists of a text are cut where tokens of both end at the same byte.
Most tokens do so one by one: from a common end on, the two arrays of ends
agree at the current shift between their places, and doubling steps find how
long.  Where they part, the side that lags behind moves on until both meet
again, which sets the new shift.

Tokens that end together are linked.  The shorter of the two is then the end of
the longer, so the vocabularies alone tell which pairs can ever be linked: at
most one for each byte of each token.  Counts of all pairs thus fit into one
array of fixed size, whatever the corpus holds.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ownership_spark.llm import vocabulary as vocabularies
from ownership_spark.llm.bpe import gather
from ownership_spark.llm.words import slices
from ownership_spark.session import written

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECES_FILE = "piece_bpe_32k.model"
# How byte-level vocabularies split text before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Text aligned at a time, in bytes.
SLICE_BYTES = 4 << 20
# Ends are compared as bytes: so many for each.
_WIDTH = 4


class Tokenizers:
    """A byte-level vocabulary (A) and a sentence-piece model (B)."""

    def __init__(self, byte_level: str, pieces: bytes):
        spec = json.loads(byte_level)
        letters = vocabularies._byte_letters()
        known = {bytes(letters[c] for c in name): i for name, i in spec["model"]["vocab"].items() if all(c in letters for c in name)}
        merges = [m.replace(" ", "") if isinstance(m, str) else "".join(m) for m in spec["model"]["merges"]]
        made = [spec["model"]["vocab"][m] for m in merges]
        if made != sorted(made) or spec["normalizer"]:
            raise ValueError("only byte-level vocabularies in merge order are supported")
        # Ids in merge order serve as ranks for the faster of the two libraries; no special tokens are looked for.
        self.a = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=known, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.a_bytes = [b""] * (max(known.values()) + 1)
        for token, i in known.items():
            self.a_bytes[i] = token
        self.b_bytes = [self._piece(i) for i in range(self.b.get_piece_size())]
        self.pairs = self._linkable()
        # Every id with what may follow it: more tokens of its side, the other side, the next group or the end.
        numbers = [[str(i) for i in range(len(x))] for x in (self.a_bytes, self.b_bytes)]
        self.written = pa.array([n + mark for side, marks in zip(numbers, (",|", [",", ";", ""])) for mark in marks for n in side], pa.string())

    def _piece(self, i: int) -> bytes:
        name = self.b.id_to_piece(i)
        return bytes([int(name[3:-1], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()

    def _linkable(self) -> np.ndarray:
        """The pairs that can end together, as sorted numbers a * (size of B) + b."""
        ids_a, ids_b = defaultdict(list), defaultdict(list)
        for ids, tokens in ((ids_a, self.a_bytes), (ids_b, self.b_bytes)):
            for i, token in enumerate(tokens):
                ids[token].append(i)
        found = {(a, b) for a, token in enumerate(self.a_bytes) for k in range(len(token)) for b in ids_b.get(token[k:], ())}
        found |= {(a, b) for b, token in enumerate(self.b_bytes) for k in range(len(token)) for a in ids_a.get(token[k:], ())}
        return np.sort(np.array(list(found), np.int64).reshape(-1, 2) @ [len(self.b_bytes), 1])

    def encode(self, parts: list[str]) -> tuple[Side, Side, np.ndarray]:
        """Both sides' tokens of text parts that start with a space, and which parts a side alters; these have no tokens."""
        a = [self.a.encode_ordinary(part) for part in parts]
        b = [ids[1:] for ids in self.b.encode(["a" + part for part in parts], num_threads=1)]  # the model leads texts with a space
        whole = [part.encode() for part in parts]
        read = [[b"".join(map(tokens.__getitem__, ids)) for ids in side] for side, tokens in ((a, self.a_bytes), (b, self.b_bytes))]
        altered = np.fromiter((not x == y == z for x, y, z in zip(whole, *read)), bool, len(parts))
        for i in np.flatnonzero(altered):
            a[i], b[i] = [], []
        return Side.of(a, self.a_bytes), Side.of(b, self.b_bytes), altered


@dataclass
class Side:
    """One side's tokens of some parts, the byte where each ends and the place where each part starts."""

    ids: np.ndarray
    ends: np.ndarray
    starts: np.ndarray

    @staticmethod
    def of(lists: list[list[int]], tokens: list[bytes]) -> Side:
        flat = list(chain.from_iterable(lists))
        ends = np.cumsum(np.fromiter((len(tokens[i]) for i in flat), np.int64, len(flat)))
        return Side(np.array(flat, np.int64), ends, np.concatenate(([0], np.cumsum([len(x) for x in lists], dtype=np.int64))))


def _cut(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts led by a space and cut before each space that follows a visible ASCII character or a letter from U+00C0 to U+00FF."""
    led = pc.binary_join_element_wise("", pc.fill_null(texts, ""), " ")
    ends = np.frombuffer(led.buffers()[1], np.int32)[led.offset:led.offset + len(led) + 1]
    data = np.frombuffer(led.buffers()[2], np.uint8)
    before = data[ends[0]:ends[-1] - 1]
    visible = (before > 0x20) & (before < 0x7F)
    visible[1:] |= (before[1:] >= 0x80) & (before[:-1] == 0xC3)
    cut = np.zeros(ends[-1] - ends[0] + 1, bool)
    cut[1:-1] = visible & (data[ends[0] + 1:ends[-1]] == 0x20)
    cut[ends - ends[0]] = True
    at = np.flatnonzero(cut).astype(np.int32) + ends[0]
    return pa.StringArray.from_buffers(len(at) - 1, pa.py_buffer(at), led.buffers()[2]), np.searchsorted(at, ends)


def common_runs(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Rows ``i, j, n``: ``a[i:i + n]`` equals ``b[j:j + n]``, and no other values are in both.

    Both arrays ascend and end alike.
    """
    x, y = (v.astype(f"<i{_WIDTH}").tobytes() for v in (a, b))
    a, b = a.tolist(), b.tolist()
    i = j = 0
    runs = []
    while i < len(a):
        while a[i] != b[j]:
            if a[i] < b[j]:
                i += 1
            else:
                j += 1
        n, step, most = 1, 1, min(len(a) - i, len(b) - j)
        growing = True
        while step:
            p, q = (i + n) * _WIDTH, (j + n) * _WIDTH
            if n + step <= most and x[p:p + step * _WIDTH] == y[q:q + step * _WIDTH]:
                n += step
                step = step * 2 if growing else step // 2
            else:
                growing = False
                step //= 2
        runs.append((i, j, n))
        i, j = i + n, j + n
    return np.array(runs, np.int64).reshape(-1, 3)


def _aligned_parts(both: Tokenizers, a: Side, b: Side) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The groups of each part in writing, all links as places in ``both.pairs``, and where each part's links start."""
    i, j, n = common_runs(a.ends, b.ends).T
    within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    last_a, last_b = np.repeat(i, n) + within, np.repeat(j, n) + within  # the last tokens of every group
    links = np.searchsorted(both.pairs, a.ids[last_a] * len(both.b_bytes) + b.ids[last_b])
    # A token is written behind those of its own side and those that the other side has in groups before it.
    code_a, code_b = a.ids.copy(), b.ids + 2 * len(both.a_bytes)
    code_a[last_a] += len(both.a_bytes)
    code_b[last_b] += len(both.b_bytes)
    code_b[b.starts[1:][np.diff(b.starts) > 0] - 1] += len(both.b_bytes)
    groups_a, groups_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)  # their sizes
    codes = np.empty(len(code_a) + len(code_b), np.int64)
    codes[np.arange(len(code_a)) + np.repeat(last_b + 1 - groups_b, groups_a)] = code_a
    codes[np.arange(len(code_b)) + np.repeat(last_a + 1, groups_b)] = code_b
    tokens = pa.ListArray.from_arrays(pa.array((a.starts + b.starts).astype(np.int32)), both.written.take(pa.array(codes)))
    return pc.binary_join(tokens, ""), links, np.searchsorted(last_a, a.starts)


def aligned(both: Tokenizers, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, tuple[np.ndarray, np.ndarray]]:
    """Each text's tokens on both sides, its groups in writing, and all links with the place where each text's start.

    No token of either side goes on from a visible character to a space, so
    texts are cut there, and each distinct part is encoded and aligned once.
    """
    parts, starts = _cut(texts)
    parts = parts.dictionary_encode()
    codes = parts.indices.to_numpy().astype(np.int64)
    a, b, altered = both.encode(parts.dictionary.to_pylist())
    groups, links, at = _aligned_parts(both, a, b)
    sizes = np.diff(starts)
    kept = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) > 0
    kept &= np.add.reduceat(altered[codes], starts[:-1], dtype=np.int64) == 0
    codes = codes[np.repeat(kept, sizes)]
    starts = np.concatenate(([0], np.cumsum(sizes * kept)))
    n_a, n_b = (np.diff(np.concatenate(([0], np.cumsum(np.diff(side.starts)[codes])))[starts]) for side in (a, b))
    lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), groups.take(pa.array(codes)))
    return n_a, n_b, pc.binary_join(lists, ";"), gather(links.astype(np.int32), at, codes, starts)


@lru_cache(maxsize=2)
def _loaded(byte_level: str, pieces: bytes) -> Tokenizers:
    return Tokenizers(byte_level, pieces)


def align_documents(documents: DataFrame, byte_level_path: str | None = None, pieces_path: str | None = None) -> DataFrame:
    """How the tokens of two tokenizers go together in every document.

    Returns ``doc_id, n_a, n_b`` (tokens), ``n_groups`` (between common ends),
    ``n_links`` (pairs of tokens that end together), ``n_best`` (links whose
    pair is found most often of all pairs with that B token, ties included),
    ``count_sum`` (over the links, how often their pair is found in all
    documents) and ``groups_sha256``, a checksum of the groups written as
    ``a1,a2|b1;a3|b2,b3``.  Documents with a null or empty text, or one that a
    tokenizer alters, have no tokens: zeros and an empty checksum.  Every row
    yields a row and counts, repeated rows and null keys included.  Other
    columns are not read.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    context = documents.sparkSession.sparkContext
    with open(byte_level_path or os.path.join(folder, BYTE_LEVEL_FILE), encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces_path or os.path.join(folder, PIECES_FILE), "rb") as file:
        pieces = file.read()
    models = context.broadcast((byte_level, pieces))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _loaded(*models.value)
        for batch in slices(batches, "text", SLICE_BYTES):
            n_a, n_b, groups, (links, starts) = aligned(both, batch.column("text"))
            sums = [hashlib.sha256(x).hexdigest() if x else "" for x in groups.cast(pa.binary()).to_pylist()]
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(links))
            columns = [batch.column("doc_id"), pa.array(n_a), pa.array(n_b), pa.array(sums, pa.string()), lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "groups_sha256", "links"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = written(rows.mapInArrow(align, "doc_id long, n_a long, n_b long, groups_sha256 string, links array<int>"), "alignments")

    both = _loaded(byte_level, pieces)
    size = len(both.pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += np.bincount(batch.column("links").flatten().to_numpy(), minlength=size)
        pair = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(total[pair])], ["pair", "n"])

    counts = np.zeros(size, np.int64)
    found = rows.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column("pair").to_numpy()] = found.column("n").to_numpy()
    of_b = both.pairs % len(both.b_bytes)
    highest = np.zeros(len(both.b_bytes), np.int64)
    np.maximum.at(highest, of_b, counts)
    known = context.broadcast((counts, counts == highest[of_b]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, best = known.value
        for batch in batches:
            links = batch.column("links")
            pairs = links.flatten().to_numpy()
            ends = np.concatenate(([0], np.cumsum(pc.list_value_length(links).to_numpy())))
            sums = [np.diff(np.concatenate(([0], np.cumsum(x[pairs], dtype=np.int64)))[ends]) for x in (best, counts)]
            columns = [batch.column(c) for c in ("doc_id", "n_a", "n_b")] + [pa.array(np.diff(ends))] * 2 + [pa.array(x) for x in sums]
            names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
            yield pa.RecordBatch.from_arrays([*columns, batch.column("groups_sha256")], names)

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return rows.mapInArrow(rate, schema)
