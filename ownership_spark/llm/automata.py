"""Weighted acyclic automata over label sequences of one length.

A state is a prefix that some sequences share, an arc a label that follows it.
The arcs of a depth lie in one array, those that leave the same state side by
side and in order, so an automaton is built from sorted sequences in one pass:
each adds the arcs that the one before it lacks.  The weight of an arc is the
sum over all sequences that pass it, a range of the last depth.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


@dataclass
class Automaton:
    """``arcs[d]`` holds the labels at depth d, ``leaving[d - 1]`` how many of them leave each state there."""

    vocabulary: pa.Array  # the labels in ascending order
    arcs: list[np.ndarray]
    leaving: list[np.ndarray]
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.weights)

    def spans(self, depth: int) -> np.ndarray:
        """The first sequence that passes each arc of a depth."""
        first = np.arange(len(self.weights))
        for counts in reversed(self.leaving[depth:]):
            first = first[np.cumsum(counts) - counts]
        return first

    def sequences(self) -> np.ndarray:
        """All sequences in order, one row for each depth."""
        ends = [np.append(self.spans(d), len(self)) for d in range(len(self.arcs))]
        return np.stack([np.repeat(arcs, np.diff(at)) for arcs, at in zip(self.arcs, ends)])

    def pack(self) -> bytes:
        """The automaton as compressed bytes."""
        numbers = np.concatenate([*self.arcs, *self.leaving]).astype("<i4")
        planes = np.ascontiguousarray(numbers.view(np.uint8).reshape(-1, 4).T).ravel()  # alike bytes side by side
        sizes = np.array([len(self.arcs), *map(len, self.arcs)])
        columns = [self.vocabulary, pa.array(sizes), pa.array(planes), pa.array(self.weights)]
        batch = pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], ["words", "sizes", "arcs", "weights"])
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as out:
            out.write_batch(batch)
        return sink.getvalue().to_pybytes()


def unpack(body: bytes) -> Automaton:
    """The automaton that ``pack`` turned into bytes."""
    vocabulary, sizes, planes, weights = (c.flatten() for c in pa.ipc.open_stream(body).read_next_batch().columns)
    depths, *sizes = sizes.to_pylist()
    numbers = np.ascontiguousarray(planes.to_numpy().reshape(4, -1).T).view("<i4").ravel()
    parts = np.split(numbers, np.cumsum(sizes + sizes[:-1])[:-1])
    return Automaton(vocabulary, parts[:depths], parts[depths:], weights.to_numpy())


def build(vocabulary: pa.Array, labels: np.ndarray, weights: np.ndarray) -> Automaton:
    """The automaton of distinct sequences in ascending order; its vocabulary keeps only labels in use."""
    used = np.zeros(len(vocabulary), bool)
    used[labels] = True
    labels = (np.cumsum(used, dtype=np.int32) - 1)[labels]
    new = np.zeros(labels.shape, bool)
    new[:, :1] = True
    new[:, 1:] = np.logical_or.accumulate(labels[:, 1:] != labels[:, :-1], axis=0)
    at = [np.flatnonzero(x) for x in new]
    leaving = [np.diff(np.append(np.searchsorted(below, above), len(below))) for above, below in zip(at, at[1:])]
    return Automaton(vocabulary.filter(pa.array(used)), [x[i] for x, i in zip(labels, at)], leaving, weights)


def counted(vocabulary: pa.Array, labels: np.ndarray, weights: np.ndarray) -> Automaton:
    """The automaton of sequences in any order; the weights of equal ones are added up."""
    base = np.int64(len(vocabulary))
    keys = [labels[d - 1] * base + labels[d] for d in range(len(labels) - 1, 0, -2)] + ([labels[0]] if len(labels) % 2 else [])
    order = np.lexsort(keys)
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        key = key[order]
        new[1:] |= key[1:] != key[:-1]
    first = np.flatnonzero(new)
    return build(vocabulary, labels[:, order[first]], np.add.reduceat(weights[order], first) if len(first) else weights)


def union(automata: list[Automaton]) -> Automaton:
    """One automaton with the sequences of all; the weights of equal ones are added up."""
    names = pa.chunked_array([a.vocabulary for a in automata]).combine_chunks().dictionary_encode()
    order = pc.sort_indices(names.dictionary)
    rank = np.empty(len(order), np.int32)
    rank[order.to_numpy()] = np.arange(len(order))
    label = np.split(rank[names.indices.to_numpy()], np.cumsum([len(a.vocabulary) for a in automata])[:-1])
    labels = np.concatenate([to[a.sequences()] for to, a in zip(label, automata)], axis=1)
    return counted(names.dictionary.take(order), labels, np.concatenate([a.weights for a in automata]))
