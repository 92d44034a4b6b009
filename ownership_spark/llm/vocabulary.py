"""Byte-pair vocabularies with word ends, read from the JSON format of the tokenizers library.

The library's own normaliser and splitter cut text into pieces, so pieces
are exactly those that it would merge; how they are merged is up to the
caller.  White space only separates pieces, so a text may be cut at white
space and each distinct word handled once.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from pyspark.sql import SparkSession

DEFAULT_FILE = "word_bpe_49k.json"
# Text encoded at a time: the more there is, the more often its words repeat.
SLICE_BYTES = 16 << 20

# The normaliser and splitter of lower-case word vocabularies, as the library's files state them.
_LOWER_CASE_WORDS = [
    {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}, {"type": "Lowercase"}]},
    {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
]
# Words of printable ASCII and Latin-1 letters, and the same splitter for them: many words are then cut in one call.
_LATIN = "^[!-~\u00c0-\u00ff]+$"
_LATIN_PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|\n|[^a-z\u00df-\u00f6\u00f8-\u00ff0-9\n]+")


def default_path() -> str:
    """The vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def shipped(spark: SparkSession, path: str | None = None):
    """The text of a vocabulary file, read by the driver and broadcast; such files hold a few megabytes."""
    with open(path or default_path(), encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 stands for itself."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Merge rules, symbol ids and pieces of one vocabulary."""

    def __init__(self, source: str):
        self.tokenizer = Tokenizer.from_str(source)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        spec = json.loads(source)
        model = spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or model.get("continuing_subword_prefix") or model.get("ignore_merges"):
            raise ValueError("only byte-pair vocabularies without subword prefixes are supported")
        ids = model["vocab"]
        self.letters = _byte_letters()
        missing = [c for c in self.letters if c not in ids or c + self.end not in ids]
        if missing:
            raise ValueError(f"the vocabulary lacks {len(missing)} single-byte symbols")
        self.first = np.zeros(256, np.int64)
        self.last = np.zeros(256, np.int64)
        for letter, byte in self.letters.items():
            self.first[byte], self.last[byte] = ids[letter], ids[letter + self.end]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(ids[a], ids[b], ids[a + b]) for a, b in merges]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self._plain_latin = [spec["normalizer"], spec["pre_tokenizer"]] == _LOWER_CASE_WORDS
        self.size = self.tokenizer.get_vocab_size(with_added_tokens=True)

    def token_bytes(self) -> list[bytes]:
        """Each id's token as UTF-8, special tokens included."""
        names = [self.tokenizer.id_to_token(i) for i in range(self.size)]
        return [(name or "").encode() for name in names]

    def cut(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Cuts distinct white-space words into pieces.

        Returns codes into the list of distinct pieces, where each word's
        codes start, and that list.  A special token is a piece that begins
        with a line feed, which no other piece holds.
        """
        quick = np.zeros(len(words), bool)
        if self._plain_latin:
            quick = pc.match_substring_regex(words, _LATIN).to_numpy(zero_copy_only=False).copy()
            for token in self.special:
                quick &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        joined = pc.binary_join(pa.ListArray.from_arrays([0, int(quick.sum())], words.filter(pa.array(quick))), "\n")[0].as_py()
        found = _LATIN_PIECES.findall(joined.lower() + "\n") if joined else []
        for word in words.filter(pa.array(~quick)).to_pylist():
            found += self._pieces(word)
            found.append("\n")
        encoded = pa.array(found, pa.string()).dictionary_encode()
        names, codes = encoded.dictionary.to_pylist(), encoded.indices.to_numpy(zero_copy_only=False)
        if not names:
            return codes, np.zeros(1, np.int64), names
        ends = codes == names.index("\n")
        sizes = np.zeros(len(words), np.int64)
        stops = np.flatnonzero(ends)
        order = np.concatenate((np.flatnonzero(quick), np.flatnonzero(~quick)))
        sizes[order] = np.diff(np.append(-1, stops)) - 1
        # Back from "quick words first" to the order of the words.
        begins = np.zeros(len(words), np.int64)
        begins[order] = np.append(0, np.cumsum(sizes[order])[:-1])
        starts = np.append(0, np.cumsum(sizes))
        at = np.arange(starts[-1]) + np.repeat(begins - starts[:-1], sizes)
        return codes[~ends][at], starts, names

    def _pieces(self, word: str) -> list[str]:
        if self._special:
            parts = self._special.split(word)
            return [x for part in parts if part for x in (["\n" + part] if part in self.special else self._plain(part))]
        return self._plain(word)

    def _plain(self, text: str) -> list[str]:
        letters = self.letters
        cut = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))
        return [bytes([letters[c] for c in piece]).decode() for piece, _ in cut]


@lru_cache(maxsize=4)
def load(source: str) -> Vocabulary:
    """The vocabulary of a file's text, built once in each Python process."""
    return Vocabulary(source)
