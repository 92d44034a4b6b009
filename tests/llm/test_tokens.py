"""Token ids, counts and files against the tokenizers library itself, over made-up texts with odd cases."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from ownership_spark.llm import bpe, grammar, token_counts, token_files, vocabulary

TEXTS = [
    "The quick brown fox, it's 42 years OLD!!", None, "", "  \n\t ", "a<|endoftext|>b <|startoftext|><|end", "aaaa" * 60 + " aaa",
    "Σας ΟΔΟΣ İstanbul ﬁ é  x \x85z \x1cq", "日本語 １２３ ½ 👩‍👩‍👧", "ß ẞ × ÷ 'LL've", "word " * 3000, "x" * 4000, "same text", "same text",
]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "no key", None, 0)], "doc_id long, text string, ids string, n_tokens long")


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(vocabulary.default_path())
    return {i: library.encode(t or "", add_special_tokens=False).ids for i, t in [*enumerate(TEXTS), (None, "no key")]}, library


def test_ids_and_decoded_texts_equal_the_library(documents, expected):
    ids, library = expected
    rows = bpe.round_trip_digests(documents).collect()
    assert len(rows) == len(ids)
    for r in rows:
        want = ids[r["doc_id"]]
        assert r["n_tokens"] == len(want)
        assert r["ids_sha256"] == hashlib.sha256(np.array(want, "<u4").tobytes()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(library.decode(want, skip_special_tokens=False).encode()).hexdigest()
    assert {r["doc_id"]: r["ids"] for r in bpe.encode_documents(documents).collect()} == ids


def test_counts_equal_the_library(documents, expected):
    rows = token_counts.count_tokens(documents).collect()
    texts = dict([*enumerate(TEXTS), (None, "no key")])
    for r in rows:
        n = len(expected[0][r["doc_id"]])
        assert (r["n_tokens"], r["over_limit"], r["n_bytes"]) == (n, n > 2048, len((texts[r["doc_id"]] or "").encode()))


def test_files_hold_all_ids_in_order(documents, expected, spark, tmp_path):
    path = str(tmp_path / "files")
    token_files.write_token_files(documents.repartition(5), path, shard_ids=500)
    start = 0
    for r in token_files.read_token_files(spark, path).orderBy("start").collect():
        want = np.array([*expected[0][r["doc_id"]], 2], "<u4")
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)
    shard = max(spark.read.parquet(path).collect(), key=lambda s: len(s["doc_ids"]))
    for k, key in enumerate(shard["doc_ids"]):
        assert token_files.read_ids(shard["data"], shard["sizes"], k).tolist() == [*expected[0][key], 2]


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_documents(empty).count() == token_counts.count_tokens(empty).count() == 0
    token_files.write_token_files(empty, str(tmp_path / "none"))
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_grammar_round_trip():
    random = np.random.default_rng(5)
    for ids in ([], [3], [7] * 999, [1, 2] * 400, random.zipf(1.3, 20_000) % 50):
        ids = np.array(ids, np.uint32)
        shard = grammar.Shard.from_bytes(grammar.compress(ids, 50).to_bytes())
        assert (shard.expand(shard.string) == ids).all()
        assert (shard.read(10, 60) == ids[10:60]).all()
