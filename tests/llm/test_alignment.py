"""Token alignment against a plain search for common ends, with both libraries' own results over made-up texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from ownership_spark.llm import alignment, vocabulary

TEXTS = [
    "The quick brown fox, it's 42 years OLD!!", None, "", " ", "  \n\t ", "a<|endoftext|>b <s></s><unk>", "aaaa" * 60, "Σας ΟΔΟΣ İstanbul ﬁ é  x \x85z \x1cq",
    "日本語 １２３ ½ 👩‍👩‍👧", "\x00a▁b", "  lead", "trail  ", "x\n y\n  z   u　 v", "x" * 20_000, "same text", "same text", "Müller était là où ça",
]


def aligned_plainly(texts: list[str | None]) -> list[tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(os.path.join(folder, alignment.BYTE_LEVEL_FILE))
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECES_FILE))
    letters = vocabulary._byte_letters()
    piece = lambda i: bytes([int(b_side.id_to_piece(i)[3:5], 16)]) if b_side.is_byte(i) else b_side.id_to_piece(i).replace("▁", " ").encode()
    found, counts = [], Counter()
    for text in texts:
        a = a_side.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        a_bytes, b_bytes = [bytes(letters[c] for c in a_side.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + (text or "")).encode():
            a, b, a_bytes, b_bytes = [], [], [], []
        ends = {int(e): k for k, e in enumerate(np.cumsum([len(x) for x in a_bytes]))}
        groups, links, i, j = [], [], 0, 0
        for k, e in enumerate(np.cumsum([len(x) for x in b_bytes])):
            if int(e) in ends:
                groups.append(",".join(map(str, a[i:ends[int(e)] + 1])) + "|" + ",".join(map(str, b[j:k + 1])))
                i, j = ends[int(e)] + 1, k + 1
                links.append((a[i - 1], b[k]))
        counts.update(links)
        found.append((len(a), len(b), groups, links))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    digest = lambda groups: hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
    return [(i, a, b, len(g), len(l), sum(counts[x] == best[x[1]] for x in l), sum(counts[x] for x in l), digest(g)) for i, (a, b, g, l) in enumerate(found)]


def test_alignments_equal_a_plain_search(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)]
    got = alignment.align_documents(spark.createDataFrame(rows, "doc_id long, text string, links string").repartition(3))
    assert sorted(map(tuple, got.collect())) == aligned_plainly(TEXTS)


def test_no_documents(spark):
    assert alignment.align_documents(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_hold_exactly_the_common_ends():
    pick = random.Random(5)
    for share in (0.1, 0.5, 0.95):
        a, b = (np.array(sorted({i for i in range(2000) if pick.random() < share} | {2000})) for _ in range(2))
        runs = alignment.common_runs(a, b)
        places = [(i + k, j + k) for i, j, n in runs.tolist() for k in range(n)]
        assert [a[i] for i, _ in places] == [b[j] for _, j in places] == sorted(set(a.tolist()) & set(b.tolist()))
