"""Token alignment against the tokenizer libraries themselves and plain loops, on invented texts."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
import tokenizers

from skillstat.llm.alignment import byte_of_character, correspondences

TEXTS = [
    None, "", " ", "a", "plain words, plainly written", "two  spaces\n\n and\ttabs ", "été 😀 中文字 ﬁ", "a▁b", "<s> </s> <unk>",
    "<|endoftext|>", "x" * 3000, " leading", "plain words, plainly written", "don't stop 12345", " ​",
]


def long_text() -> str:
    rng = random.Random(4)
    return "".join(rng.choices([" ", "  ", "\n", "word", "été", "7", " a", "!"], k=60_000)) + " "


@pytest.fixture(scope="module")
def libraries():
    folder = os.environ["TOKENIZER_DIR"]
    first = tokenizers.Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    return first, sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))


def direct(text, first, second):
    """Ids per group, found by walking over both token sequences."""
    of = byte_of_character()
    encoding = first.encode(" " + (text or ""), add_special_tokens=False)
    a = [(i, bytes(of[c] for c in token)) for i, token in zip(encoding.ids, encoding.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
    whole = (" " + (text or "")).encode()
    if not text or b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return []
    groups, some_a, some_b, end_a, end_b = [], [], [], 0, 0
    while a or b or some_a:
        if end_a <= end_b and a:
            some_a.append(a[0][0])
            end_a += len(a.pop(0)[1])
        elif b:
            some_b.append(b[0][0])
            end_b += len(b.pop(0)[1])
        if end_a == end_b:
            groups.append((some_a, some_b))
            some_a, some_b = [], []
    return groups


def test_alignment_equals_plain_loops(spark, libraries):
    texts = [*TEXTS, long_text()[:60_000]]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id int, text string, row int, pair string")
    groups = [direct(t, *libraries) for t in texts]
    counts = Counter((a[-1], b[-1]) for some in groups for a, b in some)
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    got = {r.doc_id: tuple(r)[1:] for r in correspondences(docs).collect()}
    assert len(got) == len(texts)
    for i, some in enumerate(groups):
        links = [counts[a[-1], b[-1]] for a, b in some]
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in some)
        assert got[i] == (
            sum(len(a) for a, _ in some), sum(len(b) for _, b in some), len(some), len(some),
            sum(n == most[b[-1]] for n, (_, b) in zip(links, some)), sum(links),
            hashlib.sha256(written.encode()).hexdigest() if some else ""), texts[i]


def test_long_texts_encode_as_wholes(libraries):
    from skillstat.llm.alignment import TokenTables, rank_lines
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, \
            open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        tables = TokenTables(rank_lines(a.read()), b.read())
    for text in (long_text(), "word" * 15_000 + " ", "word" * 15_000 + "  end", " " * 70_000 + "end"):
        assert tables.encode_b(text).tolist() == libraries[1].encode(text)
        assert tables.encode_a(text).tolist() == libraries[0].encode(" " + text, add_special_tokens=False).ids


def test_no_documents(spark):
    assert correspondences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
