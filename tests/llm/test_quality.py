"""Text quality rules against plain counting, on invented texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from skillstat.llm.quality import judged

SPACE = "\x20\x09-\x0D"


def counted(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(f"[^{SPACE}]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    repeated = {place + i for place, window in enumerate(windows) if often[window] > 1 for i in range(3)}
    lines = [line for line in text.split("\n") if re.search(f"[^{SPACE}]", line)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def sentences(rng: random.Random, count: int) -> str:
    some = "the river ran past old houses where people made bread and talked about rain during long winter days".split()
    return " ".join(" ".join(rng.choices(some, k=9)).capitalize() + "." for _ in range(count))


def test_counts_equal_plain_counting(spark):
    texts = [None, "", " \n\t ", "one two three", "a b c a b c", "a a a a", "x\n\nx\r\nx\n x\nx", "é|é < 中文     #$",
             "same line\n" * 60, "x" * 50_000, " ".join(map(str, range(70))), sentences(random.Random(1), 9000)]
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in enumerate(texts)], "doc_id long, text string, n_words int, group string")
    got = {r.doc_id: r for r in judged(docs).collect()}
    for i, text in enumerate(texts):
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == counted(text)
        assert not (r.base_failed and r.kept)


def test_garbled_texts_stand_out_even_among_copies(spark):
    rng = random.Random(2)
    texts = [sentences(rng, 12) for _ in range(120)]
    texts += [sentences(rng, 12)] * 300
    garbled = [" ".join(w + rng.choice(["&&&", "###", "%%%"]) for w in sentences(rng, 12).split()) for _ in range(10)]
    docs = spark.createDataFrame(list(enumerate(texts + garbled)), "doc_id long, text string")
    kept = {r.doc_id for r in judged(docs).where("kept").select("doc_id").collect()}
    assert not kept & set(range(len(texts), len(texts) + 10))
    assert len(kept) > 0.97 * len(texts)


def test_no_documents(spark):
    assert judged(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0
