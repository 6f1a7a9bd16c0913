"""Similarity, classification and archive operators on small invented rows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skillstat.llm import contamination, language, nearest, simhash, toxicity, warc


def _words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(count)]


def test_covering_masks_hide_every_small_difference():
    masks = simhash.covering_masks(2)
    for some in combinations(range(64), 2):
        difference = sum(1 << bit for bit in some)
        assert any(mask & difference == 0 for mask in masks)


def test_fingerprint_links_equal_all_pairs(spark):
    rng = random.Random(5)
    prints = {rng.getrandbits(64) for _ in range(30)}
    for one in list(prints):
        for _ in range(4):
            one ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            prints.add(one)
    prints = sorted(prints)
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p
    for a, b in combinations(prints, 2):
        if (a ^ b).bit_count() <= 2:
            root[find(a)] = find(b)
    nodes = spark.createDataFrame([(simhash._signed(p),) for p in prints], "fp long")
    for link in simhash.fingerprint_links(nodes).collect():
        a, b = (x % (1 << 64) for x in (link.a, link.b))
        assert (a ^ b).bit_count() <= 2
    from skillstat.llm.components import connected_components
    from skillstat.session import run_dir
    found = {}
    for r in connected_components(simhash.fingerprint_links(nodes), run_dir(spark, "links-test")).collect():
        found.setdefault(r.root, set()).add(r.node % (1 << 64))
    expected = {}
    for p in prints:
        expected.setdefault(find(p), set()).add(p)
    assert sorted(map(sorted, found.values())) == sorted(sorted(g) for g in expected.values() if len(g) > 1)


def test_near_duplicate_groups(spark):
    base = _words(1, 400)
    rows = [(5, " ".join(base)), (3, " ".join(base).upper()), (9, " ".join(_words(2, 400))), (1, None), (2, " \t"),
            (7, "two words"), (None, "two words"), (5, " ".join(base))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fp string")
    got = sorted((r.doc_id or 0, r.component_id) for r in simhash.near_duplicate_groups(docs).collect())
    assert got == [(0, 7), (1, 1), (2, 1), (3, 3), (5, 3), (5, 3), (7, 7), (9, 9)]
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [1, 3, 7, 9]


def test_a_text_is_not_dropped_for_a_row_that_shares_its_id(spark):
    base, unique = " ".join(_words(1, 400)), " ".join(_words(2, 400))
    rows = [(1, base), (2, base), (2, unique), (None, unique + " end"), (None, " ".join(_words(3, 400)))]
    kept = simhash.keep_one_per_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == sorted([(1, base), (2, unique), (0, rows[4][1])])


def test_contaminations(spark):
    item, other = _words(3, 40), _words(4, 12)
    changed = item[:-1] + ["changed"]
    docs = spark.createDataFrame([
        (1, " ".join(_words(5, 300) + item + _words(6, 50)), 0), (2, " ".join(w.title() + "," for w in changed), 0),
        (3, " ".join(_words(7, 500)), 0), (4, None, 0), (5, "", 0), (6, " ".join(item[:20]), 0),
        (7, " ".join(_words(8, 3) + other), 0)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(10, " ".join(item)), (11, " ".join(other)), (12, None), (13, "a b c"), (14, "?!")],
                                      "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in contamination.contaminations(docs, benchmark).collect()}
    assert set(got) == {(1, 10), (2, 10), (7, 11)}
    assert got[1, 10].start_word == 300 and got[1, 10].similarity == 1.0 and got[2, 10].similarity == 35 / 37
    assert sorted(r.doc_id for r in contamination.without_contamination(docs, benchmark).collect()) == [3, 4, 5, 6]
    assert contamination.without_contamination(docs, benchmark.limit(0)).count() == 7


def test_short_items_are_found_word_for_word(spark):
    docs = spark.createDataFrame([(1, "so A, b c. a b c"), (2, "a b"), (3, "c a"), (4, "b c"), (5, "blue")],
                                 "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, "a b c"), (11, "Blue!"), (12, "blue"), (13, "")], "item_id long, text string")
    got = sorted((r.doc_id, r.item_id, r.start_word, r.words) for r in contamination.contaminations(docs, benchmark).collect())
    assert got == [(1, 10, 1, 3), (5, 11, 0, 1), (5, 12, 0, 1)]


def _plain_search(text: str, item: str) -> float:
    """Highest similarity of any item-sized window, by counting five-word shingles one window at a time."""
    def shingles(words):
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    wanted, all_of_text = Counter(shingles(item.split())), shingles(text.split())
    size, best = sum(wanted.values()), 0.0
    for start in range(len(all_of_text) - size + 1):
        both = sum((Counter(all_of_text[start:start + size]) & wanted).values())
        best = max(best, both / (2 * size - both))
    return best


def test_contaminations_equal_a_plain_search(monkeypatch):
    monkeypatch.setattr(contamination, "STRETCH", 64)
    rng = random.Random(11)
    items = [" ".join(_words(100 + i, rng.choice([8, 15, 30, 60]))) for i in range(12)]
    docs = []
    for number in range(60):
        parts = []
        for item in rng.sample(items, 2):
            words = item.split()
            for _ in range(rng.randrange(3)):
                words[rng.choice([0, -1, rng.randrange(len(words))])] = "other"
            parts += _words(number, rng.randrange(200)) + words
        docs.append(" ".join(parts))
    index = contamination.ItemIndex(list(range(len(items))), items)
    found = {(d, m["item_id"]): m["similarity"] for d, matches in
             enumerate(contamination.search_texts(pa.array(docs), index)) for m in matches}
    plain = {(d, i): _plain_search(text, item) for d, text in enumerate(docs) for i, item in enumerate(items)}
    assert found == {pair: best for pair, best in plain.items() if best >= contamination.SIMILARITY}
    assert len(found) > 20


@pytest.mark.parametrize("count", [1, 5, 400])
def test_top_matches_equal_brute_force(spark, count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(0, 0.3, (count, 12)).round(1 if count == 400 else 6)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [float("nan")] * 12), (1002, [None] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id long, embedding array<double>, score int")
    whole = np.floor(1024 * vectors).astype(int)
    expected = {}
    for i in range(0, count, 7):
        scores = whole @ whole[i]
        order = [j for j in np.lexsort((np.arange(count), -scores)).tolist() if j != i][:10]
        expected.update({(i, rank): (j, int(scores[j])) for rank, j in enumerate(order, 1)})
    got = nearest.top_matches(table, table.where("vec_id % 7 = 0")).collect()
    assert {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in got} == expected


def test_top_k_search_stops_before_the_last_postings():
    rng = np.random.default_rng(8)
    vectors = np.floor(1024 * rng.normal(0, 0.125, (3000, 64))).astype(np.int64)
    index = nearest.ImpactIndex(vectors)
    queries, own = vectors[:50], np.arange(50)
    query, row = index.search(queries, 10, own)
    assert index.postings_read < 0.85 * np.count_nonzero(vectors) * len(queries)
    scores = vectors @ queries.T
    scores[own, own] = np.iinfo(np.int64).min
    for one in range(len(queries)):
        needed = np.flatnonzero(scores[:, one] >= np.sort(scores[:, one])[-10])
        assert set(needed) <= set(row[query == one]) and one not in row[query == one]


def test_archives_round_trip(spark, tmp_path):
    long = "é" * 700
    pages = [(1, "http://a/", long), (2, "http://b/ \r\nX: y", "short"), (3, None, long), (4, "http://c/", None),
             (5, "http://d/", "short"), (6, "http://e/", "")]
    table = spark.createDataFrame([(*p, 1) for p in pages], "page_id long, url string, html string, part int")
    manifest = warc.write_archives(table, f"file://{tmp_path}/archives", file_bytes=500)
    assert manifest.count() > 1
    got = {r.page_id: tuple(r)[1:] for r in warc.read_archives(manifest, f"file://{tmp_path}/archives").collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        kind = ("revisit", 3) if page_id == 1 else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), *kind)


def test_archives_keep_every_payload_when_ids_repeat_or_lack(spark, tmp_path):
    a, b, c = ("".join(_words(seed, 300)) for seed in (1, 2, 3))
    pages = [(5, a), (9, a), (5, c), (None, a), (None, b), (None, b), (7, None)]
    table = spark.createDataFrame([(i, None, h) for i, h in pages], "page_id long, url string, html string")
    manifest = warc.write_archives(table, f"{tmp_path}/archives")
    found = warc.read_archives(manifest, f"{tmp_path}/archives")
    assert found.rdd.getNumPartitions() == manifest.count()
    digests = {hashlib.sha1(h.encode()).hexdigest(): h for h in (a, b, c, "")}
    got = sorted((r.page_id or 0, digests[r.payload_digest], r.record_type, r.refers_to or 0) for r in found.collect())
    assert got == sorted([(5, a, "revisit", 9), (9, a, "response", 0), (5, c, "response", 0), (0, a, "revisit", 9),
                          (0, b, "response", 0), (0, b, "response", 0), (7, "", "response", 0)])


# Invented sentences; the insults only mark them as toxic.
def _sentences():
    rng = random.Random(3)
    plain = _words(9, 300)
    for i in range(400):
        words = rng.choices(plain, k=30)
        if i % 4 == 0:
            words[rng.randrange(30)] = rng.choice(["idiot", "stupid", "moron"])
        yield " ".join(words), int(i % 4 == 0)


def test_toxicity_learns_insults_and_their_disguises():
    texts, labels = zip(*_sentences())
    model = toxicity.train(list(texts[:300]), list(labels[:300]))
    scores = model.text_scores(pa.array(texts[300:])) >= toxicity.THRESHOLD
    assert (scores == np.array(labels[300:])).mean() > 0.97
    odd = model.text_scores(pa.array([None, "", "you i.d.i.o.t", "you i d i o t", "IDIOT!", "stupiid"]))
    assert (odd[:2] < 0.1).all() and (odd[2:] > toxicity.THRESHOLD).all()


def test_toxicity_without_labels(spark):
    docs = spark.createDataFrame([(1, "words"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.predicted for r in toxicity.scored(docs, labels).collect()] == [0, 0]


def test_language_gradients_match_differences():
    rng = np.random.default_rng(1)
    model = language.Model(["a", "b"], language.Layer(rng), language.Layer(rng),
                           rng.normal(0, 0.3, (2 * language.HIDDEN, 2)).astype(np.float32), np.zeros(2, np.float32))
    windows, classes = rng.integers(97, 101, (6, 10)).astype(np.uint8), np.array([0, 1, 0, 1, 1, 0])

    def loss():
        scores = model.position_scores(windows)
        return -np.log(scores[:, np.arange(6), classes]).astype(float).mean()
    slopes = language._gradients(model, windows, classes)
    for weights, slope in ((model.ahead.memory, slopes[1]), (model.back.inputs, slopes[2]), (model.output, slopes[4])):
        place = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        weights[place] += 1e-2
        above = loss()
        weights[place] -= 2e-2
        below = loss()
        weights[place] += 1e-2
        assert abs((above - below) / 2e-2 - slope[place]) < 0.05 * abs(slope[place]) + 1e-4


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"xx": "ka lo mi tu".split(), "yy": "sch ein der ung".split()}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(40)), lang)
            for i in range(300) for lang in [("xx", "yy")[i % 2]]]
    docs = spark.createDataFrame(rows + [(900, None, "xx"), (901, "12 34", "yy"), (902, "", None)],
                                 "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identified(docs).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (900, 901, 902))
    tested = [got[i].lang_pred == lang for i, _, lang in rows if got[i].held_out]
    assert len(tested) > 50 and sum(tested) / len(tested) > 0.98
