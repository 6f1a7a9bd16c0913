"""Find benchmark items inside documents: SimHash over item-sized windows, then exact shingle similarity.

A window of as many words as an item has slides over each document.  Its
64-bit SimHash is looked up among the items of that length through eight
8-bit blocks: fingerprints within the radius agree on at least one block but
for a few bits, so the lookup returns every item within the radius.  A pair
counts only if the weighted similarity of the word shingles confirms it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .common import utf8_buffer
from .words import shingle_hashes, text_blocks, word_hashes

SHINGLE_WORDS = 5
SIMILARITY = 0.8
RADIUS = 23
BLOCKS = 8
# Benchmark text held in memory at once; a larger benchmark is searched in several parts.
PART_BYTES = 16 << 20
# Windows fingerprinted at once begin within this many words, so memory does not follow the length of a text.
STRETCH = 1 << 15
MATCH_TYPE = "array<struct<item_id:bigint,start_word:int,words:int,distance:int,similarity:double>>"


def simhash_windows(shingles: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` shingles from each start: a bit is set if most of them set it."""
    bits = np.unpackbits(shingles.view(np.uint8), bitorder="little").reshape(-1, 64)
    sums = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=sums[1:], dtype=np.int32)
    majority = (sums[starts + size] - sums[starts]) * 2 > size
    return np.packbits(majority, axis=1, bitorder="little").view(np.uint64).ravel()


class ItemIndex:
    """Fingerprints and shingles of benchmark items, searchable by window length and fingerprint block."""

    def __init__(self, ids: list[int | None], texts: list[str], radius: int = RADIUS, similarity: float = SIMILARITY):
        self.ids, self.radius, self.similarity = ids, radius, similarity
        self.shingles: list[np.ndarray] = []
        # Items of fewer words than a shingle are one shingle of their own length: {words: {hash: items}}.
        self.short: dict[int, dict[int, list[int]]] = {}
        for number, text in enumerate(texts):
            data = np.frombuffer(text.encode(), np.uint8)
            words, _ = word_hashes(data, np.array([0, len(data)]))
            self.shingles.append(shingle_hashes(words, SHINGLE_WORDS))
            if 0 < len(words) < SHINGLE_WORDS:
                whole = int(shingle_hashes(words, len(words))[0])
                self.short.setdefault(len(words), {}).setdefault(whole, []).append(number)
        self.sizes = np.array([len(s) for s in self.shingles], np.int64)
        self.prints = np.array([simhash_windows(s, np.array([0]), len(s))[0] if len(s) else 0
                                for s in self.shingles], np.uint64)
        # Which items hold each shingle: limits window lengths to those that can match at all.
        owners = np.repeat(np.arange(len(texts)), self.sizes)
        known = np.concatenate([*self.shingles, np.zeros(0, np.uint64)])
        order = np.argsort(known, kind="stable")
        self.known, first = np.unique(known[order], return_index=True)
        self.owned = np.append(first, len(known))
        self.owners = owners[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[self.known & np.uint64(len(self.seen) - 1)] = True
        near = [0] + [sum(some) for n in range(1, radius // BLOCKS + 1)
                      for some in combinations([1 << bit for bit in range(8)], n)]
        usable = np.flatnonzero(self.sizes)
        self.lengths = np.unique(self.sizes[usable])
        rank = np.searchsorted(self.lengths, self.sizes[usable])
        blocks = self.prints[usable].view(np.uint8).reshape(-1, BLOCKS).astype(np.int64)
        keys = ((rank[:, None, None] * BLOCKS + np.arange(BLOCKS)[None, :, None]) * 256
                + (blocks[:, :, None] ^ np.array(near)))
        flat = keys.ravel()
        order = np.argsort(flat, kind="stable")
        self.keys = flat[order]
        self.values = np.repeat(usable, BLOCKS * len(near))[order]

    def marked(self, shingles: np.ndarray) -> np.ndarray:
        """Positions of shingles that occur in some item."""
        maybe = np.flatnonzero(self.seen[shingles & np.uint64(len(self.seen) - 1)])
        if not len(maybe) or not len(self.known):
            return maybe[:0]
        at = np.minimum(np.searchsorted(self.known, shingles[maybe]), len(self.known) - 1)
        return maybe[self.known[at] == shingles[maybe]]

    def near_items(self, prints: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All (window, item, differing bits) within the radius among items of ``size`` shingles."""
        rank = int(np.searchsorted(self.lengths, size))
        keys = (rank * BLOCKS + np.arange(BLOCKS)) * 256 + prints.view(np.uint8).reshape(-1, BLOCKS)
        left = np.searchsorted(self.keys, keys.ravel(), side="left")
        many = np.searchsorted(self.keys, keys.ravel(), side="right") - left
        window = np.repeat(np.repeat(np.arange(len(prints)), BLOCKS), many)
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(left, many)
        pairs = np.unique(window * len(self.sizes) + self.values[place])
        window, item = pairs // len(self.sizes), pairs % len(self.sizes)
        distance = np.bitwise_count(prints[window] ^ self.prints[item])
        close = distance <= self.radius
        return window[close], item[close], distance[close]

    def matches(self, shingles: np.ndarray, hits: np.ndarray) -> list[dict]:
        """Best window of one document for every item that it contains."""
        count = np.zeros(len(shingles) + 1, np.int64)
        count[hits + 1] = 1
        count = np.cumsum(count)
        at = np.searchsorted(self.known, shingles[hits])
        owners = np.concatenate([self.owners[self.owned[i]:self.owned[i + 1]] for i in np.unique(at)])
        found = []
        for size in np.unique(self.sizes[owners]).tolist():
            if size > len(shingles):
                continue
            # Similarity cannot reach the threshold with fewer known shingles than this.
            starts = np.flatnonzero(count[size:] - count[:-size] >= self.similarity * size)
            if not len(starts):
                continue
            near = []
            for some in np.split(starts, np.flatnonzero(np.diff(starts // STRETCH)) + 1):
                low, high = int(some[0]), int(some[-1]) + size
                window, item, distance = self.near_items(simhash_windows(shingles[low:high], some - low, size), size)
                near.append((some[window], item, distance))
            begin, item, distance = map(np.concatenate, zip(*near))
            for one in np.unique(item).tolist():
                mine = item == one
                best = self._verified(shingles, begin[mine], distance[mine], one)
                if best:
                    found.append(best)
        return found

    def short_matches(self, words: np.ndarray, begins: np.ndarray) -> Iterator[tuple[int, dict]]:
        """(text, first place) of every item that is shorter than a shingle, in texts that begin at ``begins``."""
        for count, items in self.short.items():
            runs = shingle_hashes(words, count)
            places = np.flatnonzero(np.isin(runs, np.array(list(items), np.uint64)))
            text = np.searchsorted(begins, places, side="right") - 1
            inside = places + count <= begins[text + 1]
            places, text = places[inside], text[inside]
            _, first = np.unique(np.stack([text.astype(np.uint64), runs[places]]), axis=1, return_index=True)
            for one, place in zip(text[first].tolist(), places[first].tolist()):
                for item in items[int(runs[place])]:
                    yield one, {"item_id": self.ids[item], "start_word": place - int(begins[one]), "words": count,
                                "distance": 0, "similarity": 1.0}

    def _verified(self, shingles: np.ndarray, starts: np.ndarray, distance: np.ndarray, item: int) -> dict | None:
        """The window most similar to the item, if it reaches the threshold: weights are shingle counts."""
        size = int(self.sizes[item])
        low, high = int(starts.min()), int(starts.max()) + size
        shared = np.concatenate([[0], np.cumsum(np.isin(shingles[low:high], self.shingles[item]))])
        bound = shared[starts - low + size] - shared[starts - low]
        wanted = Counter(self.shingles[item].tolist())
        best = None
        for i in np.argsort(-bound, kind="stable").tolist():
            if bound[i] / (2 * size - bound[i]) < max(self.similarity, best["similarity"] + 1e-12 if best else 0):
                break
            both = sum((Counter(shingles[starts[i]:starts[i] + size].tolist()) & wanted).values())
            similarity = both / (2 * size - both)
            if similarity >= self.similarity and (best is None or similarity > best["similarity"]):
                best = {"item_id": self.ids[item], "start_word": int(starts[i]), "words": size + SHINGLE_WORDS - 1,
                        "distance": int(distance[i]), "similarity": similarity}
        return best


def search_texts(texts: pa.Array, index: ItemIndex) -> list[list[dict]]:
    """Items found in each text of a batch."""
    data, offsets = utf8_buffer(texts)
    found: list[list[dict]] = [[] for _ in range(len(texts))]
    for first, last in text_blocks(offsets):
        words, begins = word_hashes(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        shingles = shingle_hashes(words, SHINGLE_WORDS)
        hits = index.marked(shingles)
        # Shingles that run over the end of a text belong to none.
        text = np.searchsorted(begins, hits, side="right") - 1
        inside = hits + SHINGLE_WORDS <= begins[text + 1]
        hits, text = hits[inside], text[inside]
        for one in np.unique(text).tolist():
            begin, end = begins[one], begins[one + 1] - SHINGLE_WORDS + 1
            found[first + one] = index.matches(shingles[begin:end], hits[text == one] - begin)
        for one, match in index.short_matches(words, begins):
            found[first + one].append(match)
    return found


def benchmark_matches(text, benchmark: DataFrame):
    """Column expression: the benchmark items (item_id, text) found in a text column.

    An array of (item_id, start_word, words, distance, similarity), one entry
    per item at its most similar window; empty if nothing was found or the
    text is null.  An item of fewer than five words is found where exactly its
    words occur in a row; items without a word, and null ones, are never found.
    Repeated items are each reported.
    """
    spark = benchmark.sparkSession
    ship_package(spark)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // PART_BYTES + 1
    found = []
    for part in range(parts):
        rows = (benchmark.where("text is not null")
                .where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part).select("item_id", "text").collect())
        index = spark.sparkContext.broadcast(ItemIndex([r.item_id for r in rows], [r.text for r in rows]))
        found.append(_search(index)(text))
    return F.concat(*found)


def _search(index):
    @F.arrow_udf(MATCH_TYPE)
    def search(texts: pa.Array) -> pa.Array:
        return pa.array(search_texts(texts, index.value), pa.list_(pa.struct([
            ("item_id", pa.int64()), ("start_word", pa.int32()), ("words", pa.int32()),
            ("distance", pa.int32()), ("similarity", pa.float64())])))
    return search


def contaminations(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document (doc_id, text) and benchmark item that it contains.

    Columns: doc_id, item_id, start_word (from 0), words, distance (differing
    fingerprint bits) and similarity.  Documents with null or empty text give
    no row; repeated rows each give theirs; other columns are ignored.
    """
    return docs.select("doc_id", F.inline(benchmark_matches(F.col("text"), benchmark)))


def without_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that contain no benchmark item, with all their columns."""
    return docs.where(F.size(benchmark_matches(docs["text"], benchmark)) == 0)


def document_contaminations(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return contaminations(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
