"""Align the tokens of two tokenizers over the same texts.

Tokens that overlap belong together.  Every token points to the overlapping
token that reaches farthest to the right; following the pointers two, four,
eight... at a time leads all tokens of a group to its last one, which names the
group.  Where two tokens end together they are linked, and how often an id is
linked with another one over all texts tells which tokens correspond.
"""

from __future__ import annotations

import base64
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from ..sources.tables import read_table
from .common import saved
from .subword import PIECE_CHARS, encoded_pieces

BLOCK_CHARS = 1 << 20           # characters whose tokens are aligned at once
BROADCAST_PAIRS = 2_000_000     # linked id pairs (about 50 bytes each) up to which they are sent to every executor
SPACE = "▁"                # how pieces write a space
ALIGNED_TYPE = ("doc_id long, n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<long>")
_NO_IDS = np.zeros(0, np.int32)


def byte_of_character() -> dict[str, int]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the others from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def rank_lines(vocabulary: str) -> bytes:
    """A byte-level BPE vocabulary in JSON as the lines of a rank file, without its special tokens.

    Raises unless the merges are listed in order of their ids, as ranks need.
    """
    parsed = json.loads(vocabulary)
    ids, merges = parsed["model"]["vocab"], parsed["model"]["merges"]
    made = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in merges]
    if made != sorted(made):
        raise ValueError("the vocabulary's merges are not in order of their ids")
    special = {token["content"] for token in parsed.get("added_tokens", [])}
    of = byte_of_character()
    return b"\n".join(base64.b64encode(bytes(of[c] for c in token)) + b" %d" % number
                      for token, number in ids.items() if token not in special)


class TokenTables:
    """Bytes of every token of both vocabularies, and the second vocabulary's encoder."""

    def __init__(self, ranks: bytes, model: bytes):
        self.ranks = ranks
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(SPACE in name.lstrip(SPACE) for name in names):
            raise ValueError("some pieces go on after a space, so long texts cannot be cut there")
        self.bytes_b = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace(SPACE, " ").encode()
                        for i, name in enumerate(names)]
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bytes_a = [ranked.get(i, b"") for i in range(max(ranked) + 1)]
        self.sizes_a, self.sizes_b = (np.array(list(map(len, t)), np.int64) for t in (self.bytes_a, self.bytes_b))
        # Every id with each mark that may follow it: within a group, at the end of a side.
        self.written = [b"%d%s" % (i, mark) for marks, size in (((b",", b"|"), len(self.bytes_a)),
                                                                ((b",", b";"), len(self.bytes_b)))
                        for mark in marks for i in range(size)]

    def encode_a(self, text: str) -> np.ndarray:
        return np.concatenate([_NO_IDS, *(np.array(ids, np.int32) for ids in encoded_pieces(self.ranks, " " + text))])

    def encode_b(self, text: str) -> np.ndarray:
        """Ids of a text, which the encoder begins with a space of its own; long texts are cut at spaces."""
        cuts = [-1]
        while len(text) - cuts[-1] > PIECE_CHARS and (cut := _AFTER_WORD.search(text, cuts[-1] + PIECE_CHARS)):
            cuts.append(cut.start())
        parts = [text[start + 1:end] for start, end in zip(cuts, cuts[1:] + [len(text)])]
        return np.concatenate([_NO_IDS, *(np.array(self.encode_part(part), np.int32) for part in parts)])

    def encode_part(self, part: str) -> list[int]:
        # Without text the encoder adds no space, but a part that a cut left empty stands for one.
        return self.pieces.encode(part) if part else [self.pieces.piece_to_id(SPACE)]


_AFTER_WORD = re.compile("(?<=[^ ]) ")


@lru_cache(maxsize=1)
def _tables(ranks: bytes, model: bytes) -> TokenTables:
    return TokenTables(ranks, model)


def _joined(ids: np.ndarray, table: list[bytes]) -> bytes:
    return b"".join(b"".join(map(table.__getitem__, ids[at:at + 100_000].tolist()))
                    for at in range(0, len(ids), 100_000))


def group_ends(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """The last token of the group that each token belongs to, as its place among the second side's tokens.

    Takes the byte offsets at which tokens end; both sides cover the same
    bytes.  The first side's tokens come first in the result.
    """
    count = len(ends_a)
    # The token of the other side that covers a token's last byte reaches farthest.
    to_b = count + np.searchsorted(ends_b, ends_a)
    to_a = np.searchsorted(ends_a, ends_b)
    last = ends_a[to_a] == ends_b if count else np.zeros(0, bool)
    target = np.concatenate([to_b, np.where(last, count + np.arange(len(ends_b)), to_a)])
    while True:
        farther = target[target]
        if np.array_equal(farther, target):
            return target - count
        target = farther


def align_block(tables: TokenTables, texts: list[str]) -> Iterator[tuple]:
    """n_a, n_b, n_groups, groups, pairs and times of every text."""
    sides = []
    for text in texts:
        a = tables.encode_a(text) if text else _NO_IDS
        b = tables.encode_b(text) if text else _NO_IDS
        whole = b" " + text.encode()
        same = bool(text) and _joined(a, tables.bytes_a) == whole and _joined(b, tables.bytes_b) == whole
        sides.append((a, b) if same else (_NO_IDS, _NO_IDS))
    a, b = (np.concatenate(side) for side in zip(*sides))
    last = group_ends(np.cumsum(tables.sizes_a[a]), np.cumsum(tables.sizes_b[b]))
    last_a, last_b = last[:len(a)], last[len(a):]
    ends_a = np.append(last_a[1:] != last_a[:-1], True)[:len(a)]
    ends_b = last_b == np.arange(len(b))
    # In writing, a group's tokens of the first side come before those of the second.
    place_a = np.arange(len(a)) + np.searchsorted(last_b, last_a)
    place_b = np.arange(len(b)) + np.searchsorted(last_a, last_b, side="right")
    codes = np.empty(len(a) + len(b), np.int64)
    size_a, size_b = len(tables.bytes_a), len(tables.bytes_b)
    codes[place_a] = a + size_a * ends_a
    codes[place_b] = b + 2 * size_a + size_b * ends_b
    pairs = a[ends_a].astype(np.int64) << 32 | b[ends_b]
    at_a = at_b = at_pair = 0
    for some_a, some_b in sides:
        count_a, count_b = len(some_a), len(some_b)
        links = int(np.count_nonzero(ends_b[at_b:at_b + count_b]))
        text_pairs, times = np.unique(pairs[at_pair:at_pair + links], return_counts=True)
        groups = _joined(codes[at_a + at_b:at_a + at_b + count_a + count_b], tables.written)[:-1]
        yield count_a, count_b, links, groups.decode(), text_pairs, times
        at_a, at_b, at_pair = at_a + count_a, at_b + count_b, at_pair + links


def aligned(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Groups of overlapping tokens in every text (doc_id, text), of two tokenizers in ``folder``.

    The first is byte_bpe_50k.json, applied to the text after a space; the
    second piece_bpe_32k.model, which adds that space itself.  Columns: doc_id,
    n_a and n_b (tokens), n_groups, groups (``a1,a2|b1;a3|b2,b3``: ids of the
    first, then of the second), pairs (distinct linked ids, the first in the
    upper 32 bits) and times (how often each is linked).  A text that is null,
    empty or not restored by both tokenizers has no tokens.  Repeated rows
    each give a row, other columns are ignored.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as file:
        ranks = rank_lines(file.read())
    with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as file:
        files = spark.sparkContext.broadcast((ranks, file.read()))      # about two megabytes
    names = [column.split()[0] for column in ALIGNED_TYPE.split(", ")]

    def blocks(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str]]]:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
            ids.append(doc_id.as_py())
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= BLOCK_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = _tables(*files.value)
        for batch in batches:
            for ids, texts in blocks(batch):
                *counts, groups, pairs, times = zip(*align_block(tables, texts))
                offsets = np.cumsum([0, *map(len, pairs)])
                lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate(v), pa.int64()))
                         for v in (pairs, times)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.int64()) for c in (ids, *counts)] + [pa.array(groups, pa.string()), *lists], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(align, ALIGNED_TYPE)


def pair_counts(pairs: DataFrame) -> DataFrame:
    """How often each pair (pair, times) is linked over all texts, and whether no other is for its second id."""
    counts = pairs.groupBy("pair").agg(F.sum("times").alias("count"))
    # A second id has at most one row per id of the first vocabulary.
    most = F.max("count").over(Window.partitionBy(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))))
    return counts.select("pair", "count", (F.col("count") == most).alias("best"))


def correspondences(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How well every text's linked tokens agree with how ids correspond in all texts.

    Returns doc_id, n_a, n_b, n_groups, n_links, n_best (links whose ids are
    linked as often as any that the second id has), count_sum (of the corpus
    counts of all links) and groups_sha256 (of ``groups``; empty without
    tokens).  See ``aligned`` for odd texts; an empty table gives no rows.
    """
    run = run_dir(docs.sparkSession, "alignment")
    texts = saved(aligned(docs, folder).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_a", "n_b", "n_groups",
        F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"), "pairs", "times"),
        f"{run}/texts")
    links = texts.select("row", F.inline(F.arrays_zip(F.col("pairs").alias("pair"), F.col("times").alias("times"))))
    counts = saved(pair_counts(links), f"{run}/counts")
    if counts.count() <= BROADCAST_PAIRS:
        counts = F.broadcast(counts)
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    none = F.lit(0).cast("long")
    return texts.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", *[F.coalesce(c, none).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document between a byte-level and a piece vocabulary."""
    return correspondences(read_table(spark, folder, "documents"))
