"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

Every text gets a 64-bit fingerprint of its word shingles.  Two fingerprints
are linked when they differ in at most ``radius`` bits.  A family of bit masks
(Pagh, "CoveringLSH", 2016) guarantees that every such pair is equal under at
least one mask, so no pair is missed and no threshold is left to chance.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from ..sources.tables import read_table
from .common import saved, utf8_buffer
from .components import connected_components

HASH_SEED = 42
BITS = 64


def text_fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Fingerprint of one UTF-8 text; a text without words has fingerprint zero.

    Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
    bit is set if more than half of the shingle hashes set it; a text shorter
    than a shingle counts as one shingle.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    breaks = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    ends = (breaks - 1).tolist()
    starts = [0] + breaks.tolist()
    last = ends[shingle_words - 1:] or ends[-1:]
    digest = xxhash.xxh64_intdigest
    total = len(last)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, 65536):
        hashes = np.array([digest(joined[start:end], HASH_SEED)
                           for start, end in zip(starts[at:at + 65536], last[at:at + 65536])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        counts += bits.sum(axis=0, dtype=np.int32)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprint(text, shingle_words: int = 3):
    """Column expression: the fingerprint (long) of a text column; null counts as empty."""

    @F.arrow_udf("long")
    def apply(texts: pa.Array) -> pa.Array:
        data, offsets = utf8_buffer(texts)
        return pa.array([text_fingerprint(data[start:end].tobytes(), shingle_words)
                         for start, end in zip(offsets, offsets[1:])], pa.int64())

    return apply(text)


def covering_masks(radius: int) -> list[int]:
    """Bit masks under at least one of which any two fingerprints within ``radius`` bits are equal.

    Each bit position carries a non-zero vector of ``radius + 1`` bits.  For
    every non-zero vector v one mask keeps the positions whose vector has an
    odd overlap with v.  At most ``radius`` differing positions leave some v
    that overlaps none of them oddly, and its mask hides them all.
    """
    vectors = 2 ** (radius + 1) - 1
    return [sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def fingerprint_links(nodes: DataFrame, radius: int = 2) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` within ``radius`` bits of each other.

    Fingerprints that share a masked value form a bucket.  Within it no pairs
    are listed: each member also visits the values half the radius away from
    it in the bits that the mask hides.  Members that meet at a value are
    within the radius, and any two within the radius meet, so linking each
    visited value's few guests to the smallest of them gives the right
    connections with work linear in the bucket's size.
    """
    if radius % 2:
        raise ValueError("the radius must be even: members meet halfway")
    masks = covering_masks(radius)
    steps = []
    for mask in masks:
        hidden = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        steps.append([0] + [_signed(sum(some)) for n in range(1, radius // 2 + 1)
                            for some in combinations(hidden, n)])
    keys = nodes.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(_signed(m)))
                                                     for m in masks])).alias("mask", "value"))
    shared = keys.groupBy("mask", "value").agg(F.count("*").alias("members")).where("members > 1")
    moves = F.element_at(F.array(*[F.array(*[F.lit(s).cast("long") for s in row]) for row in _even(steps)]),
                         F.col("mask") + 1)
    guests = (keys.join(shared, ["mask", "value"])
              .select("fp", "mask", F.explode(moves).alias("move"))
              .select("fp", "mask", F.col("fp").bitwiseXOR(F.col("move")).alias("visited")))
    return (guests.groupBy("mask", "visited").agg(F.collect_set("fp").alias("guests"))
            .where(F.size("guests") > 1)
            .select(F.array_min("guests").alias("b"), F.explode("guests").alias("a"))
            .where("a <> b").select("a", "b").distinct())


def _even(steps: list[list[int]]) -> list[list[int]]:
    """Pad the shorter lists with the move that stays in place."""
    longest = max(map(len, steps))
    return [row + [0] * (longest - len(row)) for row in steps]


def _grouped(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """doc_id, text_hash, fp and component_id of every row."""
    spark = docs.sparkSession
    ship_package(spark)
    run = run_dir(spark, "near-duplicates")
    signed = saved(docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                               fingerprint(F.col("text"), shingle_words).alias("fp")), f"{run}/signed")
    # Exact copies collapse here, before anything is compared.
    nodes = saved(signed.groupBy("fp").agg(F.min("doc_id").alias("first_id")), f"{run}/nodes")
    roots = connected_components(fingerprint_links(nodes, radius), run)
    rooted = nodes.join(roots, nodes.fp == roots.node, "left").select(
        "fp", "first_id", F.coalesce("root", "fp").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return signed.join(rooted.join(smallest, "root").select("fp", "root", "component_id"), "fp")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns one row per document: doc_id, fingerprint (16 hexadecimal digits)
    and component_id, the smallest doc_id in its group.  Null and empty texts
    have fingerprint zero and form one group.  Repeated rows each give a row.
    A row without doc_id keeps its place in its group but never names it; a
    group without any doc_id has a null component_id.  An empty table gives an
    empty result.  Other columns are ignored.
    """
    return _grouped(docs, shingle_words, radius).select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """Documents without near-duplicates: exactly one row of each group stays, with all its columns.

    That is the row with the smallest doc_id; rows without an id come last, and
    rows that share the smallest id are told apart by their text.
    """
    groups = _grouped(docs, shingle_words, radius)
    best = groups.groupBy("root").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash")).alias("best"))
    # Renamed as one struct, so that columns of the documents cannot clash with it.
    kept = best.select(F.struct("best.doc_id", "best.text_hash").alias("kept_key"))
    # The window below reuses the join's shuffle, as both go by this one column.
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")).cast(kept.schema["kept_key"].dataType)
    keyed = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), key.alias("key"))
    ranked = keyed.join(kept, keyed["key"] == kept["kept_key"], "left_semi").select(
        "row", F.row_number().over(Window.partitionBy("key").orderBy(F.lit(1))).alias("n"))
    return ranked.where("n = 1").select("row.*")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, by three-word shingles and at most two differing bits."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), shingle_words=3, radius=2)
