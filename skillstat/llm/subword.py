"""Byte-level BPE with the tiktoken library: token ids of whole texts, and the bytes behind them."""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table

# How the vocabulary's authors split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
WHOLE_PATTERN = r"[\s\S]+"
PIECE_CHARS = 50_000
# No match of the split pattern has white space after anything else, so a text may be cut there.
_SAFE_CUT = regex.compile(r"(?<=\S)(?=\s)")
# The split pattern tries every end of a run of white space, and gives up on very long ones.
_LONG_SPACE = regex.compile(r"\s{4096,}+")


@lru_cache(maxsize=4)
def _encoding(ranks: bytes, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
    return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a long text into pieces of about ``size`` characters that encode as the whole would.

    Cuts fall only where the split pattern always ends a match; a stretch
    without such a place stays whole.
    """
    cuts = [0]
    while len(text) - cuts[-1] > size:
        cut = _SAFE_CUT.search(text, cuts[-1] + size)
        if not cut:
            break
        cuts.append(cut.start())
    return [text[start:end] for start, end in zip(cuts, cuts[1:] + [len(text)])]


def encoded_pieces(ranks: bytes, text: str) -> Iterator[list[int]]:
    """Token ids of a text of any length by the contents of a rank file, a piece of the text at a time.

    A long run of white space is one match of the split pattern, but for its
    last character where a word follows; it is encoded as such.
    """
    at = 0
    for run in _LONG_SPACE.finditer(text) if len(text) > 4096 else ():
        end = run.end() if run.end() == len(text) else run.end() - 1
        for piece in pieces(text[at:run.start()]):
            yield _encoding(ranks).encode_ordinary(piece)
        yield _encoding(ranks, WHOLE_PATTERN).encode_ordinary(text[run.start():end])
        at = end
    for piece in pieces(text[at:]):
        yield _encoding(ranks).encode_ordinary(piece)


def encode_text(ranks: bytes, text: str) -> list[int]:
    return [token for piece in encoded_pieces(ranks, text) for token in piece]


def default_rank_file() -> str:
    """Rank file ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class Tokenizer:
    """Column expressions that encode texts and decode token ids by one rank file.

    The file (about a megabyte) is read once here and sent to the executors,
    which need no copy of their own.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        ship_package(spark)
        with open(rank_file or default_rank_file(), "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text) -> Column:
        """Token ids (array<int>) of a text; special tokens are ordinary text, null counts as empty."""
        ranks = self.ranks

        @F.arrow_udf("array<int>")
        def apply(texts: pa.Array) -> pa.Array:
            ids = [np.array(encode_text(ranks.value, t.as_py() or ""), np.int32) for t in texts]
            ends = np.cumsum([0] + [len(i) for i in ids])
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                            pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))

        return apply(text)

    def decode(self, ids) -> Column:
        """The bytes (binary) behind an array of token ids; null counts as no ids."""
        ranks = self.ranks

        @F.arrow_udf("binary")
        def apply(rows: pa.Array) -> pa.Array:
            encoding = _encoding(ranks.value)
            return pa.array([encoding.decode_bytes(r.values.to_pylist() if r.is_valid else []) for r in rows],
                            pa.binary())

        return apply(ids)


def encoded(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Token ids and their digests for every document (doc_id, text).

    Columns: doc_id, n_tokens, token_ids, ids_sha256 (of the decimal ids
    joined by one space) and decoded_sha256 (of the bytes that the ids decode
    to).  Null and empty texts have no tokens.  Repeated rows each give a row;
    other columns are ignored.
    """
    tokenizer = Tokenizer(docs.sparkSession, rank_file)
    ids = docs.select("doc_id", tokenizer.encode(F.col("text")).alias("token_ids"))
    return ids.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(tokenizer.decode(F.col("token_ids")), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document."""
    return encoded(read_table(spark, folder, "documents")).drop("token_ids")
