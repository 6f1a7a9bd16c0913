"""Quality rules for texts: plain counts, and how well a public vocabulary covers the words.

Fluent text of a language needs about the same number of tokens per character
everywhere.  Garbled, repeated or padded text stands out: its words fall apart
into more tokens, into single bytes, or into the same few tokens again.  What is
usual is read off the corpus itself, per language and length.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir, ship_package
from ..sources.tables import read_table
from .common import saved, utf8_buffer
from .words import text_blocks

MIN_WORDS = 50              # shorter texts fail
MAX_REPEATED = 50           # per cent of words that may lie in repeated three-word windows
FENCE = 1.5                 # how many quartile distances beyond the quartiles a measure may lie
LEAST_SPREAD = 0.02         # quartile distance assumed at least, as a share of the median
WORD_CHARS = 10_000         # longer words are tokenized in parts
KNOWN_WORDS = 500_000       # words whose tokens a task remembers

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_SPACES = np.isin(np.arange(256), list(b" \t\n\r\x0b\x0c"))
_FIRST_BYTES = (np.arange(256) & 0xC0) != 0x80
SCRIPTS = ("Latin", "Greek", "Cyrillic", "Hebrew and Arabic", "Indic", "East Asian", "other")
# First UTF-8 bytes of each script's letters, as ranges.
_SCRIPT_BYTES = ((0x41, 0x5B, 0), (0x61, 0x7B, 0), (0xC3, 0xCA, 0), (0xCD, 0xD0, 1), (0xD0, 0xD4, 2), (0xD6, 0xDC, 3),
                 (0xE0, 0xE1, 4), (0xE3, 0xEE, 5), (0xE1, 0xE3, 6), (0xEE, 0xF8, 6))
MEASURE_TYPE = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, "
                "chars_per_token double, byte_share double, token_entropy double, script string")
MEASURES = ("chars_per_token", "byte_share", "token_entropy")


class WordTokens:
    """Token ids of words, each encoded once and then remembered."""

    def __init__(self, model: bytes):
        self.encoder = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.is_byte = np.array([self.encoder.is_byte(i) for i in range(self.encoder.get_piece_size())])
        self.places: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.starts = np.zeros(1, np.int64)

    def places_of(self, words: list[bytes]) -> np.ndarray:
        """A number for each word, equal for equal words."""
        places = self.places
        distinct = dict.fromkeys(words)
        fresh = [word for word in distinct if word not in places]
        if fresh:
            places.update(zip(fresh, range(len(places), len(places) + len(fresh))))
            encoded = self._encode([word.decode() for word in fresh])
            self.ids = np.concatenate([self.ids, np.array([i for ids in encoded for i in ids], np.int32)])
            self.starts = np.append(self.starts, self.starts[-1] + np.cumsum(list(map(len, encoded))))
        here = {word: places[word] for word in distinct}    # far smaller, so far faster to look up
        return np.fromiter(map(here.__getitem__, words), np.int64, len(words))

    def _encode(self, words: list[str]) -> list[list[int]]:
        encoded = self.encoder.encode([word[:WORD_CHARS] for word in words], num_threads=1)
        for ids, word in zip(encoded, words):
            for at in range(WORD_CHARS, len(word), WORD_CHARS):
                ids += self.encoder.encode(word[at:at + WORD_CHARS])
        return encoded

    def tokens(self, places: np.ndarray) -> np.ndarray:
        """Token ids of a sequence of words."""
        starts, counts = self.starts[places], self.starts[places + 1] - self.starts[places]
        ends = np.cumsum(counts)
        return self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)]


@lru_cache(maxsize=1)
def _word_tokens(model: bytes) -> WordTokens:
    return WordTokens(model)


def repeated_words(words: np.ndarray, size: int = 3) -> int:
    """How many words lie in a window of ``size`` words that occurs more than once."""
    count = len(words) - size + 1
    if count < 2:
        return 0
    window = np.unique(words, return_inverse=True)[1]
    width = int(window.max()) + 1
    same = window[:count]
    for place in range(1, size):
        same = np.unique(same * width + window[place:place + count], return_inverse=True)[1]
    again = np.bincount(same)[same] > 1
    covered = np.zeros(len(words), bool)
    for place in range(size):
        covered[place:place + count] |= again
    return int(covered.sum())


def token_measures(tokens: np.ndarray, chars: int, is_byte: np.ndarray) -> tuple[float | None, ...]:
    """Characters per token, share of single-byte tokens, and entropy as a share of what so many tokens can reach."""
    if len(tokens) < 2:
        return (chars / len(tokens), float(is_byte[tokens].mean()), 1.0) if len(tokens) else (None, None, None)
    counts = np.bincount(tokens)
    shares = counts[counts > 0] / len(tokens)
    most = np.log2(min(len(tokens), len(is_byte)))
    return chars / len(tokens), float(is_byte[tokens].mean()), float(-(shares * np.log2(shares)).sum() / most)


def _script(counts: np.ndarray) -> str | None:
    scripts = [0] * len(SCRIPTS)
    for start, end, script in _SCRIPT_BYTES:
        scripts[script] += int(counts[start:end].sum())
    return SCRIPTS[int(np.argmax(scripts))] if any(scripts) else None


def measured_texts(known: WordTokens, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """All measures of every text of a buffer."""
    words = [data[start:end].tobytes().split() for start, end in zip(offsets, offsets[1:])]
    ends = np.cumsum([0, *map(len, words)])
    all_places = known.places_of([word for some in words for word in some])
    for number, (start, end) in enumerate(zip(offsets, offsets[1:])):
        histogram = np.bincount(data[start:end], minlength=256)
        lines = [line for line in data[start:end].tobytes().split(b"\n") if line and not line.isspace()]
        chars = int(histogram[_FIRST_BYTES & ~_SPACES].sum())
        places = all_places[ends[number]:ends[number + 1]]
        tokens = known.tokens(places)
        yield (len(places), chars, int(histogram[_SYMBOLS].sum()), len(lines) - len(set(lines)), repeated_words(places),
               len(tokens), *token_measures(tokens, chars, known.is_byte), _script(histogram))


def measured(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add the measures to documents (text): counts, token measures and the prevailing script.

    ``byte_share`` is the share of tokens that stand for single bytes.
    Null and empty texts have no words and null token measures.  The columns
    of the documents are kept in a struct named ``doc``, without the text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = spark.sparkContext.broadcast(file.read())       # half a megabyte
    types = [(name, {"long": pa.int64(), "double": pa.float64(), "string": pa.string()}[kind])
             for name, kind in map(str.split, MEASURE_TYPE.split(", "))]

    @F.arrow_udf(f"struct<{MEASURE_TYPE.replace(' ', ':').replace(',:', ',')}>")
    def measure(texts: pa.Array) -> pa.Array:
        known = _word_tokens(model.value)
        data, offsets = utf8_buffer(texts)
        rows = []
        for first, last in text_blocks(offsets):
            if len(known.places) > KNOWN_WORDS:
                _word_tokens.cache_clear()
                known = _word_tokens(model.value)
            rows += measured_texts(known, data, offsets[first:last + 1])
        columns = list(zip(*rows)) or [()] * len(types)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, types)], [n for n, _ in types])

    rest = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    return docs.select(rest.alias("doc"), measure(docs["text"]).alias("found")).select("doc", "found.*")


def usual_ranges(measures: DataFrame) -> DataFrame:
    """Bounds of each measure per group: the quartiles, widened by FENCE quartile distances.

    ``measures`` has group and MEASURES.  Texts with equal measures count
    once, so that many copies of one text don't narrow the range.
    """
    quartiles = measures.select("group", *MEASURES).distinct().groupBy("group").agg(
        *[F.percentile_approx(c, [0.25, 0.5, 0.75], 1000).alias(c) for c in MEASURES])

    def bound(name: str, quartile: int, sign: int) -> Column:
        q = F.col(name)
        return q[quartile] + sign * FENCE * F.greatest(q[2] - q[0], LEAST_SPREAD * q[1])

    return quartiles.select("group", *[F.struct(bound(c, 0, -1).alias("low"), bound(c, 2, 1).alias("high")).alias(c)
                                       for c in MEASURES])


def judged(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Counts, token measures and verdict of every document (doc_id, text, and lang if there is one).

    Columns: doc_id, the measures, base_failed (under 50 words, or over half
    of them in repeated windows), unusual (measures outside the range of the
    document's group) and kept.  A group is a language, or a script where the
    language is unknown, and texts of about the same length.  Null and empty
    texts fail.  Repeated rows each give a row; an empty table gives none.
    """
    run = run_dir(docs.sparkSession, "quality")
    wanted = docs.select("doc_id", "text", (docs["lang"] if "lang" in docs.columns else F.lit(None)).cast("string").alias("lang"))
    size = F.floor(F.log2(F.greatest("n_words", F.lit(1)))).cast("string")
    rows = saved(measured(wanted, model_file).select(
        "doc.doc_id", F.concat_ws("/", F.coalesce("doc.lang", "script", F.lit("none")), size).alias("group"),
        *[name.split()[0] for name in MEASURE_TYPE.split(", ")]), f"{run}/measures")
    # Written, its size is known: a few rows per language go to every task, and no group's documents meet in one.
    usual = saved(usual_ranges(rows).select("group", *[F.col(c).alias(f"usual_{c}") for c in MEASURES]), f"{run}/usual")
    outside = [F.when((F.col(c) < F.col(f"usual_{c}.low")) | (F.col(c) > F.col(f"usual_{c}.high")), F.lit(c))
               for c in MEASURES]
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return (rows.join(usual, "group", "left")
            .select(*rows.columns, failed.alias("base_failed"), F.array_compact(F.array(*outside)).alias("unusual"))
            .withColumn("kept", ~F.col("base_failed") & (F.size("unusual") == 0)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return judged(read_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "chars_per_token", "byte_share", "token_entropy", F.array_join("unusual", ",").alias("unusual"))
