"""Toxicity of texts by a support vector machine over gapped letter subsequences.

The kernel compares two words by the three-letter subsequences they share;
letters further apart count less, so an insult with letters or signs put in
between stays close to the plain one.  Landmark words (Nystroem's method) make
the kernel machine a weight per subsequence, and scoring a text becomes one
pass of table lookups.  A text is as toxic as its most toxic word, which is
also how single words are learned from labels of whole texts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .common import utf8_buffer
from .words import text_blocks

SYMBOLS = 32
CODES = SYMBOLS ** 3
DECAY = 0.6            # weight of a subsequence per letter left out
# Distances from the first to the second and from the second to the third letter.
STEPS = ((1, 1), (1, 2), (2, 1), (2, 2), (1, 3), (3, 1))
SAMPLE_TEXTS = 3000    # labelled texts that training uses at most, half of them toxic if there are so many
SAMPLE_BYTES = 20_000  # longer texts are not used for training
LANDMARKS = 300
ROUNDS = 4
HARD_WORDS = 1500      # counterexamples added per round
MIN_EVIDENCE = 5.0     # standard errors by which an insult's letters must be more frequent in toxic texts
THRESHOLD = 0.7
LOWEST = -10.0

# Letters share a symbol with their capitals; signs and digits are gaps; the second bytes of accented
# letters share the last five symbols.
_SYMBOL = np.zeros(256, np.int32)
_SYMBOL[97:123] = _SYMBOL[65:91] = np.arange(1, 27)
_SYMBOL[128:192] = 27 + np.arange(64) % 5
_SIGNS = bytes(np.flatnonzero(_SYMBOL[:128] == 0).tolist())
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def fragment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where words begin; single characters in a row count as one spelled-out word.

    The white space after a word belongs to it.
    """
    space = _SPACE[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    first = first[:-1]
    begins = ~space
    begins[1:] &= space[:-1] | first[1:]
    begins |= first
    starts = np.flatnonzero(begins)
    if len(starts) < 2:
        return starts
    single = np.ones(len(starts), bool)
    inner = starts < len(data) - 1
    single[inner] = space[starts[inner] + 1] | first[starts[inner] + 1]
    joined = np.zeros(len(starts), bool)
    joined[1:] = single[1:] & single[:-1] & ~first[starts[1:]]
    return starts[~joined]


def letters_of(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Letter symbols of all words without the signs between them, and each word's number of letters."""
    symbols = _SYMBOL[data]
    before = np.concatenate([[0], np.cumsum(symbols > 0)])
    return symbols[symbols > 0], np.diff(before[np.append(starts, len(data))])


def subsequences(letters: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """For each spacing of letters: the code that begins at each letter (0 where the word ends first), and its weight."""
    left = np.repeat(np.cumsum(sizes), sizes).astype(np.int32) - np.arange(len(letters), dtype=np.int32)
    one, two = letters * SYMBOLS * SYMBOLS, letters * SYMBOLS
    for near, far in STEPS:
        reach = near + far
        if len(letters) > reach:
            codes = one[:-reach] + two[near:len(letters) - far]
            codes += letters[reach:]
            codes *= left[:-reach] > reach
            yield codes, DECAY ** (reach - 2)


def kernel_size(sizes: np.ndarray) -> np.ndarray:
    """Norm of words by their number of letters, as if no subsequence occurred twice in a word."""
    total = sum(np.maximum(sizes - near - far, 0) * DECAY ** (2 * (near + far - 2)) for near, far in STEPS)
    return np.sqrt(np.maximum(total, 1e-9))


@dataclass
class Model:
    weights: np.ndarray     # per subsequence; entry 0 stands for none
    offset: float
    slope: float = 1.0
    shift: float = 0.0

    def word_scores(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Distance of every word from the separating plane; words of fewer than three letters are far below."""
        letters, sizes = letters_of(data, starts)
        total = np.zeros(len(letters) + 1, np.float32)
        for codes, weight in subsequences(letters, sizes):
            total[:len(codes)] += self.weights[codes] * np.float32(weight)
        scores = np.full(len(starts), LOWEST, np.float32)
        real = np.flatnonzero(sizes > 2)
        if len(real):
            # Letters of shorter words add nothing to the word before them.
            begins = (np.cumsum(sizes) - sizes)[real]
            scores[real] = np.add.reduceat(total, begins) / kernel_size(sizes[real]) + self.offset
        return scores

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Probability (0 to 1) that each text is toxic; texts without words score lowest."""
        data, offsets = utf8_buffer(texts)
        best = np.full(len(texts), LOWEST)
        for first, last in text_blocks(offsets):
            block, local = data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
            starts = fragment_starts(block, local)
            owner = np.searchsorted(local, starts, side="right") - 1
            np.maximum.at(best, owner + first, self.word_scores(block, starts))
        return 1 / (1 + np.exp(-np.clip(self.slope * best + self.shift, -30, 30)))


def _word_table(texts: list[str]) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """Different words of all texts, and (text, word) pairs."""
    known: dict[bytes, int] = {}
    owners, words = array("q"), array("q")
    for number, text in enumerate(texts):
        data = np.frombuffer(text.encode().lower(), np.uint8)
        starts = fragment_starts(data, np.array([0, len(data)])) if len(data) else np.zeros(0, int)
        raw = data.tobytes()
        mine = {known.setdefault(raw[a:b].translate(None, _SIGNS), len(known))
                for a, b in zip(starts, [*starts[1:], len(raw)])}
        owners.extend([number] * len(mine))
        words.extend(mine)
    return list(known), np.frombuffer(owners, np.int64), np.frombuffer(words, np.int64)


def _features(words: list[bytes]) -> np.ndarray:
    """Normalised subsequence weights, one row per word."""
    rows = np.zeros((len(words), CODES), np.float32)
    data = np.frombuffer(b"".join(words), np.uint8)
    letters, sizes = letters_of(data, np.cumsum([0] + [len(w) for w in words[:-1]]))
    owner = np.repeat(np.arange(len(words)), sizes)
    for codes, weight in subsequences(letters, sizes):
        np.add.at(rows, (owner[:len(codes)], codes), weight)
    rows[:, 0] = 0
    return rows / kernel_size(sizes)[:, None]


def _separate(points: np.ndarray, labels: np.ndarray, counts: np.ndarray, cost: float = 100.0) -> np.ndarray:
    """Primal support vector machine with squared hinge loss, by Newton steps.

    Both classes weigh the same; within a class a point weighs by its count.
    """
    points = np.hstack([points, np.ones((len(points), 1))])
    heavy = counts * len(labels) / 2
    for label in (1, -1):
        heavy[labels == label] /= counts[labels == label].sum()
    plane = np.zeros(points.shape[1])
    ridge = np.eye(len(plane))
    for _ in range(25):
        active = labels * (points @ plane) < 1
        weighted = points[active] * (cost * heavy[active])[:, None]
        after = np.linalg.solve(ridge + weighted.T @ points[active], weighted.T @ labels[active])
        if np.abs(after - plane).max() < 1e-6:
            break
        plane = after
    return plane


def _calibrate(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and shift of Platt's logistic curve from scores to probabilities."""
    many, few = labels.sum(), (1 - labels).sum()
    goal = np.where(labels == 1, (many + 1) / (many + 2), 1 / (few + 2))
    points = np.stack([scores, np.ones(len(scores))], axis=1)
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(points @ curve, -30, 30)))
        slack = chance * (1 - chance) + 1e-6
        curve += np.linalg.solve((points * slack[:, None]).T @ points + 1e-3 * np.eye(2), points.T @ (goal - chance)
                                 - 1e-3 * (curve - [1.0, 0.0]))
    return float(max(curve[0], 0.1)), float(curve[1])


def train(texts: list[str], labels: list[int]) -> Model:
    """Learn from labelled texts or sentences (1: toxic).

    A toxic text is not toxic in every word: its insults are the words with
    letters in a row that toxic texts hold clearly more often than clean ones.
    Counterexamples are words of clean texts, with the ones that each round
    takes for insults added to the next.  Where labels are of one kind only,
    or no insult stands out, every text gets the same score.
    """
    marks = np.array(labels)
    if len(set(labels)) < 2:
        return Model(np.zeros(CODES, np.float32), 0.0, 0.0, 30.0 if 1 in labels else -30.0)
    words, owners, members = _word_table(texts)
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    starts = np.cumsum(sizes) - sizes
    toxic = marks[owners] == 1
    rates = [(np.bincount(members[side], minlength=len(words))) / (marks == label).sum()
             for side, label in ((toxic, 1), (~toxic, 0))]
    letters, letter_counts = letters_of(data, starts)
    codes, _ = next(iter(subsequences(letters, letter_counts)))
    sizes = [(marks == 1).sum(), (marks == 0).sum()]
    evidence = _excess(rates[0] * sizes[0], rates[1] * sizes[1], *sizes)
    frequent = np.argsort(-evidence, kind="stable")[:LANDMARKS // 4]
    frequent = frequent[evidence[frequent] >= MIN_EVIDENCE]
    contrast = _contrast(codes, letter_counts, owners, members, marks)
    word_of = np.repeat(np.arange(len(words)), letter_counts)[:len(codes)]
    np.maximum.at(evidence, word_of, contrast[codes])
    guilty = np.flatnonzero((evidence >= MIN_EVIDENCE) & (rates[1] < rates[0] / 10))
    others = np.flatnonzero(np.bincount(members[~toxic], minlength=len(words)))
    others = np.setdiff1d(others, guilty)
    if not len(guilty) or not len(others):
        return Model(np.zeros(CODES, np.float32), 0.0, 0.0, -30.0)
    # For each telling subsequence the insult that most toxic texts hold.
    often = np.lexsort((rates[0][word_of], codes))
    often = often[(contrast[codes[often]] >= MIN_EVIDENCE) & np.isin(word_of[often], guilty)]
    last = np.append(codes[often][1:] != codes[often][:-1], True)
    leaders = often[last][np.argsort(-contrast[codes[often[last]]], kind="stable")]
    leaders = np.concatenate([frequent, word_of[leaders]])
    typical = [words[i] for i in dict.fromkeys(leaders.tolist())][:LANDMARKS // 2]
    clean = others[np.linspace(0, len(others) - 1, min(len(others), HARD_WORDS)).astype(int)]
    for _ in range(ROUNDS):
        model = _kernel_machine([words[i] for i in guilty], [words[i] for i in clean], rates[0][guilty], typical)
        suspicious = others[np.argsort(-model.word_scores(data, starts)[others], kind="stable")[:HARD_WORDS]]
        clean = np.union1d(clean, suspicious)
    best = np.full(len(texts), LOWEST)
    np.maximum.at(best, owners, model.word_scores(data, starts)[members])
    # A toxic text without a known insult says nothing about how insults score.
    explained = (marks == 0) | np.isin(np.arange(len(texts)), owners[np.isin(members, guilty)])
    model.slope, model.shift = _calibrate(best[explained], marks[explained])
    return model


def _kernel_machine(guilty: list[bytes], clean: list[bytes], counts: np.ndarray, typical: list[bytes]) -> Model:
    """Separate insults from other words; each insult is also learned with a letter put into its middle.

    ``counts`` says how many toxic texts hold each insult; ``typical`` insults serve as landmarks.
    """
    broken = [w[:len(w) // 2] + b"x" + w[len(w) // 2:] for w in guilty]
    words = guilty + broken + clean
    target = np.repeat([1.0, -1.0], [len(guilty) * 2, len(clean)])
    counts = np.concatenate([counts, counts, np.ones(len(clean))])
    spread = typical + [clean[i] for i in np.linspace(0, len(clean) - 1, min(len(clean), LANDMARKS // 2)).astype(int)]
    landmarks = _features(spread)
    values, vectors = np.linalg.eigh((landmarks @ landmarks.T).astype(float))
    root = (vectors / np.sqrt(np.maximum(values, 1e-3))) @ vectors.T
    points = np.concatenate([_features(words[at:at + 200]) @ landmarks.T for at in range(0, len(words), 200)]) @ root
    plane = _separate(points, target, counts)
    weights = ((root @ plane[:-1]) @ landmarks).astype(np.float32)
    weights[0] = 0
    return Model(weights, float(plane[-1]))


def _contrast(codes, letter_counts, owners, members, marks) -> np.ndarray:
    """By how many standard errors toxic texts hold each subsequence more often than clean texts do."""
    word_of = np.repeat(np.arange(len(letter_counts)), letter_counts)
    at = np.flatnonzero(codes)
    pairs = np.unique(word_of[at] * CODES + codes[at])
    word, code = pairs // CODES, pairs % CODES
    sizes = [(marks == 1).sum(), (marks == 0).sum()]
    held = np.zeros((2, CODES))
    # Some texts at a time, since every text has thousands of subsequences.
    for at in range(0, len(marks), 100):
        low, high = np.searchsorted(owners, [at, at + 100])
        first = np.searchsorted(word, members[low:high])
        many = np.searchsorted(word, members[low:high], side="right") - first
        place = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many) + np.repeat(first, many)
        pairs = np.unique(np.repeat(owners[low:high], many) * CODES + code[place])
        toxic = marks[pairs // CODES] == 1
        held += [np.bincount(pairs[side] % CODES, minlength=CODES) for side in (toxic, ~toxic)]
    weights = _excess(held[0], held[1], *sizes)
    weights[0] = 0
    return weights


def _excess(toxic: np.ndarray, clean: np.ndarray, toxic_texts: int, clean_texts: int) -> np.ndarray:
    """Standard errors by which the share of toxic texts exceeds that of clean ones."""
    common = (toxic + clean + 1) / (toxic_texts + clean_texts + 2)
    error = np.sqrt(common * (1 - common) * (1 / toxic_texts + 1 / clean_texts))
    return ((toxic / toxic_texts - clean / clean_texts) / np.maximum(error, 1e-9)).astype(np.float32)


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Train on a bounded sample of documents (doc_id, text) with labels (doc_id, toxic).

    At most SAMPLE_TEXTS texts of at most SAMPLE_BYTES bytes take part, picked
    by a hash of their id.
    """
    ids = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.where("text is not null").where(F.octet_length("text") <= SAMPLE_BYTES).select("doc_id", "text")
    known = texts.select("doc_id").join(ids, "doc_id")
    parts = []
    for toxic in (1, 0):
        parts.append(known.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id")
                     .limit(SAMPLE_TEXTS // 2))
    rows = texts.join(F.broadcast(parts[0].unionByName(parts[1]).distinct()), "doc_id").orderBy("doc_id").collect()
    return train([r.text for r in rows], [r.toxic for r in rows])


def toxicity(text, model: Model, spark: SparkSession) -> Column:
    """Column expression: probability (double) that a text is toxic."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def apply(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.text_scores(texts), pa.float64())

    return apply(text)


def held_out() -> Column:
    """Documents whose labels are never learned: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score and predicted (1 from 0.7 up).

    Labels of held-out documents are not used.  Null and empty texts score
    lowest.  Repeated rows each give a row; other columns are ignored.
    """
    model = fit(docs.where(~held_out()), labels)
    rows = docs.select("doc_id", held_out().alias("held_out"),
                       toxicity(F.col("text"), model, docs.sparkSession).alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that score below the threshold, with all their columns."""
    model = fit(docs.where(~held_out()), labels)
    return docs.where(toxicity(docs["text"], model, docs.sparkSession) < THRESHOLD)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels table."""
    return scored(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
