"""Language of texts by a small bidirectional recurrent network over bytes.

Two gated recurrent layers read a window of bytes, one from each side, and
label every position with a language.  A document's probabilities are the
mean over all its positions.  The network is trained here, by backpropagation
through time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table
from .common import utf8_buffer

HIDDEN = 8
WINDOW = 64            # bytes that the network reads at once; positions see no further
SAMPLE_TEXTS = 2000    # labelled texts per language that training uses at most
SAMPLE_WINDOWS = 4     # windows taken from each
STEPS = 400
BATCH = 192
ROWS = 4096            # windows labelled together
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class Layer:
    """One gated recurrent layer.  ``inputs`` holds the three gates' weights for each byte value."""

    def __init__(self, random: np.random.Generator):
        self.inputs = random.normal(0, 0.1, (3, 256, HIDDEN)).astype(np.float32)
        self.inputs[:2] += 0.5      # gates start half open; they are linear between 0 and 1
        self.memory = random.normal(0, 0.3, (3, HIDDEN, HIDDEN)).astype(np.float32)

    def forward(self, steps: np.ndarray, trace: list | None = None) -> np.ndarray:
        """States after each of ``steps`` (time, rows); ``trace`` collects what ``backward`` needs."""
        states = np.zeros((len(steps) + 1, steps.shape[1], HIDDEN), np.float32)
        room = None
        for t, byte in enumerate(steps):
            before = states[t]
            # Without a trace every step reuses the same memory, which is several times faster.
            if room is None or trace is not None:
                room = np.empty((5, steps.shape[1], HIDDEN), np.float32)
            keep, use, new, recalled, part = room
            for out, table in zip((keep, use, new), self.inputs):
                np.take(table, byte, axis=0, out=out, mode="clip")
            keep += np.matmul(before, self.memory[0], out=part)
            np.clip(keep, 0, 1, out=keep)
            use += np.matmul(before, self.memory[1], out=part)
            np.clip(use, 0, 1, out=use)
            np.matmul(before, self.memory[2], out=recalled)
            new += np.multiply(use, recalled, out=part)
            np.clip(new, -1, 1, out=new)
            after = np.subtract(before, new, out=states[t + 1])
            after *= keep
            after += new
            if trace is not None:
                trace.append((keep, use, recalled, new))
        return states

    def backward(self, steps: np.ndarray, states: np.ndarray, trace: list, errors: np.ndarray) -> list[np.ndarray]:
        """Gradients of both weights, given the error at the state of every step."""
        memory = np.zeros_like(self.memory)
        deltas = np.zeros((*steps.shape, 3, HIDDEN), np.float32)
        carried = np.zeros_like(states[0])
        for t in range(len(steps) - 1, -1, -1):
            keep, use, recalled, new = trace[t]
            before, error = states[t], carried + errors[t]
            d_new = error * (1 - keep) * (np.abs(new) < 1)
            d_keep = error * (before - new) * ((keep > 0) & (keep < 1))
            d_use = d_new * recalled * ((use > 0) & (use < 1))
            deltas[t, :, 0], deltas[t, :, 1], deltas[t, :, 2] = d_keep, d_use, d_new
            carried = error * keep
            for g, delta in enumerate((d_keep, d_use, d_new * use)):
                memory[g] += before.T @ delta
                carried += delta @ self.memory[g].T
        bytes_seen = np.zeros((steps.size, 256), np.float32)
        bytes_seen[np.arange(steps.size), steps.ravel()] = 1
        inputs = bytes_seen.T @ deltas.reshape(steps.size, -1)
        return [inputs.reshape(256, 3, HIDDEN).transpose(1, 0, 2), memory]


@dataclass
class Model:
    languages: list[str]
    ahead: Layer
    back: Layer
    output: np.ndarray
    bias: np.ndarray

    def position_scores(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities (time, rows, languages) at every byte of windows (rows, time)."""
        steps = np.ascontiguousarray(windows.T)
        scores = self.ahead.forward(steps)[1:] @ self.output[:HIDDEN]
        scores += self.back.forward(steps[::-1])[:0:-1] @ self.output[HIDDEN:]
        scores += self.bias
        return softmax(scores)

    def text_scores(self, texts: pa.Array) -> np.ndarray:
        """Mean probability of every language over all bytes of each text; empty texts have zeros."""
        data, offsets = utf8_buffer(texts)
        sizes = np.diff(offsets)
        totals = np.zeros((len(texts), len(self.languages)))
        # Every text is cut into windows of its own; the last one is padded.
        rows = -(-sizes // WINDOW)
        owner = np.repeat(np.arange(len(texts)), rows)
        starts = offsets[owner] + (np.arange(len(owner)) - np.repeat(np.cumsum(rows) - rows, rows)) * WINDOW
        for at in range(0, len(owner), ROWS):
            text = owner[at:at + ROWS]
            place = starts[at:at + ROWS, None] + np.arange(WINDOW)
            real = place < offsets[text + 1][:, None]
            windows = np.where(real, _LOWER[data[np.minimum(place, len(data) - 1)]], 32)
            scores = self.position_scores(windows)
            scores[~real.T] = 0
            np.add.at(totals, text, scores.sum(axis=0))
        return totals / np.maximum(sizes, 1)[:, None]


def softmax(scores: np.ndarray) -> np.ndarray:
    """Probabilities along the last axis, in place; states are bounded, so the scores are small."""
    np.exp(scores, out=scores)
    scores /= scores @ np.ones((scores.shape[-1],) * 2, scores.dtype)
    return scores


def train(texts: list[str], languages: list[str], steps: int = STEPS, seed: int = 7) -> Model:
    """Learn from texts with known languages; every position of a text bears its language."""
    random = np.random.default_rng(seed)
    names = sorted(set(languages))
    model = Model(names, Layer(random), Layer(random),
                  random.normal(0, 0.3, (2 * HIDDEN, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    windows, classes = [], []
    for text, language in zip(texts, languages):
        data = _LOWER[np.frombuffer(text.encode(), np.uint8)]
        data = np.pad(data, (0, max(0, WINDOW - len(data))), constant_values=32)
        for start in random.integers(0, len(data) - WINDOW + 1, SAMPLE_WINDOWS):
            windows.append(data[start:start + WINDOW])
            classes.append(names.index(language))
    if len(names) < 2:
        return model
    windows, classes = np.array(windows), np.array(classes)
    # Every language is seen equally often.
    chance = 1 / np.bincount(classes)[classes]
    chance /= chance.sum()
    weights = [model.ahead.inputs, model.ahead.memory, model.back.inputs, model.back.memory, model.output, model.bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    for step in range(1, steps + 1):
        chosen = random.choice(len(windows), BATCH, p=chance)
        rate = 0.01 * min(1.0, 2 * (1 - step / (steps + 1)))
        for weight, gradient, (mean, square) in zip(weights, _gradients(model, windows[chosen], classes[chosen]), moments):
            mean += 0.1 * (gradient - mean)
            square += 0.01 * (gradient * gradient - square)
            weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def _gradients(model: Model, windows: np.ndarray, classes: np.ndarray) -> list[np.ndarray]:
    steps = np.ascontiguousarray(windows.T)
    traces: tuple[list, list] = [], []
    ahead = model.ahead.forward(steps, traces[0])
    back = model.back.forward(steps[::-1], traces[1])
    both = np.concatenate([ahead[1:], back[:0:-1]], axis=2)
    errors = softmax(both @ model.output + model.bias)
    errors[:, np.arange(len(classes)), classes] -= 1
    errors /= errors.shape[0] * errors.shape[1]
    states = errors @ model.output.T
    return [*model.ahead.backward(steps, ahead, traces[0], states[:, :, :HIDDEN]),
            *model.back.backward(steps[::-1], back, traces[1], states[::-1, :, HIDDEN:]),
            np.tensordot(both, errors, axes=([0, 1], [0, 1])), errors.sum(axis=(0, 1))]


def fit(docs: DataFrame) -> Model | None:
    """Train on a bounded sample of documents (doc_id, text, lang); None if no language is known.

    At most SAMPLE_TEXTS texts per language take part, picked by a hash of
    their id, and of each a few windows of its bytes.  The documents are read
    twice, however many languages there are: to count them, and to sample.
    """
    known = docs.where("lang is not null and text is not null and length(text) > 0 and doc_id is not null")
    # A hash below a language's share lets about as many texts through as wanted, before anything is shuffled.
    shares = known.groupBy("lang").agg((F.lit(1.1 * SAMPLE_TEXTS) / F.count("*")).alias("share"))
    begin = F.pmod(F.xxhash64("doc_id"), F.greatest(F.length("text") - 1000, F.lit(1))).cast("int")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    first = Window.partitionBy("lang").orderBy("place", "doc_id", "text")
    rows = (known.select("doc_id", F.substring("text", begin + 1, F.lit(1000)).alias("text"), "lang", place.alias("place"))
            .join(F.broadcast(shares), "lang").where("place < share")
            .withColumn("number", F.row_number().over(first)).where(F.col("number") <= SAMPLE_TEXTS)
            .orderBy("lang", "doc_id", "text").select("text", "lang").collect())
    return train([r.text for r in rows], [r.lang for r in rows]) if rows else None


def held_out() -> Column:
    """Documents whose language is never learned: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))


def language_of(text: Column, model: Model, spark: SparkSession) -> Column:
    """Column expression: struct (lang_pred, score) of the likeliest language and its mean probability."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def apply(texts: pa.Array) -> pa.Array:
        scores = shared.value.text_scores(texts)
        best = scores.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([shared.value.languages[i] for i in best], pa.string()),
             pa.array(np.clip(scores.max(axis=1), 0, 1), pa.float64())], ["lang_pred", "score"])

    return apply(text)


def identified(docs: DataFrame) -> DataFrame:
    """Language of every document (doc_id, text, lang): doc_id, held_out, lang_pred and score.

    A null text, or one without any letter, is ``und`` with score zero; so is
    every text if no document has a known language.  Languages of held-out
    documents are not used.  Repeated rows each give a row; other columns are
    ignored.
    """
    model = fit(docs.where(~held_out()))
    nothing = F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = nothing
    if model:
        found = F.when(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)),
                       language_of(F.col("text"), model, docs.sparkSession)).otherwise(nothing)
    return docs.select("doc_id", held_out().alias("held_out"), found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents that name theirs."""
    return identified(read_table(spark, folder, "documents"))
