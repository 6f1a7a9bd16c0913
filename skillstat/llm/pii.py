"""Find personal data: fixed formats first, then identifiers that occur in the same surroundings.

Matches of the fixed formats are the seeds.  The words beside them are
patterns.  A graph of patterns and the values they surround is scored in
turns: a pattern is as sure as its values, and a value as its patterns.  Sure
patterns then mark values of unknown format as identifiers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import run_dir
from ..sources.tables import read_table
from .common import saved
from .spans import bound, count_kind, masked, match_spans, no_spans, runs, spans_text

_LOCAL = "[A-Za-z0-9._%+-]"
# A local part starts where its run of characters starts, or where the last match ended; trying every
# later character too would take quadratic time on a long run.
_EMAIL = rf"(?:(?<!{_LOCAL})|\G){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
_IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
_CARD = r"[0-9](?:[\x20-]?[0-9])++"
_PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
# Any word with a digit in it that no format explains may be an identifier.
_TOKEN = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"
KINDS = ("email", "ip", "card", "phone")
LEARNED = "identifier"

MIN_DIGITS = 5          # digits that a value of unknown format needs
ROUNDS = 3              # turns of scoring the graph
MIN_SEEDS = 3           # different seed values that must support a pattern
MIN_CONFIDENCE = 0.8    # score from which a pattern marks unknown values


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """Whether the digits pass the check of card numbers: every second from the right counts double."""
    digits = F.reverse(_digits(match))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, place, F.lit(1)).cast("int")
        return total + F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def format_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, card and phone numbers, by kind and start."""
    def length(match: Column) -> Column:
        return F.length(_digits(match))

    formats = (
        (_EMAIL, None, F.contains(text, F.lit("@"))),
        (_IP, lambda m: F.forall(F.split(m, r"\."), lambda part: part.cast("double") <= 255), text.rlike(_IP)),
        (_CARD, lambda m: F.when(length(m).between(16, 19), _luhn(m)).otherwise(False), text.rlike("[0-9]")),
        (_PHONE, lambda m: length(m).between(8, 15), F.contains(text, F.lit("+"))),
    )
    return F.concat(*[F.when(possible, match_spans(text, pattern, rank, KINDS[rank], keep)).otherwise(no_spans())
                      for rank, (pattern, keep, possible) in enumerate(formats)])


def _widened(windows: list[Column], cut: str, more: list[Column]) -> Column:
    """The narrowest of ``windows`` that does not cut the word beside a value: most words need only the first."""
    chosen = windows[-1]
    for window, goes_on in reversed(list(zip(windows, more))):
        chosen = F.when(goes_on & window.rlike(cut), chosen).otherwise(window)
    return chosen


def _surrounded(text: Column, spans: Column) -> Column:
    """Seeds and unexplained words with digits: place, value, the words left and right, and whether it is a seed."""
    def one(span: Column, seed: bool, piece: Column, begin: Column) -> Column:
        start, end = span["start"] - begin, span["end"] - begin
        left = _widened(
            [F.substring(piece, F.greatest(start - 40, F.lit(0)) + 1, F.least(start, F.lit(40))),
             F.substring(text, F.greatest(span["start"] - 4000, F.lit(0)) + 1, F.least(span["start"], F.lit(4000))),
             F.substring(text, F.lit(1), span["start"])],
            r"^\S*+\s++\z", [span["start"] > 40, span["start"] > 4000])
        after = [F.substring(piece, end + 1, F.lit(40)), F.substring(text, span["end"] + 1, F.lit(4000)),
                 F.substring(text, span["end"] + 1, F.length(text))]
        right = _widened(after, r"^\s++\S*+\z", [F.length(after[0]) == 40, F.length(after[1]) == 4000])
        value = F.substring(piece, start + 1, end - start)
        return F.struct(
            span["start"].alias("start"), span["end"].alias("end"), F.xxhash64(value).alias("value"),
            F.lower(F.regexp_extract(left, r"(?<!\S)(\S++)\s++\z", 1)).alias("left"),
            F.lower(F.regexp_extract(right, r"^\s+(\S+)", 1)).alias("right"), F.lit(seed).alias("seed"))

    def described(found: Column, seed: bool) -> Column:
        def run_described(run: Column) -> Column:
            first, last = _reach(run)
            begin = F.greatest(first - 40, F.lit(0))
            return bound(begin, lambda at: bound(F.substring(text, at + 1, last + 40 - at), lambda piece: F.transform(
                run, lambda span: one(span, seed, piece, at))))
        return bound(found, lambda items: F.flatten(F.transform(F.filter(runs(items), lambda r: F.size(r) > 0), run_described)))

    def unexplained(run: Column) -> Column:
        first, last = _reach(run)
        near = bound(F.struct(first.alias("first"), last.alias("last")), lambda reach: F.filter(
            spans, lambda s: (s["start"] < reach["last"]) & (s["end"] > reach["first"])))
        return bound(near, lambda some: F.filter(run, lambda word: ~F.exists(
            some, lambda s: (s["start"] < word["end"]) & (s["end"] > word["start"]))))

    enough = match_spans(text, _TOKEN, len(KINDS), LEARNED, lambda m: F.length(_digits(m)) >= MIN_DIGITS)
    unknown = bound(enough, lambda words: F.flatten(F.transform(runs(words), unexplained)))
    return F.concat(described(spans, True), described(unknown, False))


def _reach(run: Column) -> tuple[Column, Column]:
    """Where the first span of a run starts and the last one ends."""
    return F.array_min(F.transform(run, lambda s: s["start"])), F.array_max(F.transform(run, lambda s: s["end"]))


def _patterns(row: Column) -> Column:
    """Patterns that surround a value: the word before it and the word after it."""
    return F.array_compact(F.array(F.when(row["left"] != "", F.concat(F.lit("< "), row["left"])),
                                   F.when(row["right"] != "", F.concat(F.lit("> "), row["right"]))))


def sure_patterns(words: DataFrame, run: str) -> DataFrame:
    """Patterns whose surrounded values are mostly personal data: (pattern, confidence).

    ``words`` has one row per seed or other word with digits: value, seed, left, right.  A
    pattern's confidence is the mean score of its different values, damped by
    one unknown value; a value of unknown format scores the mean of its patterns.
    """
    edges = saved(words.select("value", "seed", F.explode(_patterns(F.struct("left", "right"))).alias("pattern"))
                  .groupBy("pattern", "value").agg(F.max("seed").alias("seed")), f"{run}/edges")
    scores = edges.select("value", F.col("seed").cast("double").alias("score")).groupBy("value").agg(
        F.max("score").alias("score"))
    for turn in range(ROUNDS):
        patterns = (edges.join(scores, "value").groupBy("pattern")
                    .agg((F.sum("score") / (F.count("*") + 1)).alias("confidence"),
                         F.sum(F.col("seed").cast("int")).alias("seeds")))
        patterns = saved(patterns, f"{run}/patterns-{turn}")
        scores = (edges.join(patterns.select("pattern", "confidence"), "pattern").groupBy("value")
                  .agg(F.max(F.col("seed").cast("double")).alias("known"), F.avg("confidence").alias("mean"))
                  .select("value", F.greatest("known", "mean").alias("score")))
    return patterns.where((F.col("seeds") >= MIN_SEEDS) & (F.col("confidence") >= MIN_CONFIDENCE)).select(
        "pattern", "confidence")


def personal_spans(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document (doc_id, text).

    Returns doc_id, text_hash, base (spans of the fixed formats, by kind and
    start) and spans (those and the learned identifiers).  Null and empty
    texts have none.  Repeated rows each give a row, a null doc_id is kept,
    other columns are ignored.
    """
    run = run_dir(docs.sparkSession, "personal-data")
    text = F.coalesce("text", F.lit(""))
    base = docs.select("doc_id", text.alias("text")).withColumn("base", format_spans(F.col("text")))
    places = saved(base.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row"), "base",
        F.when(F.col("text").rlike("[0-9@]"), _surrounded(F.col("text"), F.col("base"))).alias("words")),
        f"{run}/places")
    words = places.select("row", F.inline("words"))
    patterns = sure_patterns(words.select("value", "seed", "left", "right"), run)
    unknown = words.where("not seed").select("row", "start", "end", F.explode(
        _patterns(F.struct("left", "right"))).alias("pattern"))
    learned = (unknown.join(patterns, "pattern").select("row", F.struct(
        "start", "end", F.lit(len(KINDS)).alias("rank"), F.lit(LEARNED).alias("kind")).alias("span"))
        .groupBy("row").agg(F.array_sort(F.collect_set("span")).alias("learned")))
    return places.join(learned, "row", "left").select(
        "doc_id", "text_hash", "base", F.concat("base", F.coalesce("learned", no_spans())).alias("spans"))


def redacted(docs: DataFrame) -> DataFrame:
    """Documents with every piece of personal data replaced by its kind in brackets; all columns are kept."""
    found = (personal_spans(docs).where(F.size("spans") > 0).groupBy("doc_id", "text_hash")
             .agg(F.first("spans").alias("spans")))
    # Renamed as structs, so that columns of the documents cannot clash with these.
    hidden = found.select(F.struct("doc_id", "text_hash").alias("found_key"), F.array_sort("spans").alias("found_spans"))
    key = F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash"))
    joined = docs.join(hidden, key.eqNullSafe(hidden["found_key"]), "left")
    text = F.when(hidden["found_spans"].isNull(), docs["text"]).otherwise(
        masked(docs["text"], hidden["found_spans"]))
    return joined.select(*[text.alias("text") if c == "text" else docs[c] for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts and a digest of the fixed formats, and all spans as text."""
    spans = personal_spans(read_table(spark, folder, "documents"))
    counts = [count_kind(F.col("base"), rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS)]
    return spans.select("doc_id", *counts, F.sha2(spans_text(F.col("base")), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
