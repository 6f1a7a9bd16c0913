"""Places of regular-expression matches in a text column, with Spark's own functions only.

A span is a struct (start, end, rank, kind): code points, end exclusive, and
the kind's place in its list.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN_TYPE = "struct<start:int,end:int,rank:int,kind:string>"
RUN = 64        # spans worked on together: adding to an array copies it, and so does cutting into a text


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN_TYPE}>")


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` or a function in it uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def runs(items: Column) -> Column:
    """An array cut into arrays of RUN items; ``items`` should be bound."""
    last = F.greatest(F.size(items) - 1, F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.floor(last / RUN).cast("int")),
                       lambda i: F.slice(items, i * RUN + 1, F.lit(RUN)))


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add`` makes, from 0, of all values before each one."""
    start = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("seen"))
    return F.aggregate(values, start, lambda state, value: F.struct(
        add(state["now"], value).cast("int").alias("now"), F.concat(state["seen"], F.array(state["now"])).alias("seen")),
        lambda state: state["seen"])


def match_spans(text: Column, pattern: str, rank: int, kind: str,
                keep: Callable[[Column], Column] | None = None) -> Column:
    """Spans of all matches, leftmost first and without overlaps.

    ``keep`` judges the matched string; what fails is dropped and not tried
    again.  The text between the matches gives each match its place.
    """
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    steps = F.zip_with(gaps, found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))

    def length(one: Column) -> Column:
        return one["gap"] + F.coalesce(F.char_length(one["match"]), F.lit(0))

    def step(state: Column, one: Column) -> Column:
        begin = state["at"] + one["gap"]
        end = begin + F.char_length(one["match"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end"), F.lit(rank).alias("rank"),
                                F.lit(kind).alias("kind")))
        kept = one["match"].isNotNull() if keep is None else one["match"].isNotNull() & keep(one["match"])
        return F.struct(F.coalesce(end, state["at"]).alias("at"),
                        F.when(kept, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def placed(run: Column, at: Column) -> Column:
        return F.aggregate(run, F.struct(at.alias("at"), no_spans().alias("spans")), step, lambda state: state["spans"])

    def all_placed(cut: Column) -> Column:
        lengths = F.transform(cut, lambda run: F.aggregate(run, F.lit(0), lambda total, one: total + length(one)))
        return F.flatten(F.zip_with(cut, running(lengths, lambda total, size: total + size), placed))

    return bound(steps, lambda all_steps: bound(runs(all_steps), all_placed))


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined in the given order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, rank: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["rank"] == rank)).cast("long")


def masked(text: Column, spans: Column) -> Column:
    """The text with every span replaced by its kind in brackets; overlapping spans count as one.

    ``spans`` must be sorted by start.
    """
    def hidden(run: Column, begin: Column) -> Column:
        end = F.greatest(begin, F.array_max(F.transform(run, lambda s: s["end"])))
        start = F.struct(begin.alias("at"), F.array().cast("array<string>").alias("parts"))

        def step(piece: Column, state: Column, span: Column) -> Column:
            fresh = span["start"] >= state["at"]
            parts = F.array(F.substring(piece, state["at"] - begin + 1, span["start"] - state["at"]),
                            F.concat(F.lit("["), span["kind"], F.lit("]")))
            return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                            F.when(fresh, F.concat(state["parts"], parts)).otherwise(state["parts"]).alias("parts"))

        return bound(F.substring(text, begin + 1, end - begin), lambda piece: F.aggregate(
            run, start, lambda state, span: step(piece, state, span), lambda state: F.array_join(state["parts"], "")))

    def all_hidden(cut: Column) -> Column:
        ends = F.transform(cut, lambda run: F.array_max(F.transform(run, lambda s: s["end"])))
        return F.array_join(F.zip_with(cut, running(ends, F.greatest), hidden), "")

    last = F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))
    return F.concat(bound(spans, lambda all_spans: bound(runs(all_spans), all_hidden)),
                    F.substring(text, last + 1, F.char_length(text)))
