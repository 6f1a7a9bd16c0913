"""Find credentials in documents through a trigram inverted index.

Each rule's regular expression yields a Boolean query of trigrams.  The index
lists, for every trigram that some rule needs, the documents that hold it;
intersecting the lists leaves the few documents on which a rule's expression
runs.  Rules without mandatory trigrams run on every document.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .spans import count_kind, match_spans, no_spans, spans_text
from .trigrams import ANY, trigram_query


@dataclass(frozen=True)
class Rule:
    kind: str
    pattern: str
    keep: Callable[[Column], Column] | None = None


_ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
           r"([A-Za-z0-9+/_.=-]+)")

BASE_RULES = (
    Rule("assign", _ASSIGN, lambda match: F.length(F.regexp_extract(match, _ASSIGN, 2)) >= 12),
    Rule("access", r"AKIA[A-Z0-9]+", lambda match: F.length(match) >= 18),
    # Runs shorter than 16 digits would be dropped anyway, so they are never matched.
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{16,}"),
)
TOKEN_RULES = (
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
)


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, doc_id) of the given lower-case trigrams; case is ignored."""
    # A lambda variable holds the lower-cased text, so that it is made once and not once per trigram.
    present = F.transform(F.array(F.lower("text")), lambda low: F.array_compact(
        F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams])))
    return docs.select(F.explode(F.flatten(present)).alias("trigram"), "doc_id")


def candidates(postings: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Documents whose postings satisfy some query: (doc_id, kinds)."""
    held = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("held"))
    kinds = []
    for kind, query in queries.items():
        fits = [F.size(F.array_except(F.array(*map(F.lit, sorted(grams))), F.col("held"))) == 0 for grams in query]
        some = fits[0]
        for other in fits[1:]:
            some = some | other
        kinds.append(F.when(some, F.lit(kind)))
    return (held.select("doc_id", F.array_compact(F.array(*kinds)).alias("kinds"))
            .where(F.size("kinds") > 0))


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + TOKEN_RULES) -> DataFrame:
    """Spans of every rule in every document (doc_id, text): doc_id and spans by start, then rule.

    A null text counts as empty and has no spans.  Repeated rows each give a
    row, a null doc_id is kept, other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query != ANY}
    text = F.col("text")
    if indexed:
        trigrams = sorted({gram for query in indexed.values() for grams in query for gram in grams})
        found = candidates(trigram_index(docs, trigrams), indexed).withColumnRenamed("doc_id", "candidate")
        docs = docs.join(found, docs.doc_id.eqNullSafe(found.candidate), "left")
    spans = []
    for rank, rule in enumerate(rules):
        all_matches = match_spans(text, rule.pattern, rank, rule.kind, rule.keep)
        wanted = F.array_contains("kinds", rule.kind) if rule.kind in indexed else text.rlike(rule.pattern)
        spans.append(F.when(wanted, all_matches).otherwise(no_spans()))
    by_start = F.array_sort(F.transform(F.concat(*spans), lambda s: F.struct(
        s["start"].alias("start"), s["rank"].alias("rank"), s["end"].alias("end"), s["kind"].alias("kind"))))
    return docs.select("doc_id", by_start.alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials per document: counts and a digest of the basic kinds, and all spans as text."""
    spans = secret_spans(read_table(spark, folder, "documents"))
    basic = F.filter("spans", lambda s: s["rank"] < len(BASE_RULES))
    counts = [count_kind(F.col("spans"), rank).alias(f"n_{rule.kind}") for rank, rule in enumerate(BASE_RULES)]
    return spans.select("doc_id", *counts, F.sha2(spans_text(basic), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))
