"""Judge web addresses by listed sites and by a weighted vocabulary of suspicious terms."""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import ship_package
from ..sources.tables import read_table

# Suspicious terms by weight.  Different terms whose weights add up to 1 reject an address, so a strict term
# does so alone, while soft ones need company.
STRICT = 1.0
TERMS = {
    STRICT: ("adult-x", "bdsm", "blowjob", "camgirl", "camgirls", "creampie", "cumshot", "gangbang", "hentai",
             "malware", "milf", "nsfw", "phishing", "porn", "porno", "pornos", "sexcam", "sexcams", "threesome",
             "warez", "x-rated", "xxx"),
    0.5: ("ads", "adult", "bet", "betting", "bonus", "casino", "cheap", "crack", "dating", "escort", "escorts",
          "farm", "fetish", "free", "gamble", "gambling", "hookup", "jackpot", "keygen", "lingerie", "loan", "nude",
          "nudes", "payday", "pills", "poker", "popup", "sex", "sexy", "slots", "spam", "torrent", "torrents",
          "tracker", "viagra", "webcam"),
    0.34: ("banner", "click", "coupon", "deal", "discount", "download", "hot", "prize", "track", "win"),
}
VOCABULARY = {term: weight for weight, terms in TERMS.items() for term in terms}
# (verdict, host, path): a site and all its subdomains, below the path.
SITE_RULES = (("block", "net", "/"), ("allow", "example.net", "/en/"),
              ("block", "example.com", "/de/"), ("allow", "org", "/fr/"))


@lru_cache(maxsize=4)
def _automaton(vocabulary: frozenset[tuple[str, float]]) -> ahocorasick.Automaton:
    terms = ahocorasick.Automaton()
    for term, weight in vocabulary:
        terms.add_word(term, (term, weight))
    terms.make_automaton()
    return terms


def found_terms(url: str, vocabulary: frozenset[tuple[str, float]]) -> dict[str, float]:
    """Different terms that stand in a lower-case url as whole words, with their weights.

    A term counts only between characters that are neither letters nor digits.
    """
    found = {}
    if vocabulary:
        for last, (term, weight) in _automaton(vocabulary).iter(url):
            first = last - len(term)
            if not (first >= 0 and url[first].isalnum()) and not url[last + 1:last + 2].isalnum():
                found[term] = weight
    return found


def read_vocabulary(terms: DataFrame) -> dict[str, float]:
    """A vocabulary from a table (term, weight); of a repeated term the highest weight counts.

    Rows without a term or a positive weight are left out.  The vocabulary is
    held in memory by every task, like any word list.
    """
    rows = (terms.where("trim(term) != '' and weight > 0").groupBy(F.lower(F.trim("term")).alias("term"))
            .agg(F.max("weight").cast("double").alias("weight")))
    return {r.term: r.weight for r in rows.collect()}


def term_counts(url, vocabulary: dict[str, float]) -> Column:
    """Column expression: struct (strict, soft, weight): numbers of different terms found and their total weight."""
    terms = frozenset((term.lower(), float(weight)) for term, weight in vocabulary.items())

    @F.arrow_udf("struct<strict:int,soft:int,weight:double>")
    def apply(urls: pa.Array) -> pa.Array:
        found = [found_terms((u.as_py() or "").lower(), terms).values() for u in urls]
        strict = [sum(weight >= STRICT for weight in weights) for weights in found]
        return pa.StructArray.from_arrays(
            [pa.array(strict, pa.int32()), pa.array([len(w) - s for w, s in zip(found, strict)], pa.int32()),
             pa.array([round(sum(w), 6) for w in found], pa.float64())], ["strict", "soft", "weight"])

    return apply(url)


def url_host(url: Column) -> Column:
    """Everything between the first ``://`` and the path, query or fragment, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """Everything after the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judged(pages: DataFrame, rules=SITE_RULES, vocabulary: dict[str, float] = VOCABULARY) -> DataFrame:
    """Verdict on the url of every page (page_id, url).

    Columns: page_id, host, path, rule (the longest site rule that fits, like
    ``example.net/en/``, else null), verdict (the rule's; without one,
    ``block`` if the weights of the terms found add up to 1, else ``allow``),
    strict_terms, soft_terms and term_weight.  A null url, or one without
    ``://``, has empty host and path and fits no rule.  Repeated rows each
    give a row; other columns are ignored.
    """
    ship_package(pages.sparkSession)
    rows = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"),
                        term_counts(F.col("url"), vocabulary).alias("terms"))
    chosen = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, host, path in sorted(rules, key=lambda rule: len(rule[1] + rule[2])):
        fits = F.concat(F.lit("."), F.col("host")).endswith("." + host) & F.col("path").startswith(path)
        chosen = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(host + path).alias("rule"))).otherwise(chosen)
    return rows.withColumn("chosen", chosen).select(
        "page_id", "host", "path", F.col("chosen.rule").alias("rule"),
        F.coalesce("chosen.verdict", F.when(F.col("terms.weight") >= STRICT, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.strict").alias("strict_terms"), F.col("terms.soft").alias("soft_terms"),
        F.col("terms.weight").alias("term_weight"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page."""
    return judged(read_table(spark, folder, "pages"))
