"""Boolean trigram queries that every match of a regular expression satisfies.

After Russ Cox, "Regular Expression Matching with a Trigram Index" (2012).  A
query is a list of alternatives, each a set of lower-case trigrams that must
all occur in the text.  An alternative without trigrams admits every text.
"""

from __future__ import annotations

from re import _constants as ops
from re import _parser as parser

Query = list[frozenset[str]]
ANY: Query = [frozenset()]
_MOST_STRINGS = 64


def trigram_query(pattern: str) -> Query:
    """Trigram query of a regular expression, whatever the case of its letters."""
    return _required(list(parser.parse(pattern)))


def _required(items: list) -> Query:
    query, run = ANY, {""}
    for item in items:
        strings = _strings(item)
        if strings is not None and len(run) * len(strings) <= _MOST_STRINGS:
            run = {head + tail for head in run for tail in strings}
            continue
        query = _both(query, _grams(run))
        run = {""}
        query = _both(query, _inside(item) if strings is None else _grams(strings))
    return _both(query, _grams(run))


def _strings(item: tuple) -> set[str] | None:
    """All strings that an element can match, in lower case; None if they are many."""
    kind, value = item
    if kind is ops.LITERAL:
        return {chr(value).lower()}
    if kind is ops.AT:
        return {""}
    if kind is ops.IN and all(op is ops.LITERAL for op, _ in value):
        return {chr(code).lower() for _, code in value}
    if kind is ops.SUBPATTERN:
        return _sequence(value[-1])
    if kind is ops.BRANCH:
        branches = [_sequence(branch) for branch in value[1]]
        return None if None in branches else set().union(*branches)
    if kind is ops.MAX_REPEAT and value[:2] == (0, 1):
        once = _sequence(value[2])
        return None if once is None else once | {""}
    return None


def _sequence(items) -> set[str] | None:
    run = {""}
    for item in items:
        strings = _strings(item)
        if strings is None or len(run) * len(strings) > _MOST_STRINGS:
            return None
        run = {head + tail for head in run for tail in strings}
    return run


def _inside(item: tuple) -> Query:
    kind, value = item
    if kind is ops.SUBPATTERN:
        return _required(list(value[-1]))
    if kind is ops.BRANCH:
        return _simplified([grams for branch in value[1] for grams in _required(list(branch))])
    if kind in (ops.MAX_REPEAT, ops.POSSESSIVE_REPEAT) and value[0] > 0:
        return _required(list(value[2]))
    return ANY


def _grams(strings: set[str]) -> Query:
    return _simplified([frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in sorted(strings)])


def _both(left: Query, right: Query) -> Query:
    return _simplified([a | b for a in left for b in right])


def _simplified(query: Query) -> Query:
    """Drop alternatives that a weaker one makes needless."""
    distinct = sorted(set(query), key=lambda grams: (len(grams), sorted(grams)))
    return [grams for i, grams in enumerate(distinct) if not any(other <= grams for other in distinct[:i])]
