"""Selections over a fact table.

A selection state is an ordered list of (field, values) pairs; each is turned
into an ordinary Column predicate so Catalyst can push it to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_ws, wildcard_regex


def _blank(value) -> bool:
    return value is None or (isinstance(value, str) and value.strip() == "")


def search_predicate(column: Column, text: str | None) -> Column:
    """Case-insensitive literal substring test; blank text selects everything.

    ``%`` and ``_`` are ordinary characters here (``contains``, not ``LIKE``).
    """
    if _blank(text):
        return F.lit(True)
    return F.lower(column).contains(text.strip().lower())


def select_search(df: DataFrame, column: Column | str, text: str | None) -> DataFrame:
    """Keep rows whose ``column`` contains ``text``, ignoring case."""
    col = F.col(column) if isinstance(column, str) else column
    if _blank(text):
        return df
    return df.filter(search_predicate(col, text))


def resolve_field(columns: Sequence[str], aliases: Iterable[str]) -> str:
    """The first column, in column order, whose lower-cased name contains any alias.

    Column order beats alias order.  No match raises ``KeyError``.
    """
    wanted = [a.lower() for a in aliases]
    for name in columns:
        if any(a in name.lower() for a in wanted):
            return name
    raise KeyError(f"no column matches any of {list(aliases)}")


def select_match(df: DataFrame, aliases: Iterable[str], pattern: str) -> DataFrame:
    """Resolve a field by name aliases and keep rows whose whole value matches
    the ``*``/``?`` wildcard ``pattern``, ignoring case.  NULL never matches."""
    field = resolve_field(df.columns, aliases)
    return df.filter(F.col(field).cast("string").rlike(wildcard_regex(pattern)))


def held_selections(selections: Sequence[tuple[str, Sequence]]) -> dict[str, list]:
    """Fold an ordered list of selections: a later one on a field replaces the earlier."""
    held: dict[str, list] = {}
    for field, values in selections:
        held[field] = list(values)
    return held


def select_values(df: DataFrame, selections: Sequence[tuple[str, Sequence]]) -> DataFrame:
    """Exact selections (case and white space matter, NULL never matches)."""
    out = df
    for field, values in held_selections(selections).items():
        out = out.filter(F.col(field).isin(values))
    return out


def selections_predicate(occupation: str | None = None, visa: str | None = None, points: int | None = None,
                         state: str | None = None, occupation_col: Column | None = None) -> Column:
    """The cube's optional filters, joined by AND; blank or NULL means no filter.

    Occupation and visa are case-insensitive substring searches, points must
    be equal and state must equal after upper-casing.
    """
    occ = occupation_col if occupation_col is not None else F.col("occupation")
    cond = search_predicate(occ, occupation) & search_predicate(F.col("visa_type"), visa)
    if not _blank(points):
        cond = cond & (F.col("points") == int(points))
    if not _blank(state):
        cond = cond & (F.upper(strip_ws(F.col("nominated_state"))) == state.strip().upper())
    return cond


def apply_selections(df: DataFrame, occupation: str | None = None, visa: str | None = None,
                     points: int | None = None, state: str | None = None,
                     occupation_col: Column | None = None) -> DataFrame:
    """Keep the rows that ``selections_predicate`` selects."""
    return df.filter(selections_predicate(occupation, visa, points, state, occupation_col))


def pick_dimensions(order: Sequence[str], positions: Sequence[int] | None = None,
                    titles: Sequence[str] | None = None, always: Sequence[str] = (),
                    toggles: Mapping[str, str] | None = None) -> list[str]:
    """Choose dimensions by position in ``order`` (out-of-range ones skipped), by
    title or by toggle (kept in source order); ``always`` columns lead the result.

    ``toggles`` maps titles to ``Y`` for shown; any other value hides a column.
    """
    chosen: list[str] = list(always)
    if positions is not None:
        for p in positions:
            if 0 <= p < len(order) and order[p] not in chosen:
                chosen.append(order[p])
    wanted = set(titles or ()) | {name for name, value in (toggles or {}).items() if value == "Y"}
    return chosen + [name for name in order if name in wanted and name not in chosen]
