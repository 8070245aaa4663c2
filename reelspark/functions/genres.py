"""Genre text handling: splitting pipe-separated genres and genre filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRE_PLACEHOLDER = "(no genres listed)"

# Filter terms that mean "movies without a genre"; compared in any case.
NO_GENRE_ALIASES = (
    "no genre listed",
    "none",
    "_none_",
    "(genres not listed)",
    "genres not listed",
    "(no genres listed)",
)

# White space trimmed from both ends: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITESPACE = " \t\n\r\f\x0b"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines too)."""
    return F.btrim(c, F.lit(WHITESPACE))


def split_genres_exact(genres: str | Column) -> Column:
    """Split on '|' exactly: pieces untrimmed, empty pieces kept, null stays null."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.split(g, r"\|", -1)


def genre_pieces(genres: str | Column, separators: str = "|") -> Column:
    """Distinct trimmed, non-empty genre names of a genre text, as an array.

    ``separators`` lists the separator characters ('|' for the catalog,
    '|,' for the genre picker vocabulary).
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    pattern = "[" + "".join("\\" + ch for ch in separators) + "]"
    pieces = F.transform(F.split(g, pattern, -1), strip_ws)
    return F.array_distinct(F.filter(pieces, lambda p: p != F.lit("")))


def parse_genre_terms(genres: str | None) -> list[str]:
    """Comma-separated filter terms, trimmed, empty ones dropped."""
    if genres is None:
        return []
    return [t.strip() for t in genres.split(",") if t.strip()]


def genres_match(genres: str | Column, terms: Iterable[str]) -> Column | None:
    """Row filter for genre terms, ORed; None when there are no terms.

    A "no genre" alias selects rows whose genres is null, blank, or contains
    the placeholder in any case.  Any other term is a case-sensitive
    substring test, a null genres counting as ''.
    """
    g = F.col(genres) if isinstance(genres, str) else genres
    conds = []
    aliases = {a.lower() for a in NO_GENRE_ALIASES}
    for term in terms:
        if term.lower() in aliases:
            conds.append(
                g.isNull()
                | (strip_ws(g) == F.lit(""))
                | F.lower(g).contains(NO_GENRE_PLACEHOLDER)
            )
        else:
            conds.append(F.coalesce(g, F.lit("")).contains(term))
    if not conds:
        return None
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out
