"""Release year and clean title from catalog titles such as ``Heat (1995)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A parenthesised four-digit year that ends the title (\z: the very end,
# so a trailing newline or space does not count).
YEAR_AT_END = r"\(([0-9]{4})\)\z"
# Text, one white-space character, then the year ending the title.
CLEAN_TITLE = r"(?s)^(.*)\s\([0-9]{4}\)\z"
# The first parenthesised four-digit year anywhere in the title.
FIRST_YEAR = r"\(([0-9]{4})\)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_at_end(title: str | Column) -> Column:
    """Year when the title ends exactly in ``(YYYY)``, else null (int)."""
    t = _col(title)
    return F.when(t.rlike(YEAR_AT_END), F.regexp_extract(t, YEAR_AT_END, 1).cast("int"))


def first_year(title: str | Column) -> Column:
    """The first ``(YYYY)`` anywhere in the title as an int, else null."""
    t = _col(title)
    return F.when(t.rlike(FIRST_YEAR), F.regexp_extract(t, FIRST_YEAR, 1).cast("int"))


def clean_title(title: str | Column) -> Column:
    """Title before `` (YYYY)`` at its end; '' when it has no such ending."""
    return F.regexp_extract(_col(title), CLEAN_TITLE, 1)
