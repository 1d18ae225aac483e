"""Text cleanup: names, codes and masking.

Python's ``str.strip`` removes every Unicode white-space character while
Spark's ``trim`` removes only spaces, so names are stripped with a Unicode
regular expression instead.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OUTER_WS = r"(?U)^\s+|\s+$"
_WS_RUN = r"(?U)\s+"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(col_(c), _OUTER_WS, "")


def full_name(first: str | Column, last: str | Column) -> Column:
    """``strip(first) + ' ' + strip(last)``; null when either part is null."""
    return F.concat(strip_ws(first), F.lit(" "), strip_ws(last))


def split_words(c: str | Column) -> Column:
    """Words of a stripped text, split on runs of white space."""
    return F.split(strip_ws(c), _WS_RUN)


def two_word_name(c: str | Column) -> Column:
    """``'First Last'`` when the text holds exactly two words, else null."""
    trimmed = strip_ws(c)
    words = F.split(trimmed, _WS_RUN)
    valid = (F.length(trimmed) > 0) & (F.size(words) == 2)
    return F.when(valid, F.concat(words.getItem(0), F.lit(" "), words.getItem(1)))


def exclude_codes(df: DataFrame, column: str, codes: Iterable[str]) -> DataFrame:
    """Drop rows whose code, lower-cased, equals one of ``codes`` lower-cased.

    No trimming is applied and a null code is kept: the membership test is
    null for it, which ``coalesce`` turns into "not excluded".
    """
    lowered = sorted({c.lower() for c in codes})
    return df.filter(~F.coalesce(F.lower(F.col(column)).isin(lowered), F.lit(False)))


def initials(c: str | Column) -> Column:
    """First character of each white-space separated word, upper-cased; blank gives null."""
    words = F.filter(split_words(c), lambda w: F.length(w) > 0)
    joined = F.upper(F.array_join(F.transform(words, lambda w: F.substring(w, 1, 1)), ""))
    return F.when(F.length(joined) > 0, joined)
