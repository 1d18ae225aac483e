"""Spans in texts: matches of a kind, counted in code points with an exclusive end."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: kind, start, end
Span = tuple[str, int, int]
SPANS = "array<struct<kind: string, start: int, end: int>>"


def count_kind(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def spans_text(spans: str | Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas in their order."""
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")
