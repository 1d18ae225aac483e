"""Check of an export, column by column, against the schema that a later step expects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carebook.functions.dates import parse_strict_date
from carebook.functions.numbers import parse_plain_decimal

_REPORT = "column_name string, expected_type string, actual_type string, status string, filled long, unconvertible long"


def _converted(value: Column, actual: T.DataType, expected: T.DataType) -> Column:
    """The value as the expected type, null if it does not convert; text follows the rules of typed claims."""
    if isinstance(actual, T.StringType) and isinstance(expected, T.DateType):
        return parse_strict_date(value)
    if isinstance(actual, T.StringType) and isinstance(expected, T.DoubleType):
        return parse_plain_decimal(value)
    return value.try_cast(expected)


def _columns(export: DataFrame) -> tuple[DataFrame, dict[str, tuple[str, T.DataType]]]:
    """The export under plain column names, and for each name without outer white space its column and type.

    Of several columns with one such name, the first counts.
    """
    found: dict[str, tuple[str, T.DataType]] = {}
    for i, field in enumerate(export.schema.fields):
        found.setdefault(field.name.strip(), (f"c{i}", field.dataType))
    return export.toDF(*[f"c{i}" for i in range(len(export.columns))]), found


def _faults(found: dict[str, tuple[str, T.DataType]], expected: T.StructType) -> dict[str, Column]:
    """For each mistyped column, whether a row's value is there but does not convert."""
    faults = {}
    for field in expected.fields:
        column, actual = found.get(field.name.strip(), (None, field.dataType))
        if actual != field.dataType:
            faults[field.name.strip()] = F.col(column).isNotNull() & _converted(F.col(column), actual, field.dataType).isNull()
    return faults


def check_export(export: DataFrame, expected: T.StructType) -> DataFrame:
    """One row for each column of the export or of ``expected``: its types, status and counts.

    ``status`` is ``missing`` (expected only), ``extra`` (exported only), ``mistyped`` or ``ok``.  ``filled``
    counts values, ``unconvertible`` those that do not convert to the expected type.  One scan counts all.
    """
    plain, found = _columns(export)
    faults, wanted = _faults(found, expected), {f.name.strip(): f.dataType for f in expected.fields}
    counts = plain.agg(F.count("*"), *[F.count(column) for column, _ in found.values()], *[F.count_if(x) for x in faults.values()]).first()
    filled = dict(zip(found, counts[1:]))
    wrong = dict(zip(faults, counts[1 + len(found) :]))
    rows = []
    for name in [*wanted, *[n for n in found if n not in wanted]]:
        status = ("missing" if name not in found else "extra" if name not in wanted else "mistyped" if name in faults else "ok")
        rows.append((name, wanted[name].simpleString() if name in wanted else None,
                     found[name][1].simpleString() if name in found else None, status, filled.get(name),
                     wrong.get(name, 0) if status in ("mistyped", "ok") else None))
    return export.sparkSession.createDataFrame(rows, _REPORT)


def unconvertible_rows(export: DataFrame, expected: T.StructType) -> DataFrame:
    """Rows of the export with a value that does not convert, and the ``unconvertible`` columns' names."""
    plain, found = _columns(export)
    names = F.array_compact(F.array(*[F.when(fault, name) for name, fault in _faults(found, expected).items()]).cast("array<string>"))
    return plain.withColumn("unconvertible", names).where(F.size("unconvertible") > 0).toDF(*export.columns, "unconvertible")
