"""Secret scans over a ledger of content-addressed texts.

Every version of every text is addressed by the hash of its content.  The ledger holds the
findings of each scanned pair of content and rule version; a scan takes only the pairs that it
does not hold yet, each content once however many paths have it, and findings are joined back to
all paths.  A change of the rules gets a new version, and everything is scanned again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from carebook.llm.columns import pick
from carebook.llm.spans import SPANS, Span

KINDS = ("assign", "access", "hex")
RULES_VERSION = 1

_ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

_LEDGER = f"blob string, rules int, spans {SPANS}"


def find_secrets(text: str) -> list[Span]:
    """Credentials in a text by start, then kind: assignments, access keys and long hex strings.

    Matches of a kind do not overlap; a match that is too short is dropped, not tried again.
    """
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        spans = [[dict(zip(("kind", "start", "end"), x)) for x in find_secrets(text)] for text in batch["text"]]
        yield pd.DataFrame({"blob": batch["blob"], "rules": RULES_VERSION, "spans": spans})


def _ledger(spark: SparkSession, path: str) -> DataFrame:
    """The findings so far; a ledger that does not exist yet is empty."""
    try:
        return spark.read.schema(_LEDGER).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], _LEDGER)


def scan_secrets(docs: DataFrame, ledger_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Scan what the ledger lacks, add it there, and return every row's findings.

    Returns ``doc_id``, ``blob`` (hex SHA-256 of the text) and ``spans``, one row for each row of
    ``docs``.  Null texts count as empty.  Repeated ids and rows stay as they are.
    """
    spark = docs.sparkSession
    paths = pick(docs, id_col, text_col).toDF("doc_id", "text").withColumn("text", F.coalesce("text", F.lit("")))
    paths = paths.withColumn("blob", F.sha2("text", 256))
    seen = _ledger(spark, ledger_path).where(F.col("rules") == RULES_VERSION).select("blob")
    unseen = paths.select("blob", "text").distinct().join(seen, "blob", "left_anti")
    unseen.mapInPandas(_scan, _LEDGER).write.mode("append").parquet(ledger_path)

    # contents without findings need no join partner
    found = _ledger(spark, ledger_path).where((F.col("rules") == RULES_VERSION) & (F.size("spans") > 0))
    return paths.select("doc_id", "blob").join(found.select("blob", "spans"), "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans"))
