"""Per-row requests to a payer endpoint, fetched on the executors with retries.

Each request row carries a URL.  Tasks fetch their rows with exponential
backoff; rows that still fail after the last attempt are returned with the
error so that the caller can write them to a dead-letter table.
"""

from __future__ import annotations

import time
import urllib.request
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from carebook.shipping import ship_by_value

RESULT_SCHEMA = "request_id long, url string, ok boolean, attempts int, body string, error string"


def fetch(url: str, retries: int, backoff: float, timeout: float) -> tuple[bool, int, str | None, str | None]:
    """``(ok, attempts, body, error)`` for one URL."""
    error = None
    for attempt in range(1, retries + 2):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return True, attempt, resp.read().decode("utf-8"), None
        except Exception as exc:  # any transport failure is retried, then reported
            error = f"{type(exc).__name__}: {exc}"
            if attempt <= retries:
                time.sleep(backoff * (2 ** (attempt - 1)))
    return False, retries + 1, None, error


def api_ingest(requests: DataFrame, retries: int = 3, backoff: float = 0.05, timeout: float = 10.0) -> DataFrame:
    """Fetch every ``(request_id, url)`` row; one output row per request."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            res = [fetch(u, retries, backoff, timeout) for u in pdf["url"]]
            yield pd.DataFrame({
                "request_id": pdf["request_id"].astype("int64"),
                "url": pdf["url"],
                "ok": [r[0] for r in res],
                "attempts": [r[1] for r in res],
                "body": [r[2] for r in res],
                "error": [r[3] for r in res],
            })

    return requests.select(F.col("request_id").cast("long"), "url").mapInPandas(run, RESULT_SCHEMA)


ship_by_value(__name__)
