"""Fetch remote documents for a table of request URLs, on the executors.

Fetching is I/O, so each partition works through its requests with a plain HTTP client; the
partition count bounds how many requests run at once. Results are meant to be written once and
read back: every Spark action over an unwritten fetch would fetch again.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

RESULT_FIELDS = (
    StructField("http_status", IntegerType()),
    StructField("body", StringType()),
    StructField("error", StringType()),
)


def _fetch_one(url: str, timeout_s: float) -> tuple[int | None, str | None, str | None]:
    import urllib.error
    import urllib.request

    try:
        with urllib.request.urlopen(url, timeout=timeout_s) as resp:
            body = resp.read().decode("utf-8", errors="replace")
            status = getattr(resp, "status", None)
            return (200 if status is None else int(status)), body, None
    except urllib.error.HTTPError as exc:
        text = exc.read().decode("utf-8", errors="replace") if exc.fp is not None else None
        return int(exc.code), text, f"HTTP {exc.code}"
    except Exception as exc:
        return None, None, f"{type(exc).__name__}: {exc}"


def fetch_payloads(requests: DataFrame, url_col: str = "url", concurrency: int = 8, timeout_s: float = 30.0) -> DataFrame:
    """Add ``http_status``, ``body`` and ``error`` to each request row (null body when nothing came back)."""
    schema = StructType(list(requests.schema.fields) + list(RESULT_FIELDS))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            results = [_fetch_one(u, timeout_s) if u is not None else (None, None, "no url") for u in pdf[url_col]]
            yield pdf.assign(
                http_status=pd.array([r[0] for r in results], dtype="Int32"),
                body=[r[1] for r in results],
                error=[r[2] for r in results],
            )

    return requests.repartition(concurrency).mapInPandas(fetch, schema)
