"""Fetching documents from a table of addresses, on the executors.

Each distinct address is fetched once, by the task that holds it, with a GET
and a timeout (tasks may be retried, so only idempotent requests are made).
The result is a table shaped like the rate service's response log: the
address, when it was fetched, the HTTP status, the body and an error message.
The fetch function is self-contained so executors need nothing but the
standard library and pandas.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RESPONSE = {"url": "string", "fetched_at": "timestamp_ntz", "http_status": "int", "body": "string", "error": "string"}


def _fetcher(timeout: float, keep: Sequence[str]):
    def fetch(batches):
        import datetime
        import urllib.error
        import urllib.request

        import pandas as pd

        for pdf in batches:
            out = []
            for url in pdf["url"]:
                status, body, error = None, None, None
                started = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
                try:
                    with urllib.request.urlopen(urllib.request.Request(url, method="GET"), timeout=timeout) as r:
                        status = getattr(r, "status", None) or 200
                        body = r.read().decode("utf-8", errors="replace")
                except urllib.error.HTTPError as e:
                    status, error = e.code, str(e)
                    body = e.read().decode("utf-8", errors="replace") if e.fp else None
                except Exception as e:  # network failures become rows, never task failures
                    error = f"{type(e).__name__}: {e}"
                out.append((url, started, status, body, error))
            fetched = pd.DataFrame(out, columns=["url", "fetched_at", "http_status", "body", "error"]).astype(
                {"http_status": "Int32"}
            )
            yield fetched.assign(**{name: pdf[name].to_numpy() for name in keep})

    return fetch


def fetch_urls(
    urls: DataFrame, url_col: str = "url", *, keep: Sequence[str] = (), timeout: float = 10.0, tasks: int = 64
) -> DataFrame:
    """Fetch every distinct address in ``urls[url_col]``; one response row per address.

    The addresses are spread over ``tasks`` tasks, since fetching is mostly waiting.
    Failures (unreachable host, timeout, HTTP error) are rows with ``error``
    set, so one bad address never fails the job.  ``fetch_id`` identifies the
    response (a hash of address and fetch time), so the result has the shape
    of the rate-service response log and feeds ``latest_daily_rates`` and the
    nightly load directly.  Every evaluation fetches again, so write the
    result to the response log before using it more than once.

    ``keep`` names further columns of ``urls`` that each response carries.  A kept ``fetch_id`` or ``fetched_at``
    takes the place of the response's own, as when recorded fetches are repeated.
    """
    distinct = urls.select(F.col(url_col).alias("url"), *keep).where(F.col("url").isNotNull()).distinct()
    kinds = RESPONSE | {name: distinct.schema[name].dataType.simpleString() for name in keep}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in kinds.items())
    fetched = distinct.repartition(tasks, "url").mapInPandas(_fetcher(timeout, keep), schema)
    if "fetch_id" not in keep:
        fetched = fetched.withColumn("fetch_id", F.xxhash64("url", "fetched_at"))
    return fetched.select("fetch_id", *(c for c in fetched.columns if c != "fetch_id"))
