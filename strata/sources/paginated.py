"""Pages of paginated JSON endpoints, requested on the executors.

A request is a row: ``source`` (the endpoint's URL), ``run_date``, ``attempt``, ``page`` and
``per_page``.  :func:`fetch_pages` answers a table of requests over HTTP and adds ``status`` and
``body``, both null if no response comes, and ``fetched_at``.  Anything else that answers such a
table can take its place.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

# (url, page, per_page, timeout in seconds) -> (status, body)
Fetcher = Callable[[str, int, int, float], tuple]

REQUEST = ["source", "run_date", "attempt", "page", "per_page"]
ANSWERED = (
    "source string, run_date string, attempt int, page int, per_page int, "
    "status int, body string, fetched_at timestamp_ntz"
)

# Records requested per page, as the endpoints are queried.
DEFAULT_PER_PAGE = 200


def http_fetch(url: str, page: int, per_page: int, timeout: float) -> tuple:
    """GET ``url?page=..&per_page=..``; ``(status, body)``, or ``(None, None)`` without response."""
    import http.client
    import urllib.error
    import urllib.request

    sep = "&" if "?" in url else "?"
    try:
        with urllib.request.urlopen(f"{url}{sep}page={page}&per_page={per_page}", timeout=timeout) as resp:
            return resp.status, resp.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, None
    except (OSError, http.client.HTTPException):
        return None, None


def fetch_pages(requests: DataFrame, fetcher: Fetcher = http_fetch, timeout: float = 30.0) -> DataFrame:
    """The requests with their answers; each task fetches the pages of its partition in turn."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                status, body = fetcher(row["source"], row["page"], row["per_page"], timeout)
                fetched = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
                values = [*(row[c] for c in REQUEST), status, body, fetched]
                types = [pa.string(), pa.string(), *[pa.int32()] * 4, pa.string(), pa.timestamp("us")]
                names = [*REQUEST, "status", "body", "fetched_at"]
                yield pa.record_batch([pa.array([v], t) for v, t in zip(values, types)], names)

    return requests.select(*REQUEST).mapInArrow(run, ANSWERED)
