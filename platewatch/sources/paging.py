"""Executor-side pagination: the endpoint interface, HTTP client and retry logic."""

import http.client
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from typing import Protocol

import pyarrow as pa
from pyspark import cloudpickle

from platewatch.sources.json_pages import parse_page
from platewatch.sources.request_log import HTTP_OK, MAX_ATTEMPTS, RETRY_SECONDS

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The request log schema, plus the record count of each parseable response.
LOG_SCHEMA = pa.schema(
    [
        ("page_offset", pa.int64()),
        ("attempt", pa.int32()),
        ("page_limit", pa.int32()),
        ("fetched_at", pa.timestamp("us")),
        ("http_status", pa.int32()),
        ("body", pa.string()),
        ("records", pa.int32()),
    ]
)


class Endpoint(Protocol):
    """A paginated data source. Instances are pickled and sent to the executors."""

    def request(self, limit: int, offset: int) -> tuple[int | None, str | None]:
        """Request a page and return its HTTP status and body, or None and the error message on network failure."""


@dataclass(frozen=True)
class HttpEndpoint:
    """A JSON endpoint that accepts `$limit`, `$offset` and `$order` query parameters.

    Pages are fetched in parallel, so pagination requires a stable sort order. `:id` is the row
    identifier that open data portals provide for this purpose.
    """

    url: str
    order: str | None = ":id"
    timeout_seconds: float = 120

    def request(self, limit: int, offset: int) -> tuple[int | None, str | None]:
        params = {"$limit": limit, "$offset": offset} | (
            {"$order": self.order} if self.order else {}
        )
        request_url = (
            self.url
            + ("&" if "?" in self.url else "?")
            + urllib.parse.urlencode(params)
        )
        try:
            with urllib.request.urlopen(
                request_url, timeout=self.timeout_seconds
            ) as response:
                return response.status, response.read().decode(
                    "utf-8-sig", errors="replace"
                )
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, http.client.HTTPException) as error:
            return None, f"{type(error).__name__}: {error}"


@dataclass(frozen=True)
class Pager:
    """Fetches fixed-size pages, retrying failed requests with exponential backoff (2, 4 and 8 seconds)."""

    endpoint: Endpoint
    page_size: int
    wait: Callable[[float], None] = time.sleep

    def fetch(self, assignments: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Fetch each assigned list of `pages` and yield request log batches, holding one page in memory at a time."""
        for batch in assignments:
            for page_numbers in batch["pages"].to_pylist():
                yield from self._fetch_until_end(page_numbers)

    def _fetch_until_end(self, page_numbers: Iterable[int]) -> Iterator[pa.RecordBatch]:
        for page_number in page_numbers:
            attempts = list(self._attempts(page_number * self.page_size))
            yield pa.RecordBatch.from_pylist(attempts, LOG_SCHEMA)
            if (attempts[-1]["records"] or 0) < self.page_size:
                return

    def _attempts(self, offset: int) -> Iterator[dict]:
        for attempt in range(1, MAX_ATTEMPTS + 1):
            if attempt > 1:
                self.wait(RETRY_SECONDS[attempt - 2])
            status, body = self.endpoint.request(self.page_size, offset)
            records = parse_page(body) if status == HTTP_OK else None
            yield {
                "page_offset": offset,
                "attempt": attempt,
                "page_limit": self.page_size,
                "fetched_at": datetime.now(UTC).replace(tzinfo=None),
                "http_status": status,
                "body": body,
                "records": None if records is None else len(records),
            }
            if status == HTTP_OK:
                return
