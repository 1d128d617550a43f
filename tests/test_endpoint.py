"""Tests for paginated downloads, using fake endpoints that need no network access."""

import io
import json
import sys
import urllib.error
import urllib.request
from collections import Counter

import pyarrow as pa
import pytest
from pyspark import cloudpickle

from platewatch.errors import DownloadError, SettingsError
from platewatch.plans.bronze import land_downloads
from platewatch.schema import REQUIRED_COLUMNS
from platewatch.sources.endpoint import PagedDownload
from platewatch.sources.paging import HttpEndpoint, Pager
from tests.compare import assert_same_rows

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class NumberEndpoint:
    """Fake endpoint serving numbered records. `mishaps` maps offsets to responses injected before the real page."""

    def __init__(
        self, length: int, injected_responses: dict[int, list[tuple]] | None = None
    ):
        self.length = length
        self.mishaps = injected_responses or {}
        self.requests = Counter()

    def request(self, limit: int, offset: int) -> tuple:
        record_ids = range(offset, min(offset + limit, self.length))
        page = json.dumps(
            [
                dict.fromkeys(REQUIRED_COLUMNS, "") | {"camis": str(record_id)}
                for record_id in record_ids
            ]
        )
        self.requests[offset] += 1
        return [*self.mishaps.get(offset, []), (200, page)][self.requests[offset] - 1]


def download(endpoint: NumberEndpoint) -> PagedDownload:
    return PagedDownload(
        endpoint,
        page_size=2,
        connections=3,
        pages_per_task=2,
        wait=lambda seconds: None,
    )


@pytest.mark.parametrize("length", [0, 5, 12, 29])
def test_returns_each_record_exactly_once_despite_retries(spark, length):
    endpoint = NumberEndpoint(
        length, {2: [(503, None), (None, None), (429, "slow down")]}
    )
    expected = [
        (n - n % 2, n % 2, 4 if n in (2, 3) else 1, str(n), "") for n in range(length)
    ]
    assert_same_rows(download(endpoint).table(spark, ["camis", "dba"]), expected)


def test_ignores_responses_after_first_partial_page(spark):
    endpoint = NumberEndpoint(99, {2: [(200, "[{}]")], 4: [(500, None)] * 4})
    assert download(endpoint).table(spark, ["camis"]).count() == 3


@pytest.mark.parametrize(
    ("mishaps", "message"),
    [
        (
            [(500, None)] * 3 + [(404, None)],
            "offset 4 failed 4 times, last with status 404",
        ),
        (
            [(None, "gaierror: unknown host")] * 4,
            "last with a network failure: gaierror: unknown host",
        ),
        ([(200, '{"error":true}')], "offset 4 is not a JSON array"),
        ([(200, '[{"camis":')], "offset 4 is not a JSON array"),
    ],
)
def test_failed_or_malformed_page_raises_download_error(spark, mishaps, message):
    with pytest.raises(DownloadError, match=message):
        download(NumberEndpoint(9, {4: mishaps})).table(spark, ["camis"])


def test_retries_use_exponential_backoff():
    delays = []
    pager = Pager(
        NumberEndpoint(9, {0: [(500, None)] * 4}), page_size=2, wait=delays.append
    )
    (log,) = pager.fetch([pa.record_batch({"pages": [[0, 1]]})])
    assert delays == [2, 4, 8]
    assert log["attempt"].to_pylist() == [1, 2, 3, 4]


@pytest.mark.parametrize("page_size", [0, -1, "x", 2.5, True, None])
def test_page_size_must_be_a_positive_integer(page_size):
    with pytest.raises(SettingsError, match="page_size"):
        PagedDownload(NumberEndpoint(1), page_size)


def test_ingests_download_into_bronze(spark, lake):
    assert (
        land_downloads(lake, download(NumberEndpoint(7)).request_log(spark)).rows == 7
    )


def test_http_requests_and_failures(monkeypatch):
    requested_urls = []
    response = io.BytesIO("[]".encode("utf-8-sig"))
    response.status = 200
    outcomes = [
        response,
        urllib.error.HTTPError("", 503, "busy", None, None),
        TimeoutError("slow"),
    ]

    def fake_urlopen(url: str, timeout: float):
        requested_urls.append(url)
        if isinstance(outcome := outcomes.pop(0), Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = HttpEndpoint("https://data.example/inspections.json")
    assert [endpoint.request(2, 4) for _ in range(3)] == [
        (200, "[]"),
        (503, None),
        (None, "TimeoutError: slow"),
    ]
    assert (
        requested_urls[0]
        == "https://data.example/inspections.json?%24limit=2&%24offset=4&%24order=%3Aid"
    )
