"""Tests for live and log-derived download progress. Failures and malformed pages are simulated."""

import itertools
from collections.abc import Iterator
from dataclasses import replace

import pytest

from platewatch.errors import DownloadError
from platewatch.schema import REQUIRED_COLUMNS
from platewatch.sources.queries import download_progress
from platewatch.sources.request_log import PullLog
from tests import brute_force
from tests.builders import request_log, response
from tests.compare import assert_same_rows
from tests.test_endpoint import NumberEndpoint, download


def expected_progress_rows(data_dir: str) -> Iterator[tuple]:
    log = {
        (r["pull_id"], r["page_offset"], r["attempt"]): r
        for r in brute_force.read_rows(data_dir, "api_responses")
    }
    for _, pull_keys in itertools.groupby(sorted(log), lambda key: key[0]):
        running_total = 0
        for _, page_keys in itertools.groupby(pull_keys, lambda key: key[1]):
            outcome = None
            for key in [key for key in page_keys if 1 <= key[2] <= 4]:
                status = log[key]["http_status"]
                limit = log[key]["page_limit"]
                if status != 200:
                    outcome = "network_error" if status is None else "http_error"
                    yield *key, status, outcome, (
                        2 ** key[2] if key[2] < 4 else 0
                    ), None, running_total
                    continue
                page = brute_force.parse_page(log[key]["body"])
                record_count = None if page is None or limit < 1 else len(page)
                outcome = (
                    "bad_page"
                    if record_count is None
                    else "last_page" if record_count < limit else "page"
                )
                running_total += record_count or 0
                yield *key, status, outcome, 0, record_count, running_total
                break
            if outcome != "page":
                break


def test_progress_matches_reference_and_ends_at_pull_record_count(setting):
    expected = list(expected_progress_rows(setting[1]))
    assert_same_rows(download_progress(*setting), expected)
    final_counts = {row[0]: row[-1] for row in expected}
    assert all(
        final_counts.get(pull.pull_id, 0) == len(pull.records)
        for pull in brute_force.read_pulls(setting[1])
    )


def test_progress_ignores_requests_after_page_succeeds_or_pull_ends(strained):
    full_page = response(1, 0, [{}, {}], attempt=3)
    log_df = request_log(
        strained,
        *[
            response(1, 0, None, status=None),
            full_page,
            full_page,
            response(1, 0, [{}], attempt=4),
        ],
        *[response(1, 2, [{}]), response(1, 4, [{}])],
        *[response(2, 0, None, attempt=attempt, status=503) for attempt in (0, 3, 4)],
        *[
            response(2, 0, [], attempt=5),
            response(3, 0, [{}], limit=0),
            response(4, 0, [], attempt=5),
        ],
    )
    expected = [
        (1, 0, 1, None, "network_error", 2, None, 0),
        (1, 0, 3, 200, "page", 0, 2, 2),
        (1, 2, 1, 200, "last_page", 0, 1, 3),
        (2, 0, 3, 503, "http_error", 8, None, 0),
        (2, 0, 4, 503, "http_error", 0, None, 0),
        (3, 0, 1, 200, "bad_page", 0, None, 0),
    ]
    assert_same_rows(
        PullLog(log_df, REQUIRED_COLUMNS, census_only=True).progress(), expected
    )


def test_live_progress_matches_request_log(spark):
    events = []
    endpoint = NumberEndpoint(
        15, {2: [(503, None)], 12: [(None, "TimeoutError: slow"), (429, None)]}
    )
    log_df = replace(download(endpoint), report=events.append).request_log(
        spark, pull_id=7
    )
    assert_same_rows(
        PullLog(log_df, REQUIRED_COLUMNS, census_only=True).progress(),
        [event[:-1] for event in events],
    )
    expected_causes = [
        "status 503",
        "a network failure: TimeoutError: slow",
        "status 429",
    ]
    assert [event.cause for event in events if event.cause] == expected_causes
    assert events[-1].records_so_far == 15


def test_logs_every_failure_when_retries_are_exhausted(spark, caplog):
    with pytest.raises(
        DownloadError, match="offset 2 failed 4 times, last with status 404"
    ):
        download(NumberEndpoint(9, {2: [(500, None)] * 3 + [(404, None)]})).request_log(
            spark
        )
    assert caplog.text.count("http_error") == 4
    assert (
        "Offset 2, attempt 3: http_error, 2 records so far; waited 8 s after status 500"
        in caplog.text
    )
