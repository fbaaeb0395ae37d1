"""Test order API fetching with stub endpoints and local files instead of network calls."""

from __future__ import annotations

import hashlib
import http.client
import io
import threading
import time
import urllib.error
import urllib.request
from types import SimpleNamespace

import pytest

from tests.compare import collect_sorted_rows
from tillroll.sources.order_api import (
    FetchPolicy,
    fetch_all_with_retries,
    fetch_responses,
    http_client,
    summarize_request_outcomes,
)

NO_DELAY_POLICY = FetchPolicy(pause_seconds=0)


def test_each_url_is_retried_until_success_or_three_failures(spark, tmp_path):
    url_statuses = [
        ("good", [200, 500]),
        ("good", [200, 500]),
        ("flaky", [None, 503, 304]),
        ("down", [500, 404, None, 200]),
    ]

    def stub_client(request, timeout):
        return ((status, f"é{timeout}".encode()) for status in request["statuses"])

    requests_df = spark.createDataFrame(url_statuses, "url string, statuses array<int>")
    responses_df = fetch_responses(
        requests_df, str(tmp_path / "responses"), NO_DELAY_POLICY, stub_client
    )
    digest = hashlib.sha256("é30".encode()).hexdigest()
    assert collect_sorted_rows(summarize_request_outcomes(responses_df)) == [
        ("down", 3, False, None, None, None),
        ("flaky", 3, True, 304, 4, digest),
        ("good", 1, True, 200, 4, digest),
    ]
    assert responses_df.select("fetch_id").distinct().count() == 7


def test_bodies_are_stored_byte_for_byte_and_not_refetched(spark, tmp_path):
    payload_path = tmp_path / "orders.json"
    payload_path.write_bytes(b'{"note": "not UTF-8: \xff"}\r\n')
    original_body = payload_path.read_bytes()
    requests_df = spark.createDataFrame(
        [(payload_path.as_uri(),), ("no such address",)], "url string"
    )
    responses_df = fetch_responses(
        requests_df, str(tmp_path / "responses"), NO_DELAY_POLICY
    )
    payload_path.write_text("changed since")
    assert collect_sorted_rows(
        summarize_request_outcomes(responses_df).drop("url")
    ) == [
        (1, True, 200, len(original_body), hashlib.sha256(original_body).hexdigest()),
        (3, False, None, None, None),
    ]


@pytest.mark.parametrize(
    ("error", "reply"),
    [
        (
            urllib.error.HTTPError(
                "https://shop.invalid", 503, "busy", {}, io.BytesIO(b"later")
            ),
            (503, b"later"),
        ),
        (urllib.error.URLError("no route"), (None, None)),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_client_reports_errors_as_responses(monkeypatch, error, reply):
    def failing_urlopen(url, timeout):
        assert timeout == 5
        raise error

    monkeypatch.setattr(urllib.request, "urlopen", failing_urlopen)
    assert next(http_client({"url": "https://shop.invalid"}, 5)) == reply


def test_body_streaming_past_timeout_counts_as_no_response(monkeypatch):
    class InfiniteResponse(io.BytesIO):
        def read1(self, size):
            return b" "

    monkeypatch.setattr(
        urllib.request, "urlopen", lambda url, timeout: InfiniteResponse()
    )
    assert next(http_client({"url": "https://shop.invalid"}, 0.05)) == (None, None)


def test_truncated_response_is_retried(monkeypatch):
    bodies = iter([b'{"orders":', b'{"orders": []}'])

    def stub_urlopen(url, timeout):
        raw_response = io.BytesIO(
            b"HTTP/1.1 200 OK\r\nContent-Length: 14\r\n\r\n" + next(bodies)
        )
        response = http.client.HTTPResponse(
            SimpleNamespace(makefile=lambda mode: raw_response)
        )
        response.begin()
        return response

    monkeypatch.setattr(urllib.request, "urlopen", stub_urlopen)
    attempts = fetch_all_with_retries(
        [{"url": "https://shop.invalid", "attempt": 1}], NO_DELAY_POLICY, http_client
    )
    assert [(attempt["http_status"], attempt["body"]) for attempt in attempts] == [
        (None, None),
        (200, b'{"orders": []}'),
    ]


def test_requests_in_task_run_concurrently_and_share_retry_delays(monkeypatch):
    barrier = threading.Barrier(4, timeout=10)
    sleep_durations = []

    def failing_client(request, timeout):
        while True:
            barrier.wait()
            yield 503, b""

    monkeypatch.setattr(time, "sleep", sleep_durations.append)
    requests = ({"url": str(n), "attempt": 1} for n in range(100))
    assert (
        len(
            list(
                fetch_all_with_retries(
                    requests, FetchPolicy(concurrent_calls=4), failing_client
                )
            )
        )
        == 300
    )
    assert sleep_durations.count(120) == 2
