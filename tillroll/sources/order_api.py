"""Fetch order batches from many endpoints in parallel. The HTTP calls run on the executors."""

from __future__ import annotations

import http.client
import itertools
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.envelopes import FIRST_ERROR_STATUS
from tillroll.schemas import RESPONSES

# Pickle by value so that executors can run this module's functions without the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The status and body of one HTTP call; both are None if no response was received.
HttpResponse = tuple[int | None, bytes | None]
# A client takes a request row (including its first `attempt` number) and a timeout,
# and returns an iterator that makes one HTTP call each time it is advanced.
HttpClient = Callable[[dict[str, Any], float], Iterator[HttpResponse]]

CALL_ARROW_SCHEMA = pa.schema(
    {
        "url": pa.string(),
        "attempt": pa.int32(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "body": pa.binary(),
    }
)
CALL_SCHEMA_DDL = (
    "url string, attempt int, fetched_at timestamp_ntz, http_status int, body binary"
)
# A response body can be several megabytes, so keep batches small to limit memory use.
CALLS_PER_BATCH = 32
BYTES_PER_READ = 2**16


@dataclass(frozen=True)
class FetchPolicy:
    """HTTP fetch settings. A call with no response in time or a status of 400 or above is retried after a delay.

    Fetching is I/O-bound, so each task keeps up to `concurrent_calls` calls in flight.
    """

    timeout_seconds: float = 30
    retries: int = 2
    pause_seconds: float = 120
    concurrent_calls: int = 8


DEFAULT_POLICY = FetchPolicy()


def http_client(request: dict[str, Any], timeout: float) -> Iterator[HttpResponse]:
    """Send a GET to the request's `url` on each iteration and yield the response."""
    while True:
        try:
            response = _http_get(request["url"], timeout)
        except (OSError, ValueError, http.client.HTTPException):
            response = None, None
        yield response


def fetch_responses(
    requests_df: DataFrame,
    output_dir: str,
    policy: FetchPolicy = DEFAULT_POLICY,
    client: HttpClient = http_client,
    first_attempt: int = 1,
) -> DataFrame:
    """Fetch each distinct `url` until it succeeds or its retries are exhausted, and return one row per attempt.

    The service is non-deterministic, and Spark may evaluate a DataFrame more than once. The raw responses are
    therefore written to `output_dir`, which must not exist yet, and the result is read back from those files.
    """
    spark = requests_df.sparkSession
    # Runtime is dominated by network latency rather than input size, so use every core even for a few URLs.
    distinct_df = requests_df.repartition(
        spark.sparkContext.defaultParallelism, "url"
    ).dropDuplicates(["url"])
    first_attempts_df = distinct_df.withColumn("attempt", F.lit(first_attempt))
    calls_df = first_attempts_df.mapInArrow(
        partial(_fetch_partition, policy=policy, client=client), CALL_SCHEMA_DDL
    )
    responses_df = calls_df.withColumns(
        {
            "fetch_id": F.xxhash64("url", "attempt", "fetched_at"),
            "body": F.col("body").cast("string"),
        }
    )
    responses_df.to(RESPONSES).write.parquet(output_dir)
    return spark.read.schema(RESPONSES).parquet(output_dir)


def summarize_request_outcomes(responses_df: DataFrame) -> DataFrame:
    """Return the call count and final outcome per URL, with the body size and digest if the last call succeeded."""
    succeeded = F.coalesce(F.col("http_status") < FIRST_ERROR_STATUS, F.lit(False))
    body = F.when(succeeded, F.col("body"))
    outcome = F.struct(
        succeeded.alias("succeeded"),
        "http_status",
        F.octet_length(body).cast("long").alias("body_bytes"),
        F.sha2(body, 256).alias("body_sha256"),
    )
    return (
        responses_df.select("url", "attempt", outcome.alias("outcome"))
        .groupBy("url")
        .agg(
            F.count("*").cast("int").alias("calls"),
            F.max_by("outcome", "attempt").alias("last"),
        )
        .select("url", "calls", "last.*")
    )


def _http_get(url: str, timeout: float) -> HttpResponse:
    deadline = time.monotonic() + timeout
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    body = bytearray()
    with response:
        # The socket timeout resets on every read, so a slowly streamed response needs an overall deadline.
        while chunk := response.read1(BYTES_PER_READ):
            if time.monotonic() > deadline:
                raise TimeoutError(url)
            body += chunk
        # `read1` does not raise if the connection closes early, so check for a truncated body.
        if remaining_bytes := getattr(response, "length", None):
            raise http.client.IncompleteRead(bytes(body), remaining_bytes)
    # A `file:` URL has no status.
    return response.status or http.HTTPStatus.OK.value, bytes(body)


def _fetch_partition(
    batches: Iterable[pa.RecordBatch], policy: FetchPolicy, client: HttpClient
) -> Iterator[pa.RecordBatch]:
    requests = (request for batch in batches for request in batch.to_pylist())
    for records in itertools.batched(
        fetch_all_with_retries(requests, policy, client), CALLS_PER_BATCH
    ):
        yield pa.RecordBatch.from_pylist(list(records), CALL_ARROW_SCHEMA)


def fetch_all_with_retries(
    requests: Iterable[dict[str, Any]], policy: FetchPolicy, client: HttpClient
) -> Iterator[dict[str, Any]]:
    """Send all of a task's requests, then retry failures in rounds, so they share one delay and block no others."""
    pending = (
        _iter_attempts(request, policy.timeout_seconds, client) for request in requests
    )
    with ThreadPoolExecutor(policy.concurrent_calls) as pool:
        for retry in range(policy.retries + 1):
            if retry and pending:
                time.sleep(policy.pause_seconds)
            current_round, pending = pending, []
            for batch in itertools.batched(
                current_round, max(CALLS_PER_BATCH, policy.concurrent_calls)
            ):
                for attempts, record in zip(
                    batch, pool.map(next, batch, itertools.repeat(None))
                ):
                    if record is None:
                        continue
                    yield record
                    if (
                        record["http_status"] is None
                        or record["http_status"] >= FIRST_ERROR_STATUS
                    ):
                        pending.append(attempts)


def _iter_attempts(
    request: dict[str, Any], timeout: float, client: HttpClient
) -> Iterator[dict[str, Any]]:
    """Yield one record per attempt of a request, making each HTTP call lazily."""
    responses = client(request, timeout)
    for attempt in itertools.count(request["attempt"]):
        record = {
            "url": request["url"],
            "attempt": attempt,
            "fetched_at": datetime.now(UTC).replace(tzinfo=None),
        }
        if (response := next(responses, None)) is None:
            return
        record["http_status"], record["body"] = response
        yield record
