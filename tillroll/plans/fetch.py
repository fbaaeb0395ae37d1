"""End-to-end fetch task: request, decode and land responses, retrying those that arrive but are invalid."""

from __future__ import annotations

import time
from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.envelopes import MALFORMED, MISSING_KEY, OK
from tillroll.operators.frames import union_all
from tillroll.plans.ingest import decode_and_materialize, split_decoded_responses
from tillroll.scratch import materialize
from tillroll.sources.landing import LandingZone
from tillroll.sources.order_api import (
    DEFAULT_POLICY,
    HttpClient,
    FetchPolicy,
    fetch_responses,
    http_client,
)


def fetch_and_land(
    requests: DataFrame,
    folder: str,
    zone: LandingZone,
    policy: FetchPolicy = DEFAULT_POLICY,
    client: HttpClient = http_client,
    part: str | None = None,
) -> DataFrame:
    """Request each distinct `url` until it returns a valid response or exhausts its retries, then land the results.

    Each attempt requests only the URLs that still lack a valid response, and stores the raw responses under the new
    `folder`. Failed calls go to the zone's rejected responses with their reason. Return one row per URL with its
    `calls`, the `unusable_calls` whose responses could not be decoded, and the last `fetch_id` and `status`.
    """
    no_retry_policy = replace(policy, retries=0)
    has_failed = F.col("status") != OK
    with ExitStack() as stack:
        attempt_dfs = []
        for attempt in range(1, policy.retries + 2):
            responses = fetch_responses(
                requests, f"{folder}/pass-{attempt}", no_retry_policy, client, attempt
            )
            attempt_dfs.append(stack.enter_context(decode_and_materialize(responses)))
            failed_urls = attempt_dfs[-1].filter(has_failed).select("url")
            if attempt > policy.retries or failed_urls.isEmpty():
                break
            requests = requests.join(failed_urls, "url", "semi")
            time.sleep(policy.pause_seconds)

        all_responses = union_all(*attempt_dfs)
        zone.land(*split_decoded_responses(all_responses), part)
        outcomes = all_responses.groupBy("url").agg(
            F.max("attempt").alias("calls"),
            F.count_if(F.col("status").isin(MALFORMED, MISSING_KEY))
            .cast("int")
            .alias("unusable_calls"),
            *(F.max_by(name, "attempt").alias(name) for name in ("fetch_id", "status")),
        )
        return materialize(outcomes, "request-outcomes").frame
