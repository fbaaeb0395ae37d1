"""End-to-end cycle: ingest the fetched responses, refresh the warehouse from the landing zone, and publish."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import TypeVar

from pyspark.sql import DataFrame

from tillroll.operators.conform import SchemaViolation
from tillroll.plans.history import HistoryStore
from tillroll.plans.ingest import ingest
from tillroll.plans.publish import STANDARD_CARDS, PublishedCard, publish
from tillroll.plans.refresh import LoadReport, refresh_from_landing
from tillroll.sources.landing import LandingZone, Retirement
from tillroll.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")

STAGE_RETRIES = 2
RETRY_DELAY_SECONDS = 120


@dataclass(frozen=True)
class CycleReport:
    """The result of a cycle: landed row counts per folder, the load report for pending data, and published cards."""

    landed: dict[str, int]
    load: LoadReport
    published: dict[str, PublishedCard]


def run_cycle(
    responses: DataFrame,
    zone: LandingZone,
    warehouse: Warehouse,
    *,
    part: str | None = None,
    histories: HistoryStore | None = None,
    publish_to: str | None = None,
    cards: Collection[str] = STANDARD_CARDS,
    retirement: Retirement = Retirement.DELETE,
    strict: bool = False,
    pause_seconds: float = RETRY_DELAY_SECONDS,
) -> CycleReport:
    """Ingest, update `histories` if given, load, and optionally publish. A failed stage aborts downstream stages.

    Each stage is retried at most twice. Retries overwrite the previous attempt's output, so nothing is double-counted.
    """
    landed = _run_with_retries(
        "ingest", lambda: ingest(responses, zone, part), pause_seconds
    )
    if histories:
        _run_with_retries(
            "history", lambda: histories.remember(zone.pending()), pause_seconds
        )
    load_report = _run_with_retries(
        "load",
        lambda: refresh_from_landing(zone, warehouse, retirement, strict),
        pause_seconds,
    )
    if publish_to is None:
        return CycleReport(landed, load_report, {})
    published = _run_with_retries(
        "publishing", lambda: publish(warehouse, publish_to, cards), pause_seconds
    )
    return CycleReport(landed, load_report, published)


def _run_with_retries(
    stage_name: str, run_stage: Callable[[], Result], pause_seconds: float
) -> Result:
    for _ in range(STAGE_RETRIES):
        try:
            return run_stage()
        except SchemaViolation:
            raise
        except Exception:
            log.exception(
                "%s failed; trying again in %s seconds", stage_name, pause_seconds
            )
            time.sleep(pause_seconds)
    return run_stage()
