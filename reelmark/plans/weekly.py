"""The scheduled end-to-end pipeline from source to warehouse."""

from collections.abc import Mapping
from datetime import datetime

from reelmark.datasets import DATASETS
from reelmark.plans.bronze import Source, ingest_sources
from reelmark.plans.gold import run_gold
from reelmark.plans.outcome import EMPTY, LOADED, SKIPPED, LoadResult
from reelmark.plans.policy import DEFAULT_POLICY, RunPolicy
from reelmark.plans.silver import run_silver
from reelmark.schedule import RunWindow
from reelmark.sources.lake import GOLD, Lake


def run_weekly(
    lake: Lake,
    sources: Mapping[str, Source],
    window: RunWindow,
    run_time: datetime,
    policy: RunPolicy = DEFAULT_POLICY,
) -> list[LoadResult]:
    """Ingest the sources into bronze, then load silver and gold."""
    return ingest_sources(lake, sources, policy) + run_from_bronze(
        lake, window, run_time, policy
    )


def run_from_bronze(
    lake: Lake,
    window: RunWindow,
    run_time: datetime,
    policy: RunPolicy = DEFAULT_POLICY,
) -> list[LoadResult]:
    """Load silver, then load gold only if all three datasets were fresh and loaded successfully."""
    silver_results = run_silver(lake, window, run_time, policy)
    if all(result.status in (LOADED, EMPTY) for result in silver_results):
        return silver_results + run_gold(lake, window, run_time, policy)
    return silver_results + [LoadResult(GOLD, name, SKIPPED) for name in DATASETS]
