"""Pipeline orchestration: run all stages end to end or resume an interrupted run."""

import logging
import time
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from platewatch.errors import StageError
from platewatch.plans.audit import build_audit
from platewatch.plans.gold import build_gold
from platewatch.plans.lake import AUDIT_TABLES, GOLD_TABLES, REPORTS, Lake
from platewatch.plans.profile import build_profile
from platewatch.plans.reports import build_reports
from platewatch.plans.silver import build_silver
from platewatch.storage.workspace import get_workspace_dir

logger = logging.getLogger(__name__)


class Stage(NamedTuple):
    """A pipeline step that reads stored tables and overwrites its `outputs`. Each can run independently."""

    name: str
    build: Callable[[Lake], object]
    outputs: tuple[str, ...]


STAGES_AFTER_INGEST = (
    Stage("profile", build_profile, ("profile_metrics",)),
    Stage("silver", build_silver, ("silver",)),
    Stage("gold", build_gold, GOLD_TABLES),
    Stage("expose", build_reports, REPORTS),
)

# No stage depends on the audit, so it can run last or be skipped.
AUDIT_STAGE = Stage("audit", build_audit, AUDIT_TABLES)


def all_stages(ingest: Callable[[Lake], object]) -> tuple[Stage, ...]:
    """Return the five stages in execution order. `ingest` writes Bronze, like the functions in `plans.bronze`."""
    return (Stage("ingest", ingest, ("raw",)), *STAGES_AFTER_INGEST)


def run_stages(lake: Lake, stages: Iterable[Stage]) -> dict[str, float]:
    """Run the stages in order and return each stage's duration in seconds.

    The first failure aborts the run with a `StageError` that names the stage.
    """
    get_workspace_dir(lake.spark)
    durations = {}
    for stage in stages:
        start_time = time.monotonic()
        try:
            stage.build(lake)
        except Exception as exc:
            raise StageError(stage.name, exc) from exc
        durations[stage.name] = time.monotonic() - start_time
        logger.info("Stage %s took %.1f s", stage.name, durations[stage.name])
    return durations


def build_from_raw(lake: Lake, raw: DataFrame) -> None:
    """Build Silver and Gold from a raw table stored outside the lake, skipping Bronze ingestion."""
    build_silver(lake, raw)
    build_gold(lake)


def unfinished_stages(lake: Lake, audit: bool = False) -> tuple[Stage, ...]:
    """Return the stages needed to bring all outputs up to date with the stored Bronze table.

    The result starts at the first stage with an output that is missing, partially written or not newer
    than the previous stage's outputs. The last case catches complete but stale tables from earlier runs.
    """
    lake.require("raw")
    upstream_finish_time = lake.finished_at("raw")
    stages = (*STAGES_AFTER_INGEST, AUDIT_STAGE) if audit else STAGES_AFTER_INGEST
    for index, stage in enumerate(stages):
        finish_times = [lake.finished_at(table) for table in stage.outputs]
        if None in finish_times or min(finish_times) <= upstream_finish_time:
            return stages[index:]
        upstream_finish_time = max(finish_times)
    return ()


def resume(lake: Lake, audit: bool = False) -> dict[str, float]:
    """Resume an interrupted run from the stored layers without re-ingesting."""
    return run_stages(lake, unfinished_stages(lake, audit))
