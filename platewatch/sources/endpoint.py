"""Parallel download of a whole table from an endpoint with limit/offset pagination."""

import itertools
import logging
import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    posexplode,
    sequence,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from platewatch.errors import DownloadError, SettingsError
from platewatch.operators.records import expand_map_column
from platewatch.sources.json_pages import page_records
from platewatch.sources.paging import LOG_SCHEMA, Endpoint, Pager
from platewatch.sources.request_log import (
    HTTP_OK,
    MAX_ATTEMPTS,
    OUTCOME_COLUMNS,
    with_outcomes,
)
from platewatch.storage import files
from platewatch.storage.workspace import new_workspace_path

logger = logging.getLogger(__name__)

DEFAULT_PAGE_SIZE = 10_000
DEFAULT_CONNECTIONS = 8

# Parquet buffers by row count, and each log row holds a whole page, so the rows per file are capped.
RECORDS_PER_LOG_FILE = 50_000


class RequestProgress(NamedTuple):
    """One request of a running download: a row of `Pulls.progress`, plus a human-readable failure `cause`."""

    pull_id: int
    page_offset: int
    attempt: int
    http_status: int | None
    outcome: str
    wait_seconds: int
    page_records: int | None
    records_so_far: int
    cause: str | None


def log_progress(step: RequestProgress) -> None:
    """Log a request's progress, as a warning if it failed."""
    message = f"Offset {step.page_offset}, attempt {step.attempt}: {step.outcome}, {step.records_so_far} records so far"
    if step.cause:
        logger.warning(
            "%s; waited %d s after %s", message, step.wait_seconds, step.cause
        )
    else:
        logger.info("%s", message)


@dataclass(frozen=True)
class PagedDownload:
    """A paginated download. Its settings are validated on construction, before any request.

    The row count is unknown until a partial page is returned, so pages are fetched in batches (waves). In a
    wave, each of `connections` tasks fetches every n-th page, up to `pages_per_task`, and stops at the
    first one that is not full. This bounds the load on the endpoint and wastes at most one page per
    task. Every wave is written to storage, so losing an executor repeats only one task's requests.
    After each wave, `report` is called for each request in order, up to the one that ends the download.
    """

    endpoint: Endpoint
    page_size: int = DEFAULT_PAGE_SIZE
    connections: int = DEFAULT_CONNECTIONS
    pages_per_task: int = 64
    wait: Callable[[float], None] = time.sleep
    report: Callable[[RequestProgress], None] = log_progress

    def __post_init__(self) -> None:
        for name in ("page_size", "connections", "pages_per_task"):
            value = getattr(self, name)
            if type(value) is not int or value < 1:
                raise SettingsError(f"{name} must be a positive integer, not {value!r}")

    def request_log(self, spark: SparkSession, pull_id: int = 1) -> DataFrame:
        """Download the table eagerly, and return the request log up to the first partial page.

        Raises `DownloadError` if an earlier page fails four times or has an unparseable body.
        """
        folder = new_workspace_path(spark, "download")
        record_count = 0
        for wave in itertools.count():
            for request in _collect_outcomes(self._fetch_wave(spark, wave, folder)):
                record_count += request.page_records or 0
                step = RequestProgress(
                    pull_id, records_so_far=record_count, **request.asDict()
                )
                self.report(step)
                _raise_on_failed_page(step)
                if step.outcome == "last_page":
                    log = spark.read.parquet(folder).where(
                        col("page_offset") <= step.page_offset
                    )
                    return log.select(
                        lit(pull_id).cast("bigint").alias("pull_id"), *LOG_SCHEMA.names
                    )

    def table(self, spark: SparkSession, keys: Sequence[str]) -> DataFrame:
        """Download the table and return each record's `page_offset`, `position`, `attempts` and values of `keys`."""
        responses = self.request_log(spark).where(col("http_status") == HTTP_OK)
        records = posexplode(page_records(col("body"), keys)).alias(
            "position", "record"
        )
        attempts = col("attempt").alias("attempts")
        return expand_map_column(
            responses.select("page_offset", records, attempts), "record", keys
        )

    def _fetch_wave(self, spark: SparkSession, wave: int, folder: str) -> DataFrame:
        wave_size = self.connections * self.pages_per_task
        pages = sequence(
            col("id") + wave * wave_size,
            lit((wave + 1) * wave_size - 1),
            lit(self.connections),
        )
        assignments = spark.range(
            self.connections, numPartitions=self.connections
        ).select(pages.alias("pages"))
        schema = from_arrow_schema(LOG_SCHEMA, prefer_timestamp_ntz=True)
        path = files.join(folder, f"wave={wave}")
        requests = assignments.mapInArrow(
            Pager(self.endpoint, self.page_size, self.wait).fetch, schema
        )
        requests.write.option(
            "maxRecordsPerFile", math.ceil(RECORDS_PER_LOG_FILE / self.page_size)
        ).parquet(path)
        return spark.read.schema(schema).parquet(path)


def _collect_outcomes(requests: DataFrame) -> list[Row]:
    """Collect a wave's request outcomes in order, without page bodies. The download settings bound their number."""
    status = col("http_status")
    cause = when(status.isNull(), concat_ws(": ", lit("a network failure"), "body"))
    cause = cause.when(status != HTTP_OK, concat(lit("status "), status)).alias("cause")
    return sorted(
        with_outcomes(requests)
        .select("page_offset", "attempt", *OUTCOME_COLUMNS, cause)
        .collect()
    )


def _raise_on_failed_page(step: RequestProgress) -> None:
    page = f"The page at offset {step.page_offset}"
    if step.cause and step.attempt == MAX_ATTEMPTS:
        raise DownloadError(
            f"{page} failed {MAX_ATTEMPTS} times, last with {step.cause}"
        )
    if step.outcome == "bad_page":
        raise DownloadError(f"{page} is not a JSON array of objects")
