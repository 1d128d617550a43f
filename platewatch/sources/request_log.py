"""Validate paginated downloads and extract their records from the request log.

A *pull* is one download. It requests pages by ascending offset, attempts each up to four times, and is
complete once a page has fewer records than its limit (a short page). The log has one row per request:
`pull_id`, `page_offset`, `attempt`, `page_limit`, `http_status` and `body`. It may contain duplicate rows.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    count_if,
    get,
    inline,
    isnotnull,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    when,
    zeroifnull,
)

from platewatch.errors import SettingsError
from platewatch.functions.aggregates import sum_or_zero
from platewatch.operators.joins import broadcast_if_small, salted_lookup_join
from platewatch.operators.ordered import add_running_aggregates, total
from platewatch.session import session_settings
from platewatch.sources.json_pages import SLICE_BYTES, decode_page
from platewatch.storage.workspace import materialize, new_workspace_path

RETRY_SECONDS = (2, 4, 8)
MAX_ATTEMPTS = len(RETRY_SECONDS) + 1
HTTP_OK = 200
REQUEST_KEY = ("pull_id", "page_offset", "attempt")
VALUE_KINDS = ("string", "null", "nested", "other")
OUTCOME_COLUMNS = ("http_status", "outcome", "wait_seconds", "page_records")


def with_outcomes(requests: DataFrame) -> DataFrame:
    """Add each request's `outcome`, retry delay (`wait_seconds`) and record count (`page_records`).

    The outcome is 'network_error', 'http_error', 'bad_page', 'last_page' or 'page'. The input must have
    a `records` column with the body's record count, or null if the body could not be parsed.
    """
    status = col("http_status")
    record_count = col("records")
    attempt = col("attempt")
    outcome = (
        when(status.isNull(), "network_error")
        .when(status != HTTP_OK, "http_error")
        .when(record_count.isNull() | (col("page_limit") < 1), "bad_page")
        .when(record_count < col("page_limit"), "last_page")
        .otherwise("page")
    )
    retry_delay = when(
        ~status.eqNullSafe(HTTP_OK), get(lit(list(RETRY_SECONDS)), attempt - 1)
    )
    fetched_count = when(outcome.isin("page", "last_page"), record_count.cast("bigint"))
    return requests.withColumns(
        {
            "outcome": outcome,
            "wait_seconds": zeroifnull(retry_delay),
            "page_records": fetched_count,
        }
    )


class PullLog:
    """Provides the status, progress and records of the pulls in a request log.

    Each body is decoded once, in the task that reads it, and stored as columns. Validation uses only the
    small metadata columns, so bodies are never shuffled or gathered into one task per pull. With `census_only`,
    page statistics are stored without the records, which supports every method except `records`.
    """

    def __init__(
        self, log_df: DataFrame, required_keys: Sequence[str], census_only: bool = False
    ):
        self._log = log_df
        self._required_keys = required_keys
        self._census_only = census_only

    def status(self) -> DataFrame:
        """Return one row per pull with its `status` and counts of valid `pages`, their `records` and `retries`.

        The status is 'failed' if a page has no successful response, 'bad_page' if a response is malformed,
        'unfinished' if there is no short page, 'empty' if there are no records, 'missing_columns' if a required
        key is absent from every record (such keys are listed in `missing_columns`), and 'ok' otherwise.
        """
        return self._verdicts.drop("end_offset")

    def progress(self) -> DataFrame:
        """Return each request's outcome (see `with_outcomes`) and `records_so_far`, regardless of pull status.

        Requests are deduplicated. Attempts after a page's first success and pages past the pull's end are excluded.
        """
        end_offsets = self._verdicts.select("pull_id", "end_offset")
        pages = self._pages.select(
            "pull_id",
            "page_offset",
            coalesce("attempt", lit(MAX_ATTEMPTS)).alias("tries"),
        )
        pages_in_range = salted_lookup_join(
            pages, end_offsets, ["pull_id"], spread_by=["page_offset"]
        )
        pages_in_range = pages_in_range.filter(
            "end_offset IS NULL OR page_offset <= end_offset"
        )
        requests = self._requests.select(
            *REQUEST_KEY, "page_limit", "http_status", "census.records"
        )
        requests_in_range = requests.join(
            pages_in_range, ["pull_id", "page_offset"]
        ).filter("attempt BETWEEN 1 AND tries")
        outcomes = with_outcomes(requests_in_range.dropDuplicates(REQUEST_KEY)).select(
            *REQUEST_KEY, *OUTCOME_COLUMNS
        )
        return add_running_aggregates(
            outcomes,
            ["pull_id"],
            ["page_offset", "attempt"],
            records_so_far=total(col("page_records")),
        )

    def accepted_pages(self) -> DataFrame:
        """Return the pages of 'ok' pulls with their statistics, up to and including the first short page."""
        end_offsets = self._verdicts.filter(col("status") == "ok").select(
            "pull_id", "end_offset"
        )
        pages = salted_lookup_join(
            self._pages, end_offsets, ["pull_id"], spread_by=["page_offset"]
        )
        accepted_df = pages.filter(col("page_offset") <= col("end_offset"))
        return accepted_df.select(*REQUEST_KEY, "log_row", "records", "keys")

    def records(self) -> DataFrame:
        """Return one row per accepted record: `pull_id`, `page_offset`, `position` and the `record` map."""
        if self._census_only:
            raise SettingsError("The records were not kept, because census_only is set")
        parsed_ids = self._requests.filter(isnotnull("census.records")).select(
            "log_row"
        )
        excluded_ids = materialize(
            parsed_ids.join(self.accepted_pages().select("log_row"), "log_row", "anti")
        )
        pages = self._requests.join(broadcast_if_small(excluded_ids), "log_row", "anti")
        return pages.select(
            "pull_id", "page_offset", posexplode("content").alias("position", "record")
        )

    def key_usage(self) -> DataFrame:
        """Profile the observed schema of the accepted records: each key's frequency and value types."""
        pages = self.accepted_pages()
        total_records = pages.select(F.sum("records")).scalar()
        counts_by_kind = [
            sum_or_zero(when(col("kind") == kind, col("uses"))).alias(f"{kind}_values")
            for kind in VALUE_KINDS
        ]
        return (
            pages.select("pull_id", inline("keys"))
            .groupBy(col("key").alias("record_key"))
            .agg(
                F.sum("uses").alias("records"),
                count_distinct("pull_id").alias("pulls"),
                *counts_by_kind,
            )
            .withColumn("absent_records", total_records - col("records"))
        )

    @cached_property
    def _requests(self) -> DataFrame:
        """The materialized log, with a unique `log_row` ID and successful responses decoded."""
        spark = self._log.sparkSession
        is_success = (col("http_status") == HTTP_OK) & col("attempt").between(
            1, MAX_ATTEMPTS
        )
        page = decode_page(
            when(is_success, col("body")), with_content=not self._census_only
        )
        requests = self._log.select(
            *REQUEST_KEY,
            "page_limit",
            "http_status",
            is_success.alias("is_answer"),
            page["census"].alias("census"),
            page["content"].alias("content"),
        ).withColumn("log_row", monotonically_increasing_id())
        staging_path = new_workspace_path(spark, "pages")
        # Each row holds a whole page, so cap Arrow batches by bytes and check Parquet's buffer size from the first row.
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
        ):
            requests.write.option("parquet.page.size.row.check.min", 1).parquet(
                staging_path
            )
        return spark.read.schema(requests.schema).parquet(staging_path)

    @cached_property
    def _pages(self) -> DataFrame:
        """One row per requested page, with its first successful response and the reason it ends the pull, if any."""
        responses = self._requests.withColumn(
            "attempt", when(col("is_answer"), col("attempt"))
        )
        pages = responses.groupBy("pull_id", "page_offset").agg(
            min_by("log_row", "attempt").alias("log_row"),
            F.min("attempt").alias("attempt"),
            min_by("page_limit", "attempt").alias("page_limit"),
            min_by("census", "attempt").alias("census"),
        )
        end_reason = (
            when(col("attempt").isNull(), "failed")
            .when(col("census").isNull() | (col("page_limit") < 1), "bad_page")
            .when(col("census.records") < col("page_limit"), "short")
        )
        return materialize(
            pages.select(
                *REQUEST_KEY, "log_row", "census.*", end_reason.alias("ending")
            )
        )

    @cached_property
    def _verdicts(self) -> DataFrame:
        end_offsets = (
            self._pages.dropna(subset="ending")
            .groupBy("pull_id")
            .agg(
                F.min("page_offset").alias("end_offset"),
                min_by("ending", "page_offset").alias("end_reason"),
            )
        )
        is_in_range = col("end_offset").isNull() | (
            col("page_offset") <= col("end_offset")
        )
        is_valid = is_in_range & (col("ending").isNull() | (col("ending") == "short"))
        missing_keys = [
            when(~bool_or(is_valid & array_contains("keys.key", key)), key)
            for key in self._required_keys
        ]
        pull_stats = (
            salted_lookup_join(
                self._pages, end_offsets, ["pull_id"], spread_by=["page_offset"]
            )
            .groupBy("pull_id", "end_offset", "end_reason")
            .agg(
                count_if(is_valid).alias("pages"),
                sum_or_zero(when(is_valid, col("records"))).alias("records"),
                sum_or_zero(when(is_valid, col("attempt") - 1)).alias("retries"),
                concat_ws(",", *missing_keys).alias("absent_keys"),
            )
        )
        status = (
            when(col("end_reason").isNull(), "unfinished")
            .when(col("end_reason") != "short", col("end_reason"))
            .when(col("records") == 0, "empty")
            .when(col("absent_keys") != "", "missing_columns")
            .otherwise("ok")
        )
        missing_columns = when(col("status") == "missing_columns", col("absent_keys"))
        return materialize(
            pull_stats.withColumn("status", status).select(
                "pull_id",
                "status",
                "pages",
                "records",
                "retries",
                missing_columns.alias("missing_columns"),
                "end_offset",
            )
        )
