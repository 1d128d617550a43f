"""Streaming jobs that incrementally update the Bronze, Silver and fact tables."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    flatten,
    isnotnull,
    isnull,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    transform_values,
    when,
)

from platewatch.functions.rows import alias_columns, row_digest
from platewatch.incremental.layout import month_partition_key
from platewatch.incremental.silver import IncrementalSilverTable
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import FACT_INPUT_COLUMNS
from platewatch.schema import CRITICAL, DATA_COLUMNS, VISIT_FIELDS, VISIT_KEY
from platewatch.sources.json_pages import page_records
from platewatch.sources.request_log import HTTP_OK, REQUEST_KEY
from platewatch.storage import files
from platewatch.storage.workspace import materialize
from platewatch.streaming.job import UpsertJob, StreamJob, aggregate_and_flag_new_keys

_COUNT_COLUMNS = ("violation_count", "critical_violation_count")


class BronzeLanding(StreamJob):
    """Ingests the records of each successful response once and quarantines malformed response bodies.

    Records are stored as maps, so new source fields require no schema change. As in
    Bronze CSV, empty strings are stored as null.
    """

    output_mode = "append"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("http_status") == HTTP_OK).dropDuplicates(
            list(REQUEST_KEY)
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_malformed = isnull("records")
        parsed_df = batch_df.withColumn("records", page_records(col("body")))
        pages_df = materialize(
            parsed_df.withColumn("body", when(is_malformed, col("body")))
        )
        records_df = pages_df.select(
            *REQUEST_KEY, posexplode("records").alias("position", "record")
        )
        normalized_record = transform_values(
            "record", lambda _, value: when(value != "", value)
        )
        outputs = {
            "bronze": records_df.withColumn("record", normalized_record),
            "quarantine": pages_df.filter(is_malformed).drop("records"),
        }
        for table_name, df in outputs.items():
            df.write.mode("overwrite").parquet(
                files.join(self.path(table_name), f"batch={batch_id}")
            )

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.path("bronze")).drop("batch")

    def quarantine(self) -> DataFrame:
        """Return the raw log rows of successful responses whose body is not a JSON array of objects."""
        return self.spark.read.parquet(self.path("quarantine")).drop("batch")


class SilverFeed(StreamJob):
    """Cleans and deduplicates the update feed and appends new rows. The Silver table is the only state."""

    output_mode = "append"

    @cached_property
    def _silver(self) -> IncrementalSilverTable:
        return IncrementalSilverTable(self.spark, self.path("silver"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean(stream_df.select(*DATA_COLUMNS))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._silver.add(batch_df.distinct())

    def result(self) -> DataFrame:
        return self._silver.read()


class VisitRollup(UpsertJob):
    """Maintains one fact row per visit, aggregated from the latest daily batch that contains the visit.

    A visit's rows may span many micro-batches. The streaming state tracks which rows have been counted,
    and each stored visit records the `update_seq` of every field, so the result is independent of
    arrival order. `versions` is the number of daily batches that contain the visit.
    """

    key = VISIT_KEY

    def partition(self) -> Column:
        return month_partition_key()

    def transform(self, stream_df: DataFrame) -> DataFrame:
        digest = row_digest(
            name for name in DATA_COLUMNS if name not in FACT_INPUT_COLUMNS
        ).alias("digest")
        cleaned_df = (
            clean(stream_df)
            .dropna(subset=VISIT_KEY)
            .select(*FACT_INPUT_COLUMNS, "batch_date", "update_seq", digest)
        )
        return aggregate_and_flag_new_keys(
            cleaned_df,
            [*FACT_INPUT_COLUMNS, "batch_date", "digest"],
            update_seq=F.min("update_seq"),
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_new = col("is_new")
        partial_visits_df = batch_df.select(
            *VISIT_KEY,
            "batch_date",
            *VISIT_FIELDS,
            *[
                when(isnotnull(name), col("update_seq")).alias(f"{name}_seq")
                for name in VISIT_FIELDS
            ],
            (is_new & isnotnull("violation_code"))
            .cast("bigint")
            .alias("violation_count"),
            (is_new & col("critical_flag").eqNullSafe(CRITICAL))
            .cast("bigint")
            .alias("critical_violation_count"),
            array("batch_date").alias("batch_dates"),
        )
        self.table.merge(partial_visits_df, _merge_partial_visits, load=batch_id)

    def result(self) -> DataFrame:
        return self.table.read().select(
            *VISIT_KEY,
            *VISIT_FIELDS,
            *_COUNT_COLUMNS,
            (col("violation_count") > 0).alias("has_violation"),
            "batch_date",
            size("batch_dates").cast("bigint").alias("versions"),
        )


def _merge_partial_visits(partial_visits_df: DataFrame) -> DataFrame:
    """Merge the partial aggregates of each visit version, then keep the latest version and all batch dates."""
    aggregates = (
        {name: min_by(name, f"{name}_seq") for name in VISIT_FIELDS}
        | {f"{name}_seq": F.min(f"{name}_seq") for name in VISIT_FIELDS}
        | {name: F.sum(name) for name in _COUNT_COLUMNS}
    )
    # Within a version, only the stored row can list other batch dates, so take the longest array.
    batch_dates = max_by("batch_dates", size("batch_dates"))
    versions_df = partial_visits_df.groupBy(*VISIT_KEY, "batch_date").agg(
        *alias_columns(aggregates), batch_dates.alias("batch_dates")
    )
    visits_df = versions_df.groupBy(*VISIT_KEY).agg(
        max_by(struct("batch_date", *aggregates), "batch_date").alias("current"),
        array_distinct(flatten(collect_list("batch_dates"))).alias("batch_dates"),
    )
    return visits_df.select(*VISIT_KEY, "current.*", "batch_dates")
