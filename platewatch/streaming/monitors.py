"""Streaming monitors that maintain running counts over the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit

from platewatch.functions.dates import day_of, start_of_day
from platewatch.functions.rows import alias_columns
from platewatch.operators.columns import nullify_missing_values
from platewatch.plans.cleaning import clean
from platewatch.plans.profile import defect_count_aggregates
from platewatch.schema import CRITICAL, UNKNOWN_BOROUGH, VISIT_KEY
from platewatch.streaming.job import UpsertJob, aggregate_and_flag_new_keys

MONITORED_METRICS = (
    "row_count",
    "null_score_count",
    "null_grade_count",
    "null_violation_code_count",
    "placeholder_inspection_date_count",
    "invalid_boro_zero_count",
)


class BatchProfile(UpsertJob):
    """Counts data quality defects and late rows (received after the batch date) for each daily batch."""

    key = ("batch_date",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        metrics = {
            name: expr
            for name, expr in defect_count_aggregates().items()
            if name in MONITORED_METRICS
        }
        late_count = count_if(day_of("received_at") > col("batch_date"))
        return (
            nullify_missing_values(stream_df)
            .groupBy("batch_date")
            .agg(*alias_columns(metrics), late_count.alias("late_row_count"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, _get_latest_counts)

    def result(self) -> DataFrame:
        return self.table.read()


class CriticalWindows(UpsertJob):
    """Counts critical citations per borough in four-week sliding windows that start every Monday.

    Citations are deduplicated by visit key and violation code. The borough is looked up in
    `restaurants_df`, a stored dimension table that is read for every micro-batch.
    """

    key = ("window_start", "boro")

    def __init__(self, spark: SparkSession, folder: str, restaurants_df: DataFrame):
        super().__init__(spark, folder)
        self._boroughs = restaurants_df.select("camis", "boro")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        citation_key = [*VISIT_KEY, "violation_code"]
        return aggregate_and_flag_new_keys(
            clean(stream_df)
            .filter(col("critical_flag") == CRITICAL)
            .dropna(subset=citation_key),
            citation_key,
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Pre-aggregate by restaurant and day so that hot keys do not skew the join.
        daily_counts_df = (
            batch_df.filter("is_new")
            .groupBy("camis", start_of_day(day_of("inspection_date")).alias("day"))
            .count()
        )
        # Windows are aligned to 1 January 1970, a Thursday, so a four-day offset starts them on Monday.
        window = F.window("day", "28 days", "7 days", startTime="4 days")
        increments_df = (
            self._boroughs.join(daily_counts_df, "camis", "right")
            .groupBy(window, coalesce("boro", lit(UNKNOWN_BOROUGH)).alias("boro"))
            .agg(F.sum("count").alias("critical_citations"))
            .selectExpr(
                "window.start AS window_start",
                "window.end AS window_end",
                "boro",
                "critical_citations",
            )
        )
        self.table.merge(increments_df, _sum_window_counts, load=batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


def _get_latest_counts(rows: DataFrame) -> DataFrame:
    """Return the latest counts per batch date. Running totals never decrease, so the maximum is the latest."""
    return rows.groupBy("batch_date").agg(
        *[F.max(name).alias(name) for name in (*MONITORED_METRICS, "late_row_count")]
    )


def _sum_window_counts(rows: DataFrame) -> DataFrame:
    total = F.sum("critical_citations").alias("critical_citations")
    return rows.groupBy("window_start", "window_end", "boro").agg(total)
