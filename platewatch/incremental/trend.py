"""Persisted monthly score aggregates, refreshed incrementally by month."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, lit, zeroifnull

from platewatch.functions.dates import truncate_to_month
from platewatch.incremental.facts import IncrementalFactTable
from platewatch.incremental.layout import month_partition_key
from platewatch.incremental.stored import IncrementalTable
from platewatch.plans.reports import MIN_MONTH_VISITS
from platewatch.storage.versioned import VersionedTable


class IncrementalTrendTable(IncrementalTable):
    """Scored visit count and average score per month, along with their baseline values from table creation.

    Months below the minimum visit count are also stored, because a late-arriving visit can bring them up to it.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark, path, ["year_month"], month_partition_key("year_month")
        )

    def create(self, facts: IncrementalFactTable) -> None:
        baseline_columns = {
            "previous_count": col("inspection_count"),
            "previous_avg_score": col("avg_score"),
            "refreshed": lit(False),
        }
        self._table.create(
            _aggregate_monthly_scores(facts.read()).withColumns(baseline_columns)
        )

    def refresh(self, facts: IncrementalFactTable, months: Collection[int]) -> None:
        """Recompute the months (as yyyymm) affected by a merge. No other month is read or written."""
        baseline_df = self._table.read(months).select(
            "year_month", "previous_count", "previous_avg_score"
        )
        recomputed_df = _aggregate_monthly_scores(facts.read(months)).join(
            baseline_df, "year_month", "left"
        )
        refresh_columns = {
            "previous_count": zeroifnull("previous_count"),
            "refreshed": lit(True),
        }
        self._table.put(recomputed_df.withColumns(refresh_columns))

    def read(self, min_visits: int = MIN_MONTH_VISITS) -> DataFrame:
        return self._table.read().filter(col("inspection_count") >= min_visits)


def _aggregate_monthly_scores(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy(
        truncate_to_month("inspection_date").alias("year_month")
    ).agg(count("score").alias("inspection_count"), avg("score").alias("avg_score"))
