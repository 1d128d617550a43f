"""Streaming jobs that track each restaurant's grades, closures and inspection episodes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from platewatch.functions.dates import day_of, days_between
from platewatch.operators.ordered import as_of_join
from platewatch.operators.ranking import top_k_per_group
from platewatch.plans.cleaning import clean
from platewatch.plans.scores import filter_graded_visits
from platewatch.schema import VISIT_KEY
from platewatch.streaming.job import UpsertJob, aggregate_and_flag_new_keys

CLOSED, REOPENED = "Closed", "Reopened"
MAX_HOURS_CLOSED = 30 * 24
MAX_DAYS_WITHIN_EPISODE = 60


class CurrentGrades(UpsertJob):
    """Maintains each restaurant's latest two letter grades and flags downgrades.

    Ties on inspection time are resolved by the latest daily batch, then the lowest `update_seq`. An older
    inspection can never re-enter the latest two, so only those two need to be stored.
    """

    key = ("camis",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        precedence = struct("batch_date", bitwise_not("update_seq").alias("not_seq"))
        grading = struct("inspection_date", precedence.alias("authority"), "grade")
        graded_df = filter_graded_visits(clean(stream_df)).dropna(
            subset=["camis", "inspection_date"]
        )
        return graded_df.select("camis", array(grading).alias("gradings"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, _latest_two_gradings)

    def result(self) -> DataFrame:
        current = get("gradings", 0)
        previous = get("gradings", 1)
        return self.table.read().select(
            "camis",
            current["inspection_date"].alias("inspection_date"),
            current["grade"].alias("grade"),
            previous["inspection_date"].alias("previous_date"),
            previous["grade"].alias("previous_grade"),
            coalesce(current["grade"] > previous["grade"], lit(False)).alias(
                "downgraded"
            ),
        )


class Closures(UpsertJob):
    """Matches each closure with the first reopening within thirty days.

    Events may arrive out of order, and a late reopening may be a closer match than the current one. The
    table therefore stores reopenings too, and matches are recomputed for every restaurant in a batch.
    """

    key = ("camis", "inspection_date", "action")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        events_df = (
            clean(stream_df).select("camis", "inspection_date", "action").dropna()
        )
        return events_df.filter(col("action").isin(CLOSED, REOPENED))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, _match_closures_to_reopenings, scope=["camis"])

    def result(self) -> DataFrame:
        closures_df = self.table.read().filter(col("action") == CLOSED)
        days_closed = days_between("inspection_date", "reopened_at").alias(
            "days_closed"
        )
        return closures_df.select(
            "camis",
            col("inspection_date").alias("closed_at"),
            "reopened_at",
            days_closed,
        )


class Episodes(UpsertJob):
    """Sessionizes each restaurant's visits into episodes with at most sixty days between consecutive visits.

    A late-arriving visit can merge two stored episodes.
    """

    key = ("camis", "started")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return aggregate_and_flag_new_keys(
            clean(stream_df).dropna(subset=VISIT_KEY), VISIT_KEY
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        # Visits in the same sixty-day bucket always share an episode. Pre-aggregating by bucket reduces
        # even a hot key to about six rows a year, which keeps window partitions small.
        bucket = floor(unix_date(day_of("inspection_date")) / MAX_DAYS_WITHIN_EPISODE)
        event_time = col("inspection_date")
        visits_df = batch_df.filter("is_new").withColumns(
            {"started": event_time, "ended": event_time, "visits": lit(1)}
        )
        self.table.merge(
            _aggregate_episodes(visits_df.withColumn("episode", bucket)),
            _merge_episodes,
            batch_id,
            scope=["camis"],
        )

    def result(self) -> DataFrame:
        return self.table.read()


def _latest_two_gradings(rows: DataFrame) -> DataFrame:
    deduplicated_df = (
        rows.select("camis", explode("gradings").alias("grading"))
        .groupBy("camis", "grading.inspection_date")
        .agg(F.max("grading").alias("grading"))
    )
    latest_two_df = top_k_per_group(
        deduplicated_df, ["camis"], [desc("inspection_date")], 2
    )
    return latest_two_df.groupBy("camis").agg(
        sort_array(collect_list("grading"), asc=False).alias("gradings")
    )


def _match_closures_to_reopenings(rows: DataFrame) -> DataFrame:
    events_df = rows.select("camis", "inspection_date", "action").distinct()
    event_time = col("inspection_date")
    next_reopening_time = col("next.inspection_date")
    reopenings_df = events_df.filter(col("action") == REOPENED)
    matched_df = as_of_join(
        events_df,
        reopenings_df,
        ["camis"],
        event_time,
        event_time,
        "next",
        forward=True,
        allow_equal=False,
    )
    within_tolerance = next_reopening_time <= event_time + expr(
        f"INTERVAL {MAX_HOURS_CLOSED} HOURS"
    )
    reopened_at = when(
        (col("action") == CLOSED) & within_tolerance, next_reopening_time
    )
    return matched_df.select(*events_df.columns, reopened_at.alias("reopened_at"))


def _merge_episodes(partial_episodes_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("camis").orderBy("started")
    max_previous_end = F.max("ended").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = partial_episodes_df.withColumn(
        "opens", days_between(max_previous_end, "started") > MAX_DAYS_WITHIN_EPISODE
    )
    return _aggregate_episodes(
        flagged_df.withColumn("episode", count_if("opens").over(window))
    )


def _aggregate_episodes(partial_episodes_df: DataFrame) -> DataFrame:
    episodes_df = partial_episodes_df.groupBy("camis", "episode").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("visits").alias("visits"),
    )
    return episodes_df.drop("episode")
