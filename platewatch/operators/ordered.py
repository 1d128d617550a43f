"""Skew-resistant row numbering, running aggregates and as-of joins.

A window partitioned by key sends all rows for that key to one task, and an unpartitioned window sends
the entire table. These operators use range partitioning instead, which balances partition sizes
regardless of the key distribution. Each partition is processed independently, then adjusted by the
carryover from preceding partitions. The carryover is one row per partition, so it is safe to broadcast.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    last,
    lead,
    max_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from platewatch.functions.aggregates import last_non_null
from platewatch.storage.workspace import materialize

SortKey = Column | str


@dataclass(frozen=True)
class RunningAggregate:
    """Aggregate specification for `add_running_aggregates`. Create one with `total` or `latest`."""

    value: Column
    includes_current: bool
    over_window: Callable[[Column], Column]
    over_group: Callable[[Column], Column]
    continue_from: Callable[[Column, Column], Column]


def total(value: Column, includes_current: bool = True) -> RunningAggregate:
    """Define a running sum of `value`, which is 0 until the first non-null value."""
    return RunningAggregate(
        value,
        includes_current,
        over_window=F.sum,
        over_group=F.sum,
        continue_from=lambda carryover, local_value: zeroifnull(carryover)
        + zeroifnull(local_value),
    )


def latest(value: Column, includes_current: bool = True) -> RunningAggregate:
    """Define a running aggregate that returns the most recent non-null `value`."""
    return RunningAggregate(
        value,
        includes_current,
        over_window=lambda values: last(values, ignorenulls=True),
        over_group=lambda values: last_non_null(values, col("_place")),
        continue_from=lambda carryover, local_value: coalesce(local_value, carryover),
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Define an aggregate for the last non-null `value` before each row. Equals `lag` if there are no nulls."""
    return latest(value, includes_current=False)


def add_global_row_number(
    df: DataFrame, order_by: Sequence[SortKey], output_col: str
) -> DataFrame:
    """Prepend a bigint column of consecutive, 1-based row numbers ordered by `order_by`."""
    partitioned_df = _range_partition_and_sort(df, order_by)
    partition_stats = partitioned_df.groupBy("_slice").agg(
        count("*").alias("_rows"), F.max("_place").alias("_last_place")
    )
    cumulative_count = F.sum("_rows").over(Window.orderBy("_slice"))
    offsets = partition_stats.select(
        "_slice", (cumulative_count - col("_last_place")).alias("_shift")
    )
    row_number = col("_place") + col("_shift")
    return partitioned_df.join(broadcast(offsets), "_slice").select(
        row_number.alias(output_col), *df.columns
    )


def add_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[SortKey],
    **aggregates: RunningAggregate
) -> DataFrame:
    """Add a column for each running aggregate, grouped by `keys` and ordered by `order_by`."""
    partitioned_df = _range_partition_and_sort(df, [*keys, *order_by])
    local_window = Window.partitionBy("_slice", *keys).orderBy("_place")
    matches_carryover_key = struct(*keys) == col("_carried_key")
    output_columns = {}
    for name, aggregate in aggregates.items():
        frame = local_window.rowsBetween(
            Window.unboundedPreceding, 0 if aggregate.includes_current else -1
        )
        local_value = aggregate.over_window(aggregate.value).over(frame)
        output_columns[name] = aggregate.continue_from(
            when(matches_carryover_key, col("_carried")[name]), local_value
        )
    carryover_df = broadcast(
        _compute_partition_carryover(partitioned_df, keys, aggregates)
    )
    return (
        partitioned_df.join(carryover_df, "_slice", "left")
        .withColumns(output_columns)
        .drop("_slice", "_place", "_carried_key", "_carried")
    )


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: Column,
    right_time: Column,
    output_col: str,
    forward: bool = False,
    allow_equal: bool = True,
) -> DataFrame:
    """As-of join on `keys`, adding the matching right row to each left row as the struct `output_col`.

    The match is the latest preceding row, or the earliest following row if `forward` is set, and is null
    if there is none. Times must be non-null, and `right` must be unique by key and time. The inputs are
    unioned and sorted, which avoids generating candidate row pairs.
    """
    candidates_df = right.select(
        *keys, right_time.alias("_time"), struct(*right.columns).alias("_offer")
    )
    combined_df = left.withColumn("_time", left_time).unionByName(
        candidates_df, allowMissingColumns=True
    )
    is_left = col("_offer").isNull()
    order_by = [
        desc("_time") if forward else asc("_time"),
        is_left if allow_equal else ~is_left,
    ]
    matched_df = add_running_aggregates(
        combined_df, keys, order_by, **{output_col: latest(col("_offer"))}
    )
    return matched_df.filter(is_left).drop("_time", "_offer")


def _range_partition_and_sort(df: DataFrame, order_by: Sequence[SortKey]) -> DataFrame:
    """Sort and add a partition ID (`_slice`) and a row ID (`_place`) that is consecutive within each partition.

    Range boundaries are sampled, so the result is materialized to give every consumer the same partitioning.
    """
    id_columns = {
        "_slice": spark_partition_id(),
        "_place": monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order_by).withColumns(id_columns))


def _compute_partition_carryover(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, RunningAggregate],
) -> DataFrame:
    """Return, for each partition, the previous partition's last key and that key's cumulative aggregates."""
    partial_aggregates = partitioned_df.groupBy("_slice", *keys).agg(
        F.max("_place").alias("_last_place"),
        struct(
            *[agg.over_group(agg.value).alias(name) for name, agg in aggregates.items()]
        ).alias("_part"),
    )
    last_key_aggregates = partial_aggregates.groupBy("_slice").agg(
        max_by(struct(*keys), "_last_place").alias("_carried_key"),
        max_by("_part", "_last_place").alias("_part"),
    )
    cumulative_window = Window.partitionBy("_carried_key").orderBy("_slice")
    carryover_columns = [
        agg.over_window(col("_part")[name]).over(cumulative_window).alias(name)
        for name, agg in aggregates.items()
    ]
    next_partition_id = lead("_slice").over(Window.orderBy("_slice"))
    return last_key_aggregates.withColumn("_next", next_partition_id).select(
        col("_next").alias("_slice"),
        "_carried_key",
        struct(*carryover_columns).alias("_carried"),
    )
