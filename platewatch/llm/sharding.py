"""Size-balanced sharding by range partitioning on sampled splitters, using only built-in DataFrame functions.

Records are sorted by the key (group hash, id hash, serial number), and each shard is a contiguous key range.
Keys are sampled with probability proportional to record size, and the sample quantiles become splitters.
The resulting ranges are then measured exactly, and any that would overflow its shard or task is resampled
and split again. Only splitters and per-range statistics are collected to the driver.
"""

import itertools
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from platewatch.errors import SettingsError
from platewatch.llm.ranges import constant_array, find_range_index
from platewatch.storage.workspace import materialize

Key = tuple[int, int, int]

# An oversized range is split into this many parts per shard it spans, or per task it would fill.
PARTS_PER_SHARD, PARTS_PER_TASK = 16, 4
SAMPLES_PER_PART = 8

_KEY_PARTS = ("cluster", "member", "serial")
_KEY_TYPE = "struct<cluster: long, member: long, serial: long>"
_MIN_INT64 = -(2**63)


@dataclass(frozen=True)
class ShardPlan:
    """Splitters that partition the key space, with the shard and starting slot of each resulting range."""

    splitters: list[Key]
    shards: list[int]
    first_slots: list[int]


def assign_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    group: Column,
    id_col: str = "doc_id",
    tolerance: float = 0.01,
    rows_per_task: int = 2_000_000,
) -> DataFrame:
    """Assign each row a zero-based `shard` and a zero-based, consecutive `slot` within that shard.

    Each shard's total `size` deviates from the mean by at most `tolerance` times the mean, or the largest
    record size if that is greater. Rows in a `group` stay adjacent and span shards only if their total size
    exceeds that bound. Ranges are sorted independently and have at most `rows_per_task` rows, even under skew.

    Sizes that are null or below 1 count as 1. Null groups and ids are treated as ordinary values. Rows with
    the same group and id get distinct positions in input order. With fewer records than shards, some shards
    are empty, and empty input gives empty output. Existing `shard` and `slot` columns are overwritten.
    """
    if shards < 1 or tolerance <= 0 or rows_per_task < 1:
        raise SettingsError(
            "The number of shards, the tolerance and the rows per task must be positive."
        )
    key = struct(xxhash64(group), xxhash64(id_col), monotonically_increasing_id()).cast(
        _KEY_TYPE
    )
    weight = greatest(size, lit(1)).cast("long")
    keyed_df = materialize(
        records.select(struct("*").alias("row"), key.alias("key"), weight.alias("size"))
    )
    plan = plan_shards(
        materialize(keyed_df.select("key", "size")), shards, tolerance, rows_per_task
    )

    offset_in_range = row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    ranked_df = _assign_ranges(keyed_df, plan.splitters).withColumn(
        "place", offset_in_range
    )
    shard = constant_array(plan.shards, "int")[col("range")]
    slot = constant_array(plan.first_slots, "long")[col("range")] + col("place")
    return ranked_df.select(
        col("row").withField("shard", shard).withField("slot", slot).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet partition directory per shard. Reading its files in name order yields rows by slot."""
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def plan_shards(
    keys_df: DataFrame, shards: int, tolerance: float, rows_per_task: int
) -> ShardPlan:
    """Split the key space of a materialized (`key`, `size`) table until no range is oversized."""
    splitters: list[Key] = []
    while True:
        range_stats = _collect_range_stats(keys_df, splitters)
        total_size = sum(stats.size for stats in range_stats)
        starts = list(
            itertools.accumulate((stats.size for stats in range_stats), initial=0)
        )
        size_tolerance = tolerance * total_size / shards
        max_deviation = max([size_tolerance, *(stats.largest for stats in range_stats)])

        oversized = {}
        for stats, start in zip(range_stats, starts):
            shard_span = (
                ((start + stats.size) * shards - 1) // total_size
                - start * shards // total_size
                + 1
            )
            overflows = shard_span > 1 and stats.size > (
                max_deviation if _common_prefix_length(stats) else size_tolerance
            )
            if overflows or stats.rows > rows_per_task:
                oversized[stats] = max(
                    PARTS_PER_SHARD * shard_span,
                    PARTS_PER_TASK * stats.rows // rows_per_task,
                )
        if not oversized:
            break
        splitters = sorted(
            {*splitters, *_split_oversized_ranges(keys_df, splitters, oversized)}
        )

    shard_by_range = [0] * (len(splitters) + 1)
    first_slots = [0] * (len(splitters) + 1)
    row_counts = [0] * shards
    for stats, start in zip(range_stats, starts):
        shard = (2 * start + stats.size) * shards // (2 * total_size)
        shard_by_range[stats.range], first_slots[stats.range] = shard, row_counts[shard]
        row_counts[shard] += stats.rows
    return ShardPlan(splitters, shard_by_range, first_slots)


def _assign_ranges(keys_df: DataFrame, splitters: list[Key]) -> DataFrame:
    splitter_structs = [dict(zip(_KEY_PARTS, splitter)) for splitter in splitters]
    return keys_df.withColumn(
        "range", find_range_index(col("key"), splitter_structs, _KEY_TYPE)
    )


def _collect_range_stats(keys_df: DataFrame, splitters: list[Key]) -> list[Row]:
    """Collect one row of statistics per non-empty range, sorted by range index."""
    by_range = _assign_ranges(keys_df, splitters).groupBy("range")
    aggregates = (
        F.sum("size").alias("size"),
        count("*").alias("rows"),
        F.max("size").alias("largest"),
    )
    return sorted(
        by_range.agg(
            *aggregates, F.min("key").alias("lowest"), F.max("key").alias("highest")
        ).collect()
    )


def _split_oversized_ranges(
    keys_df: DataFrame, splitters: list[Key], oversized: dict[Row, int]
) -> list[Key]:
    """Return splitters that divide each oversized range into roughly the requested number of equal-sized parts."""
    sampling_rates = [0.0] * (len(splitters) + 1)
    prefix_lengths = [0] * (len(splitters) + 1)
    for stats, num_parts in oversized.items():
        sampling_rates[stats.range], prefix_lengths[stats.range] = (
            num_parts * SAMPLES_PER_PART / stats.size,
            _common_prefix_length(stats),
        )

    # Serial numbers depend on the input partitioning, so use them only as a last-resort tiebreaker.
    serial = when(
        constant_array(prefix_lengths, "int")[col("range")] == 2, col("key.serial")
    ).otherwise(_MIN_INT64)
    keys_df = _assign_ranges(keys_df, splitters).withColumn(
        "key", col("key").withField("serial", serial)
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(len(splitters)), "key"), 11) / 2**53
    # A record larger than the sampling interval can be sampled multiple times.
    sample_count = floor(
        col("size") * constant_array(sampling_rates, "double")[col("range")]
        + uniform_draw
    )
    sample_df = (
        keys_df.select("range", "key", sample_count.alias("hits"))
        .filter("hits > 0")
        .distinct()
    )
    ranked_df = sample_df.withColumn(
        "rank", F.sum("hits").over(Window.partitionBy("range").orderBy("key"))
    )
    quantiles = (
        ranked_df.filter(col("rank") % SAMPLES_PER_PART < col("hits"))
        .select("range", "key")
        .collect()
    )

    # Splitting before the highest key guarantees progress even if the sample yields no useful splitter.
    split_points = [*quantiles, *((stats.range, stats.highest) for stats in oversized)]
    return [
        (*key[: prefix_lengths[idx] + 1], *[_MIN_INT64] * (2 - prefix_lengths[idx]))
        for idx, key in split_points
    ]


def _common_prefix_length(stats: Row) -> int:
    """Count the leading fields shared by all keys in a range. The range is split only on the next field."""
    return next((idx for idx in range(3) if stats.lowest[idx] != stats.highest[idx]), 3)
