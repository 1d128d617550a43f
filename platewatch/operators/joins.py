"""Salted joins for skewed keys, and size-checked broadcasts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

# Session config for the maximum number of rows of one key per task. Keys above it are split into shards.
ROWS_PER_SHARD_SETTING = "spark.platewatch.rowsPerShard"
MAX_SHARDS = 10_000

# Limit the number of salted keys to bound the broadcast size. Any remaining key holds less than
# 1/10,000 of the rows.
MAX_HOT_KEYS = 10_000

# Session config for the maximum measured size of a broadcast table, and its default.
BROADCAST_BYTES_SETTING = "spark.platewatch.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 32 * 2**20


def is_small(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether a stored table fits in `max_bytes`, estimating memory as JSON size plus a fixed row overhead."""
    if max_bytes is None:
        max_bytes = int(
            df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES))
        )
    return (
        df.select(F.sum(octet_length(to_json(struct("*"))) + 32)).first()[0] or 0
    ) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Add a broadcast hint to a stored table if it passes `is_small`. Otherwise leave it to a shuffle join."""
    return broadcast(df) if is_small(df, max_bytes) else df


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Return the keys with too many rows for one task, and the number of `_shards` to split each into.

    If `weight` is given, that column is summed instead of counting rows.
    """
    row_count = F.sum(weight) if weight else count("*")
    return find_hot_keys_from_counts(
        df.groupBy(*keys).agg(row_count.alias("_rows")), keys, "_rows"
    )


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Find hot keys without a shuffle, given one row per key with its row count in `count_col`."""
    rows_per_shard = int(counts.sparkSession.conf.get(ROWS_PER_SHARD_SETTING, "100000"))
    num_shards = least(ceil(col(count_col) / rows_per_shard), lit(MAX_SHARDS))
    hot_keys = (
        counts.filter(col(count_col) > rows_per_shard)
        .orderBy(desc(count_col), *keys)
        .limit(MAX_HOT_KEYS)
    )
    return hot_keys.select(*keys, num_shards.alias("_shards"))


def salted_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    hot: DataFrame | None = None,
) -> DataFrame:
    """Left-join `df` to a `lookup` table with one or a few rows per key.

    Both sides may be of any size. Rows with a hot key are salted with a hash of their `spread_by`
    columns, and only that key's lookup rows are replicated for each salt. The salt is deterministic,
    so a retried task sends its rows to the same partitions.

    `hot` defaults to `find_hot_keys` of `df`. It can come from any cheaper table with a similar key
    distribution, since it affects only load balancing, never the result.
    """
    join_keys = list(join_keys)
    hot = broadcast(find_hot_keys(df, join_keys) if hot is None else hot)
    num_shards = coalesce("_shards", lit(1))
    salted = df.join(hot, join_keys, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_shards)
    )
    replicated = lookup.join(hot, join_keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_shards - 1))
    )
    lookup_cols = [name for name in lookup.columns if name not in join_keys]
    return salted.join(replicated, [*join_keys, "_salt"], "left").select(
        *df.columns, *lookup_cols
    )
