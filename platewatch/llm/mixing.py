"""Temperature-based mixing: upsample small sources beyond their natural share of a token budget.

A source's weight is its token share raised to an exponent, then normalised. An exponent of 1 preserves
the natural shares and 0 makes them uniform; bisection finds the exponent that meets the targets. Each
source is then treated as an infinite stream, truncated at its share of the budget: its documents are
hash-partitioned into blocks, and each epoch reads all blocks in a new order. No document is therefore
repeated until every other document in its source has been used once. Only blocks are permuted, so no
single task has to hold an entire source.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from platewatch.errors import SettingsError
from platewatch.operators.joins import (
    find_hot_keys_from_counts,
    find_hot_keys,
    is_small,
    salted_lookup_join,
)
from platewatch.operators.ordered import add_running_aggregates, total
from platewatch.storage.workspace import materialize


@dataclass(frozen=True)
class MixtureSettings:
    """Settings for temperature-based source mixing.

    `flattening` interpolates the target entropy between that of the natural shares (0) and that of
    uniform weights (1). No source is read for more than `max_epochs`, even if the entropy then falls
    short of the target. The token budget is `budget_factor` times the input token count.
    """

    flattening: float = 0.75
    max_epochs: float = 4.0
    budget_factor: float = 1.0
    block_tokens: int = 65_536
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 <= self.flattening <= 1
            or not 0 < self.budget_factor <= self.max_epochs
            or self.block_tokens < 1
        ):
            raise SettingsError(f"No mix can meet {self}.")

    def exponent(self, sizes: np.ndarray, source_counts: np.ndarray) -> float:
        """Solve for the mixing exponent, given `source_counts[i]` sources of `sizes[i]` tokens each."""

        def compute_weights(exponent: float) -> np.ndarray:
            return sizes**exponent / (source_counts @ sizes**exponent)

        def entropy(exponent: float) -> float:
            return -source_counts @ (
                compute_weights(exponent) * np.log(compute_weights(exponent))
            )

        def compute_max_epochs(exponent: float) -> float:
            return (
                (compute_weights(exponent) / sizes).max()
                * self.budget_factor
                * (source_counts @ sizes)
            )

        target_entropy = entropy(1) + self.flattening * (entropy(0) - entropy(1))
        return _find_min_exponent(
            lambda x: entropy(x) <= target_entropy
            and compute_max_epochs(x) <= self.max_epochs
        )


def compute_source_weights(
    source_sizes: DataFrame, mixture: MixtureSettings = MixtureSettings()
) -> DataFrame:
    """Add `exponent`, `weight` and `budget` to a materialized table of `source_tokens` per source.

    Only a histogram of source sizes is collected to the driver. With T tokens in total, there are fewer
    than sqrt(2T) distinct sizes, regardless of the number of sources.
    """
    histogram = sorted(source_sizes.groupBy("source_tokens").count().collect()) or [
        (1, 1)
    ]
    sizes, source_counts = np.array(histogram, float).T
    exponent = mixture.exponent(sizes, source_counts)
    weight = F.pow("source_tokens", exponent) / float(source_counts @ sizes**exponent)
    budget = F.round(
        weight * float(mixture.budget_factor * (source_counts @ sizes))
    ).cast("long")
    return source_sizes.withColumns(
        {"exponent": lit(exponent), "weight": weight, "budget": budget}
    )


def mix_sources(
    docs: DataFrame,
    token_count: Column,
    mixture: MixtureSettings = MixtureSettings(),
    source_col: str = "source",
) -> DataFrame:
    """Resample documents by source weight, returning one row per occurrence in the mixture.

    The output has the original row as the struct `row`, its `n_tokens`, the zero-based `epoch`, the
    source's `weight`, the `exponent`, and a `position` between 0 and 1. Sorting by position interleaves
    the sources evenly. A document is included if its midpoint falls within the budget, so each source
    meets its budget to within half a document, regardless of document length.

    `token_count` is evaluated once; nulls and values below 1 count as 1. A null source is treated as its
    own source. Every row is a separate document, including duplicates and rows without an id, and a hash
    of the whole row breaks ties. Input column names cannot collide with output columns. Empty input
    returns no rows.
    """
    row = struct("*")
    rows = materialize(
        docs.select(
            row.alias("row"),
            struct(col(source_col).alias("name")).alias("source"),
            greatest(token_count, lit(1)).cast("long").alias("n_tokens"),
            xxhash64(lit(mixture.seed), row.cast("string")).alias("draw"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    source_sizes = rows.groupBy("source").agg(
        F.sum("n_tokens").alias("source_tokens"), count("*").alias("n_rows")
    )
    source_stats = compute_source_weights(materialize(source_sizes), mixture)
    with_blocks = _assign_blocks(rows, source_stats, mixture.block_tokens)

    block_window = (
        Window.partitionBy("source", "block")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_midpoints = with_blocks.withColumn(
        "middle", F.sum("n_tokens").over(block_window) - col("n_tokens") / 2
    )
    occurrences = with_midpoints.join(
        _build_block_schedule(with_blocks, mixture.seed), ["source", "block"]
    )
    position = try_divide(col("tokens_before") + col("middle"), "budget")
    return occurrences.filter(position < 1).select(
        "row", "n_tokens", "epoch", "weight", "exponent", position.alias("position")
    )


def _assign_blocks(
    rows: DataFrame, source_stats: DataFrame, block_tokens: int
) -> DataFrame:
    """Add source statistics and a `block` to each row, salting heavily duplicated rows to avoid skew."""
    hot_keys = materialize(
        find_hot_keys(rows, ["draw"]).select("draw", lit(True).alias("is_hot"))
    )
    salted_hash = when(col("is_hot"), xxhash64("draw", "serial")).otherwise(col("draw"))
    rows = rows.join(broadcast(hot_keys), "draw", "left").withColumn(
        "draw", salted_hash
    )
    if is_small(source_stats):
        rows = rows.join(broadcast(source_stats), "source")
    else:
        rows = salted_lookup_join(
            rows,
            source_stats,
            ["source"],
            ["draw"],
            find_hot_keys_from_counts(source_stats, ["source"], "n_rows"),
        )
    return rows.withColumn(
        "block", pmod("draw", ceil(col("source_tokens") / block_tokens))
    )


def _build_block_schedule(with_blocks: DataFrame, seed: int) -> DataFrame:
    """Return a row for each `epoch` that reads a block, with its offset in the source stream as `tokens_before`."""
    blocks = with_blocks.groupBy("source", "block", "source_tokens", "budget").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    epochs = sequence(lit(0), floor(col("budget") / col("source_tokens")).cast("int"))
    sort_keys = ["epoch", xxhash64(lit(seed), "source", "epoch", "block"), "block"]
    preceding_tokens = total(col("block_tokens"), includes_current=False)
    schedule = add_running_aggregates(
        blocks.withColumn("epoch", explode(epochs)),
        ["source"],
        sort_keys,
        tokens_before=preceding_tokens,
    )
    return schedule.filter("tokens_before < budget").select(
        "source", "block", "epoch", "tokens_before"
    )


def _find_min_exponent(is_feasible: Callable[[float], bool]) -> float:
    """Find the smallest feasible exponent in [0, 1] by bisection.

    Entropy and repetition both decrease as the exponent increases, and 1 is always feasible.
    """
    low, high = 0.0, 1.0
    while high - low > 1e-12:
        mid = (low + high) / 2
        low, high = (low, mid) if is_feasible(mid) else (mid, high)
    return high
