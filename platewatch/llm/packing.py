"""Pack documents into training sequences using the minimum bin slack heuristic.

Sequences are filled one at a time (Gupta and Ho, 1999; Fleszar and Hindi, 2002). Each starts with the
longest remaining piece, a subset-sum search fills as much of the remaining capacity as possible, and the
selected pieces are removed. Pieces of equal length are interchangeable, so the search only needs a length
histogram, and each packing pattern is repeated while enough pieces remain. This produces a packing plan
for the whole corpus from at most `capacity` counts. Spark then numbers the pieces and assigns each one
a sequence and offset from the plan.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from platewatch.errors import DataError
from platewatch.functions.rows import alias_columns
from platewatch.llm.bpe import BytePairEncoder
from platewatch.llm.ragged import concat_ranges, to_binary, to_lists
from platewatch.llm.ranges import constant_array, find_range_index
from platewatch.llm.texts import text_udf
from platewatch.llm.token_counts import ENCODING_SLICE_BYTES
from platewatch.operators.ordered import add_global_row_number
from platewatch.storage.workspace import materialize

_ID_TYPE = np.dtype("<u4")


def tokenize_and_split(
    docs: DataFrame,
    encoder: BytePairEncoder,
    capacity: int,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append `end_id`, and split the result every `capacity` tokens.

    Returns the id, `piece`, `start`, `length`, and `ids` encoded as little-endian uint32. A null or empty
    text produces only the end token. Rows are split independently of their ids, so duplicate rows produce
    duplicate pieces. Other columns are ignored, and empty input returns no rows.
    """

    def kernel(texts: pa.BinaryArray) -> pa.ListArray:
        token_ids, lengths = encoder.encode(texts)
        token_ids = np.insert(token_ids, np.cumsum(lengths), end_id).astype(_ID_TYPE)
        piece_counts = lengths // capacity + 1
        piece_lengths = np.minimum(
            np.repeat(lengths + 1, piece_counts)
            - capacity * concat_ranges(0, piece_counts),
            capacity,
        )
        return to_lists(to_binary(token_ids, piece_lengths), piece_counts)

    pieces = text_udf(kernel, "array<binary>", ENCODING_SLICE_BYTES)(text_col)
    start = col("piece").cast("long") * capacity
    length = (F.length("ids") / _ID_TYPE.itemsize).cast("long")
    exploded = docs.select(id_col, posexplode(pieces).alias("piece", "ids"))
    return exploded.select(
        id_col, "piece", start.alias("start"), length.alias("length"), "ids"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, keys: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each piece a zero-based `sequence_id` and `offset` within that sequence, leaving no gaps.

    Each `length` must be between 1 and `capacity`. Pieces of equal length are ordered by a hash of their
    `keys`, which may be null or duplicated; every row still gets a distinct position. Existing
    `sequence_id` and `offset` columns are overwritten, and empty input returns no rows.
    """
    sort_keys = {
        "length": col("length").cast("long"),
        "draw": xxhash64(*keys),
        "tie": monotonically_increasing_id(),
    }
    rows = materialize(
        pieces.select(struct("*").alias("row"), *alias_columns(sort_keys))
    )
    length_counts = dict(
        rows.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in length_counts:
        raise DataError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}."
        )

    runs = _compute_pattern_runs(length_counts, capacity)
    run_index = find_range_index(
        col("number"), [run["first_number"] for run in runs[1:]], "long"
    )
    run_type = "struct<first_number: long, first_sequence: long, per_sequence: long, first_offset: long>"
    numbered = add_global_row_number(rows, list(sort_keys), "number")
    with_runs = numbered.withColumn(
        "run", constant_array(runs, run_type)[run_index]
    ).select("*", "run.*")
    sequence_id = expr("first_sequence + (number - first_number) DIV per_sequence")
    offset = expr("first_offset + (number - first_number) % per_sequence * length")
    packed_row = (
        col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return with_runs.select(packed_row.alias("row")).select("row.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated token `ids` and piece `lengths` for the attention mask."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    token_ids = aggregate(
        sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return packed.groupBy("sequence_id").agg(
        token_ids.alias("ids"), sorted_pieces["length"].alias("lengths")
    )


def minimum_slack_patterns(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[dict[int, int], int]]:
    """Yield each packing pattern, as a mapping from piece length to count, and the number of sequences using it."""
    remaining = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while remaining:
        max_length = next(iter(remaining))
        remaining[max_length] -= 1
        pattern = solve_subset_sum(remaining, capacity - max_length)
        remaining[max_length] += 1
        pattern[max_length] = pattern.get(max_length, 0) + 1
        repeats = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= count * repeats
            if not remaining[length]:
                del remaining[length]
        yield pattern, repeats


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> dict[int, int]:
    """Return the piece counts by length whose total is closest to `capacity` without exceeding it.

    Bit s of `reachable` is set if a subset of the pieces seen so far sums to s. Equal-length pieces are
    grouped into bundles of 1, 2, 4 and so on (binary splitting). Earlier lengths are preferred, so passing
    the longest first reserves short pieces for the gaps that only they can fill.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts.items():
        if reachable >> capacity:
            break
        count = min(count, capacity // length)
        bundle_size = 1
        while count:
            bundle_size = min(bundle_size, count)
            history.append((length, bundle_size, reachable))
            reachable |= reachable << length * bundle_size & capacity_mask
            count = count - bundle_size
            bundle_size = 2 * bundle_size

    selected, total = {}, reachable.bit_length() - 1
    for length, bundle_size, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            selected[length] = selected.get(length, 0) + bundle_size
            total -= length * bundle_size
    return selected


def _compute_pattern_runs(
    length_counts: Mapping[int, int], capacity: int
) -> list[dict[str, int]]:
    """Return the run of row numbers for each length and pattern, with pieces numbered from 1 in length order."""
    allocations, first_sequence = [], 0
    for pattern, repeats in minimum_slack_patterns(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            allocations.append((length, first_sequence, count, offset, repeats))
            offset += length * count
        first_sequence += repeats

    runs, row_number = [], 1
    for _, sequence_id, count, offset, repeats in sorted(allocations):
        runs.append(
            {
                "first_number": row_number,
                "first_sequence": sequence_id,
                "per_sequence": count,
                "first_offset": offset,
            }
        )
        row_number += count * repeats
    return runs
