"""A single-hash Bloom filter on join keys that avoids shuffling rows which cannot match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from platewatch.functions.rows import column
from platewatch.storage.workspace import materialize

# Maximum number of 64-bit words in the bitmap, which bounds the broadcast size.
SIEVE_WORDS = 2**20

# These names contain a space, so they cannot collide with normalized source column names.
_WORD, _BITS = "sieve word", "sieve bits"


def sieve(
    rows: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into possible matches and definite non-matches against `lookup_df` on `key`.

    `rows` should be materialized and is not shuffled. Possible matches still need an exact check. The false
    positive rate is about 1.5% per million lookup keys, so more keys add work but never affect correctness.
    """
    key_hash = xxhash64(column(key))
    word_index = pmod(key_hash, lit(SIEVE_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), shiftrightunsigned(key_hash, 58).cast("int")
    )
    bitmap = broadcast(
        materialize(
            lookup_df.groupBy(word_index.alias(_WORD)).agg(
                bit_or(bit_mask).alias(_BITS)
            )
        )
    )
    is_bit_set = (word_index == column(_WORD)) & (
        column(_BITS).bitwiseAND(bit_mask) != 0
    )
    return rows.join(bitmap, is_bit_set, "semi"), rows.join(bitmap, is_bit_set, "anti")


def prefiltered_anti_join(rows: DataFrame, right_df: DataFrame, key: str) -> DataFrame:
    """Anti join wide, materialized `rows` that have few matches, avoiding a shuffle for most unmatched rows."""
    candidate_keys, _ = sieve(right_df.select(key), rows, key)
    matched_keys = materialize(candidate_keys.join(rows, key, "semi"))
    candidates_df, unmatched_df = sieve(rows, matched_keys, key)
    return unmatched_df.unionByName(candidates_df.join(matched_keys, key, "anti"))
