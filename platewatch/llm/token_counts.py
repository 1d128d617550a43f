"""How many tokens each document has under a byte-level BPE vocabulary."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, zeroifnull

from platewatch.llm.bpe import BytePairEncoder
from platewatch.llm.texts import text_udf

# BPE merges run once per distinct word in a slice, so larger slices avoid more repeated work.
ENCODING_SLICE_BYTES = 10 * 2**20


def token_count(text: Column | str, encoder: BytePairEncoder) -> Column:
    """Return the number of BPE tokens in the full text, or 0 if it is empty or null."""
    return text_udf(
        lambda texts: pa.array(encoder.count(texts)), "long", ENCODING_SLICE_BYTES
    )(text)


def count_tokens(
    docs: DataFrame, encoder: BytePairEncoder, limit: int, text_col: str = "text"
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` to every row, without a shuffle.

    Texts are never truncated, and null text is treated as empty. Rows are processed independently, so
    duplicates are preserved, nulls in other columns have no effect and empty input gives empty output.
    Existing columns with any of the three names are overwritten.
    """
    sizes = {
        "n_bytes": zeroifnull(octet_length(text_col)).cast("long"),
        "n_tokens": token_count(text_col, encoder),
    }
    return docs.withColumns(sizes).withColumn("over_limit", col("n_tokens") > limit)
