"""Document keys for data with unreliable ids, and filtering by per-document keep/drop decisions.

A document is a distinct (id, text) pair, with null text treated as empty. Rows with the same id and text
are one document, an id with two different texts is two documents, and null is a valid id.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, to_json, xxhash64

from platewatch.operators.joins import broadcast_if_small
from platewatch.storage.workspace import materialize


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a struct join key that is equal for all rows of a document, even if its `id` is null."""
    return struct(
        col(id_col).alias("id"), xxhash64(text_or_empty(text_col)).alias("version")
    )


def filter_kept_documents(
    docs_df: DataFrame, decisions_df: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return one row of `docs_df` for each `document` marked as `kept` in `decisions_df`.

    `n_rows` is each document's input row count. Only the keys of dropped or duplicated documents are joined,
    so the texts are filtered without a shuffle as long as those keys are small enough to broadcast.
    """
    flagged_df = materialize(
        decisions_df.filter(~col("kept") | (col("n_rows") > 1)).select(
            "document", "kept"
        )
    )
    keyed_df = docs_df.select(
        document_key(id_col, text_col).alias("document"), struct("*").alias("row")
    )
    result_df = keyed_df.join(
        broadcast_if_small(flagged_df.select("document")), "document", "left_anti"
    )
    duplicate_keys_df = flagged_df.filter("kept").select("document")
    if not duplicate_keys_df.isEmpty():
        duplicates_df = keyed_df.join(
            broadcast_if_small(duplicate_keys_df), "document", "left_semi"
        )
        deduplicated_df = duplicates_df.groupBy("document").agg(
            min_by("row", xxhash64(to_json("row"))).alias("row")
        )
        result_df = result_df.unionByName(deduplicated_df)
    return result_df.select("row.*")
