"""Row deduplication. Rows are duplicates if they match on all columns except the ordering columns;
nulls compare equal."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, xxhash64

from platewatch.functions.rows import pack_columns, column, quoted, row_digest
from platewatch.operators.sieve import sieve
from platewatch.storage.workspace import materialize_as_parquet

_HASH_COL = "row hash"


def drop_copies(
    df: DataFrame, order: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate rows, keeping the first in each group by the `order` columns.

    If `keep` is given, only those columns and `order` are returned. The others are still compared, but
    are shuffled as a digest. Duplicates are combined map-side, regardless of how many there are.
    """
    compare_cols = [name for name in df.columns if name not in order]
    output_cols = compare_cols if keep is None else list(keep)
    digest_cols = [name for name in compare_cols if name not in output_cols]
    group_keys = [
        *map(quoted, output_cols),
        *([row_digest(digest_cols)] if digest_cols else []),
    ]
    # Reuse the first order column's name as the alias, since it cannot collide with a compared column.
    deduplicated = df.groupBy(*group_keys).agg(
        F.min(pack_columns(order)).alias(order[0])
    )
    order_expr = quoted(order[0]) if len(order) == 1 else f"{quoted(order[0])}.*"
    return deduplicated.selectExpr(order_expr, *map(quoted, output_cols))


def deduplicate_wide_rows(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Apply `drop_copies` to wide rows, keeping all columns. Eagerly materialises `df` in the shared directory.

    Rows with a unique hash cannot be duplicates, so they skip the shuffle and retain their locality.
    The rest are compared in full, so hash collisions affect only performance, never the result.
    """
    compare_cols = [column(name) for name in df.columns if name not in order]
    return _deduplicate_hashed_rows(
        materialize_as_parquet(
            df.withColumn(_HASH_COL, xxhash64(struct(*compare_cols)))
        ),
        order,
    )


def deduplicate_mostly_unique_rows(
    df: DataFrame, order: Sequence[str], keep: Sequence[str], hash_cols: Sequence[str]
) -> DataFrame:
    """Apply `drop_copies` to stored rows that are mostly unique on `hash_cols`, which must not overlap `order`.

    `hash_cols` are read eagerly. Columns outside `keep` are computed only for duplicate candidates.
    """
    return _deduplicate_hashed_rows(
        df.withColumn(_HASH_COL, xxhash64(*map(column, hash_cols))), order, keep
    )


def split_duplicate_candidates(
    df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split stored rows into possible duplicates on `key_col` and rows known to be unique.

    Only an 8-byte hash is shuffled, so the candidates still need an exact comparison.
    """
    return _split_candidates_by_hash(
        df.withColumn(_HASH_COL, xxhash64(column(key_col)))
    )


def _deduplicate_hashed_rows(
    rows: DataFrame, order: Sequence[str], keep: Sequence[str] | None = None
) -> DataFrame:
    candidates, unique_rows = _split_candidates_by_hash(rows)
    deduplicated = drop_copies(candidates, order, keep)
    return deduplicated.union(unique_rows.select(*map(column, deduplicated.columns)))


def _split_candidates_by_hash(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    duplicate_hashes = rows.groupBy(_HASH_COL).count().filter(col("count") > 1)
    candidates, unique_rows = sieve(rows, duplicate_hashes, _HASH_COL)
    return candidates.drop(_HASH_COL), unique_rows.drop(_HASH_COL)
