"""Incrementally maintained restaurant, cuisine and date dimensions."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    expr,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from platewatch.functions.rows import row_digest
from platewatch.incremental.stored import IncrementalTable
from platewatch.operators.dimensions import (
    build_date_dimension,
    drop_superseded_duplicates,
)
from platewatch.operators.ordered import add_global_row_number
from platewatch.plans.cleaning import clean
from platewatch.schema import RESTAURANT_ATTRIBUTES
from platewatch.storage.versioned import VersionedTable


class IncrementalRestaurantDimension(IncrementalTable):
    """Restaurant dimension with attribute-level upserts.

    Each value is stored with its recency, so a merge matches a full rebuild without rescanning
    historical rows. `change` is a restaurant's status relative to the initial snapshot:
    'unchanged', 'changed' or 'inserted'.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, ["camis"])

    def create(self, citations: DataFrame) -> None:
        """Create the dimension table from the raw snapshot."""
        restaurants = _get_latest_values_with_recency(
            citations, "row_seq", from_snapshot=True
        )
        self._table.create(
            restaurants.withColumn("first_digest", row_digest(RESTAURANT_ATTRIBUTES))
        )

    def upsert(self, updates: DataFrame) -> None:
        """Upsert raw updates. Nulls never overwrite values, and late-arriving rows never overwrite newer ones."""
        self._table.merge(
            _get_latest_values_with_recency(updates, "update_seq", from_snapshot=False),
            _merge_latest_values,
        )

    def read(self) -> DataFrame:
        change_type = (
            when(isnull("first_digest"), "inserted")
            .when(col("first_digest") == row_digest(RESTAURANT_ATTRIBUTES), "unchanged")
            .otherwise("changed")
        )
        return self._table.read().select(
            "camis", *RESTAURANT_ATTRIBUTES, change_type.alias("change")
        )


class IncrementalCuisineDimension(IncrementalTable):
    """Cuisine dimension with stable surrogate keys. Each new cuisine gets the next available key."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, ["cuisine_id"])

    def create(self, dim_cuisine: DataFrame) -> None:
        self._table.create(
            dim_cuisine.withColumn("first_update_seq", lit(None).cast("bigint"))
        )

    def add_new(self, updates: DataFrame) -> None:
        """Insert new cuisines from raw updates, assigning surrogate keys in order of first occurrence."""
        existing_cuisines = self.read()
        new_cuisines = (
            clean(updates.select("update_seq", "cuisine_description"))
            .dropna()
            .groupBy("cuisine_description")
            .agg(F.min("update_seq").alias("first_update_seq"))
            .join(existing_cuisines, "cuisine_description", "anti")
        )
        max_key = existing_cuisines.select(zeroifnull(F.max("cuisine_id"))).scalar()
        numbered_cuisines = add_global_row_number(
            new_cuisines, ["first_update_seq"], "cuisine_id"
        )
        self._table.put(
            numbered_cuisines.withColumn("cuisine_id", col("cuisine_id") + max_key)
        )

    def read(self) -> DataFrame:
        return self._table.read()


class IncrementalDateDimension(IncrementalTable):
    """Append-only date dimension."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, ["inspection_date"])

    def create(self, dim_date: DataFrame) -> None:
        self._table.create(dim_date)

    def add_new(self, updates: DataFrame) -> None:
        """Insert new inspection timestamps from raw updates."""
        incoming_dates = build_date_dimension(
            clean(updates.select("inspection_date")), "inspection_date"
        )
        self._table.put(incoming_dates.join(self.read(), "inspection_date", "anti"))

    def read(self) -> DataFrame:
        return self._table.read()


def _get_latest_values_with_recency(
    raw: DataFrame, seq_col: str, from_snapshot: bool
) -> DataFrame:
    """Return each restaurant's latest non-null attribute values and their recency.

    Ties are broken in favor of the snapshot, then the lowest sequence number.
    """
    recency = struct(
        "record_date",
        lit(from_snapshot).alias("snapshot"),
        bitwise_not(seq_col).alias("not_seq"),
    )
    df = drop_superseded_duplicates(
        clean(raw), ["camis", *RESTAURANT_ATTRIBUTES], "record_date", [seq_col]
    )
    df = df.dropna(subset="camis").withColumn("recency", recency)
    return df.groupBy("camis").agg(
        *_newest(lambda name: f"if({name} IS NULL, NULL, recency)")
    )


def _merge_latest_values(df: DataFrame) -> DataFrame:
    first_digest = F.max("first_digest").alias("first_digest")
    return df.groupBy("camis").agg(
        *_newest(lambda name: f"{name}_recency"), first_digest
    )


def _newest(get_recency_sql: Callable[[str], str]) -> Iterator[Column]:
    for name in RESTAURANT_ATTRIBUTES:
        yield expr(f"max_by({name}, {get_recency_sql(name)}) AS {name}")
        yield expr(f"max({get_recency_sql(name)}) AS {name}_recency")
