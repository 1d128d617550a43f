"""Primary and foreign key checks for the stored star schema."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, lit, struct, when

from platewatch.errors import DataError
from platewatch.functions.aggregates import sum_or_zero
from platewatch.operators.columns import add_missing_columns
from platewatch.operators.records import union_batches
from platewatch.plans.lake import GOLD_TABLES, Lake
from platewatch.schema import VISIT_KEY
from platewatch.storage.workspace import materialize

UNIQUE_KEYS = (
    ("fact_inspections", VISIT_KEY),
    ("dim_restaurant", ("camis",)),
    ("dim_cuisine", ("cuisine_id",)),
    ("dim_cuisine", ("cuisine_description",)),
    ("dim_date", ("inspection_date",)),
)

# The checks that must always pass. The others are informational: a dimension may have unused members.
FOREIGN_KEYS = ("fact_to_restaurant", "fact_to_date", "restaurant_to_cuisine")


def check_keys(lake: Lake, updates: DataFrame | None = None) -> DataFrame:
    """Check referential integrity between the Gold tables, and from any cleaned `updates` to the dimensions.

    Returns, for each check named A_to_B, how many rows of A were `checked` and how many are `unmatched` in B.
    Raises `DataError` if a Gold key is duplicated or a foreign key has orphan rows.
    """
    gold = {table: lake.read(table) for table in GOLD_TABLES}
    _require_unique_keys(gold)
    fact = gold["fact_inspections"]
    restaurant = add_missing_columns(gold["dim_restaurant"], ["cuisine_description"])
    by_camis = _check_foreign_keys(
        "camis",
        {"fact": fact, "restaurant": restaurant, "update": updates},
        [("fact", "restaurant"), ("restaurant", "fact"), ("update", "restaurant")],
    )
    by_date = _check_foreign_keys(
        "inspection_date",
        {"fact": fact, "date": gold["dim_date"]},
        [("fact", "date"), ("date", "fact")],
    )
    by_cuisine = _check_foreign_keys(
        "cuisine_description",
        {"restaurant": restaurant, "cuisine": gold["dim_cuisine"], "update": updates},
        [("restaurant", "cuisine"), ("cuisine", "restaurant"), ("update", "cuisine")],
    )
    checks = materialize(union_batches([by_camis, by_date, by_cuisine]))
    failures = checks.filter(
        col("check_name").isin(*FOREIGN_KEYS) & (col("unmatched") > 0)
    ).collect()
    if failures:
        raise DataError(
            "Gold has orphans: "
            + ", ".join(f"{row.unmatched} in {row.check_name}" for row in failures)
        )
    return checks


def _require_unique_keys(gold: dict[str, DataFrame]) -> None:
    duplicates = [
        gold[table]
        .groupBy(*key)
        .count()
        .filter(col("count") > 1)
        .select(lit(table).alias("table"))
        for table, key in UNIQUE_KEYS
    ]
    first_duplicate = (
        union_batches(duplicates).agg(F.min("table").alias("table")).first()
    )
    if first_duplicate.table:
        raise DataError(f"A key is repeated in {first_duplicate.table}")


def _check_foreign_keys(
    key: str, tables: dict[str, DataFrame | None], checks: list[tuple[str, str]]
) -> DataFrame:
    """Evaluate all checks without a join, by counting each table's rows per key in one aggregation."""
    tables = {name: table for name, table in tables.items() if table is not None}
    tagged = union_batches(
        table.select(key, lit(name).alias("table")) for name, table in tables.items()
    )
    counts = (
        tagged.dropna()
        .groupBy(key)
        .agg(*[count_if(col("table") == name).alias(name) for name in tables])
    )
    results = [
        struct(
            lit(f"{source}_to_{target}").alias("check_name"),
            sum_or_zero(source).alias("checked"),
            sum_or_zero(when(col(target) == 0, col(source))).alias("unmatched"),
        )
        for source, target in checks
        if source in tables
    ]
    return counts.agg(array(*results).alias("results")).select(inline("results"))
