"""Publish the Bronze, Silver and Gold layers to storage for downstream consumers."""

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from platewatch.errors import SettingsError
from platewatch.plans.lake import GOLD_TABLES, TABLES, Lake
from platewatch.session import run_concurrently
from platewatch.storage import files
from platewatch.storage.writers import WriteResult, write_csv, write_parquet

LAYERS = ("bronze", "silver", "gold")
PUBLISHED_TABLES = ("raw", "silver", *GOLD_TABLES)

_WRITERS = {"csv": write_csv, "parquet": write_parquet}


@dataclass(frozen=True)
class PublishTarget(Lake):
    """A publish destination. Each layer's location is either a directory name under `root` or a full URI,
    such as an object store container. Credentials must be configured on the cluster."""

    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    def __post_init__(self) -> None:
        if not all(
            (location or "").strip()
            for location in (self.root, self.bronze, self.silver, self.gold)
        ):
            raise SettingsError(
                "Publishing needs a target address and a location for each layer"
            )

    def path(self, table: str) -> str:
        location = {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}[
            TABLES[table].layer
        ]
        return (
            files.join(location, table)
            if "://" in location
            else files.join(self.root, location, table)
        )


def publish(
    lake: Lake, target: PublishTarget, layers: Collection[str] = LAYERS
) -> list[WriteResult]:
    """Overwrite the target's copy of each table in `layers`. Writes run concurrently on the executors.

    Nothing is written unless all source tables are complete. Any failed copy raises an error.
    """
    if unknown_layers := set(layers) - set(LAYERS):
        raise SettingsError(f"There is no layer called {min(unknown_layers)}")
    spark = lake.spark
    tables = [table for table in PUBLISHED_TABLES if TABLES[table].layer in layers]
    lake.require(*tables)
    for table in tables:
        if files.lies_within(spark, lake.path(table), target.path(table)):
            raise SettingsError(
                f"Publishing would overwrite its own source at {lake.path(table)}"
            )

    def copy_table(table: str) -> WriteResult:
        return _WRITERS[TABLES[table].file_format](lake.read(table), target.path(table))

    return run_concurrently(spark, *[partial(copy_table, table) for table in tables])
