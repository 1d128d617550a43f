"""Incremental refresh of the star schema and its reports from daily batches."""

import uuid
from functools import partial

from pyspark.sql import DataFrame

from platewatch.errors import MissingInputError, SettingsError
from platewatch.incremental.dimensions import (
    IncrementalCuisineDimension,
    IncrementalDateDimension,
    IncrementalRestaurantDimension,
)
from platewatch.incremental.facts import IncrementalFactTable, build_initial_facts
from platewatch.incremental.stored import IncrementalTable
from platewatch.operators.columns import require_columns
from platewatch.operators.partitioning import repartition_if_small
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import StarSchema
from platewatch.plans.lake import Lake
from platewatch.plans.receipts import read_report_rows
from platewatch.plans.reports import build_reports
from platewatch.schema import DATA_COLUMNS
from platewatch.session import run_concurrently
from platewatch.storage import files
from platewatch.storage.writers import write_parquet

_INCREMENTAL_TABLES = {
    "fact_inspections": IncrementalFactTable,
    "dim_restaurant": IncrementalRestaurantDimension,
    "dim_cuisine": IncrementalCuisineDimension,
    "dim_date": IncrementalDateDimension,
}


class IncrementalLake(Lake):
    """A lake whose Gold tables are loaded incrementally. Reporting and publishing work as in `Lake`.

    Each load is staged and marked as pending before any table is modified, and the marker is cleared once
    all four tables are merged. Gold reads fail while a load is pending, so nothing is built from inconsistent
    tables. Only one job may use the lake at a time; other consumers should read the published output.
    """

    def create(self, citations: DataFrame) -> None:
        """Create Gold and the reports from the raw snapshot. Fail if Gold already exists, even partially."""
        if any(
            files.exists(self.spark, self.path(table)) for table in _INCREMENTAL_TABLES
        ):
            raise SettingsError(f"There are Gold tables in {self.root} already")
        star = StarSchema(clean(citations))
        facts, restaurants, cuisines, dates = self._gold().values()
        run_concurrently(
            self.spark,
            lambda: facts.create(build_initial_facts(star)),
            lambda: restaurants.create(citations),
            lambda: cuisines.create(star.dim_cuisine),
            lambda: dates.create(star.dim_date),
        )
        build_reports(self)
        write_parquet(read_report_rows(self), self._first_lines)

    def merge(self, updates: DataFrame) -> None:
        """Merge complete batches of raw updates into all four tables, finishing any interrupted load first.

        Merges are idempotent and support late-arriving batches. A load with missing columns is rejected
        before staging, since it could never complete.
        """
        require_columns(
            updates, ("update_seq", "batch_date", *DATA_COLUMNS), "The load"
        )
        self.finish_load()
        self.require(*_INCREMENTAL_TABLES)
        load_id = uuid.uuid4().hex
        updates.write.parquet(self._in_loads(load_id))
        files.write_text(self.spark, self._in_loads("open"), load_id)
        self.finish_load()

    def finish_load(self) -> None:
        """Apply the pending load, if any, to all tables and clear its marker."""
        if load_path := self._open_load():
            updates = repartition_if_small(
                self.spark.read.parquet(load_path), "update_seq"
            )
            facts, restaurants, cuisines, dates = self._gold().values()
            merge_fns = (
                facts.upsert,
                restaurants.upsert,
                cuisines.add_new,
                dates.add_new,
            )
            run_concurrently(
                self.spark, *[partial(merge_fn, updates) for merge_fn in merge_fns]
            )
            files.write_text(self.spark, self._in_loads("open"), "")

    def compact(self) -> None:
        """Compact each table's accumulated deltas into a single snapshot to speed up reads."""
        run_concurrently(
            self.spark, *[table.compact for table in self._gold().values()]
        )

    def movements(self) -> DataFrame:
        """Return the stored report rows with each label's initial position, average score and inspection count."""
        renames = {
            name: f"previous_{name}"
            for name in ("position", "avg_score", "inspections")
        }
        initial = self.spark.read.parquet(self._first_lines).withColumnsRenamed(renames)
        latest = read_report_rows(self)
        return latest.join(initial, ["report", "label"], "left").select(
            *latest.columns, *renames.values()
        )

    def require(self, *tables: str) -> None:
        super().require(
            *[table for table in tables if table not in _INCREMENTAL_TABLES]
        )
        if _INCREMENTAL_TABLES.keys().isdisjoint(tables):
            return
        if not all(table.exists() for table in self._gold().values()):
            raise MissingInputError(
                f"There is no whole star schema in {self.root}. Create it first."
            )
        if self._open_load():
            raise MissingInputError(
                f"A load into {self.root} was stopped midway. Finish that load first."
            )

    def read(self, table: str) -> DataFrame:
        """Read a table. Merge metadata columns are dropped from Gold tables to match the schema of a full build."""
        if table not in _INCREMENTAL_TABLES:
            return super().read(table)
        self.require(table)
        return (
            self._gold()[table].read().drop("batch_date", "change", "first_update_seq")
        )

    def _gold(self) -> dict[str, IncrementalTable]:
        return {
            table: table_cls(self.spark, self.path(table))
            for table, table_cls in _INCREMENTAL_TABLES.items()
        }

    def _open_load(self) -> str | None:
        """Return the staging path of the pending load, or None.

        A partially written marker matches no load. It is safe to ignore because no table is modified
        until the marker is fully written.
        """
        load_id = files.read_text(self.spark, self._in_loads("open"))
        return (
            self._in_loads(load_id)
            if load_id and files.exists(self.spark, self._in_loads(load_id))
            else None
        )

    def _in_loads(self, name: str) -> str:
        return files.join(self.root, "loads", name)

    @property
    def _first_lines(self) -> str:
        return files.join(self.root, "audit", "first_report_lines")
