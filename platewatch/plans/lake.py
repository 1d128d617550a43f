"""Table layout of the data lake. Pipeline stages exchange data only through these tables."""

from dataclasses import dataclass
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from platewatch.errors import MissingInputError, SettingsError
from platewatch.schema import origin_types
from platewatch.sources.csv_tables import read_csv
from platewatch.storage import files
from platewatch.storage.workspace import new_workspace_path


class TableSpec(NamedTuple):
    """A table's layer, its file format, and the stage or job that writes it."""

    layer: str
    file_format: str
    stage: str


GOLD_TABLES = ("fact_inspections", "dim_restaurant", "dim_cuisine", "dim_date")
REPORTS = ("borough_summary", "cuisine_summary", "worst_restaurants", "monthly_trend")
AUDIT_TABLES = (
    "cleaning_audit",
    "null_share",
    "key_checks",
    "excluded_rows",
    "visit_lineage",
)

TABLES = {
    "raw": TableSpec("bronze", "csv", "ingest"),
    "profile_metrics": TableSpec("reports", "csv", "profile"),
    "silver": TableSpec("silver", "parquet", "silver"),
    **{name: TableSpec("gold", "parquet", "gold") for name in GOLD_TABLES},
    **{name: TableSpec("reports", "csv", "expose") for name in REPORTS},
    **{
        name: TableSpec("audit", "parquet", "audit")
        for name in ("cleaning_audit", "null_share", "key_checks")
    },
    "visit_lineage": TableSpec("gold", "parquet", "audit"),
    "excluded_rows": TableSpec("quarantine", "parquet", "audit"),
    "rejected_pulls": TableSpec("quarantine", "parquet", "ingest"),
    "rejected_files": TableSpec("quarantine", "parquet", "ingest"),
    "rejected_exports": TableSpec("quarantine", "parquet", "silver"),
}


@dataclass(frozen=True)
class Lake:
    """The tables stored under `root`, a path or URI on any file system accessible to Spark."""

    spark: SparkSession
    root: str

    def __post_init__(self) -> None:
        if not (self.root or "").strip():
            raise SettingsError("The lake needs a root folder")

    @classmethod
    def fresh(cls, spark: SparkSession) -> Self:
        """Create an empty lake in the shared workspace, for jobs with no configured output location."""
        return cls(spark, new_workspace_path(spark, "lake"))

    def path(self, table: str) -> str:
        return files.join(self.root, TABLES[table].layer, table)

    def finished_at(self, table: str) -> int | None:
        """Return the table's write completion time, or None if it is missing or partially written."""
        return files.finished_at(self.spark, self.path(table))

    def require(self, *tables: str) -> None:
        """Raise `MissingInputError`, naming the stage to run first, if any table is missing or incomplete."""
        for table in tables:
            if self.finished_at(table) is None:
                raise MissingInputError(
                    f"There is no finished table at {self.path(table)}. Run the {TABLES[table].stage} stage first."
                )

    def read(self, table: str) -> DataFrame:
        """Read a stored table. CSV columns are returned as unmodified strings, except for metadata columns."""
        self.require(table)
        if TABLES[table].file_format == "csv":
            df = read_csv(self.spark, self.path(table))
            metadata_types = (
                origin_types(df.columns) if table == "raw" else {"position": "int"}
            )
            casts = {
                name: df[name].cast(dtype)
                for name, dtype in metadata_types.items()
                if name in df.columns
            }
            return df.withColumns(casts) if casts else df
        return self.spark.read.parquet(self.path(table))
