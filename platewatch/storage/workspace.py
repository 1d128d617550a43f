"""A shared workspace directory where intermediate results survive executor failures."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from platewatch.errors import SettingsError
from platewatch.session import is_local
from platewatch.storage import files
from platewatch.storage.writers import PARQUET_COMPRESSION

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_workspace_dir(spark: SparkSession) -> str:
    """Return the session's configured workspace directory. Only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    workspace_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not workspace_dir:
        if not is_local(spark):
            raise SettingsError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors can reach."
            )
        workspace_dir = tempfile.mkdtemp(prefix="platewatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(workspace_dir)
    return workspace_dir


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace directory."""
    return files.join(get_workspace_dir(spark), f"{prefix}-{uuid.uuid4().hex}")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the workspace. Use this for results that are reused or must not change."""
    get_workspace_dir(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a large, wide DataFrame as Parquet, which is far smaller than a checkpoint and allows column pruning."""
    spark = df.sparkSession
    staging_path = new_workspace_path(spark, "columns")
    df.write.options(**PARQUET_COMPRESSION).option(
        "parquet.block.size", 16 * 2**20
    ).parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)
