"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except
packing return input rows unmodified and pass through any extra columns, regardless of their names.

Long texts are not truncated, and every stage returns an empty table for empty input. Null text is treated
as an empty string. A null id or source is treated as a regular value, and other nulls have no effect.
"""

from pyspark.sql import DataFrame, SparkSession

from platewatch.llm.exact_dedup import drop_exact_duplicates
from platewatch.llm.mixing import mix_sources
from platewatch.llm.near_dedup import drop_near_duplicates
from platewatch.llm.quality import drop_low_quality
from platewatch.llm.queries import (
    build_packing_layout,
    quality_model,
    training_token_count,
)
from platewatch.operators.partitioning import repartition_if_small
from platewatch.sources.tables import table_path
from platewatch.storage import files
from platewatch.storage.workspace import new_workspace_path


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows that have no words or are rejected by the classifier trained on the labels in `data_dir`.

    Rows are scored independently, so duplicates get the same result. Rows exactly at the threshold are kept.
    """
    return drop_low_quality(
        repartition_if_small(docs, "doc_id"), quality_model(spark, data_dir)
    )


def remove_exact_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate by exact text, including empty text, keeping the row with the largest id (nulls last).

    Ties on id and text are broken by a hash of the full row.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster (80% overlap of 5-word shingles).

    Texts with no words are never clustered and are all kept. Other duplicate rows collapse to one, and
    ties on id are broken by hash.
    """
    return drop_near_duplicates(repartition_if_small(docs, "doc_id"))


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token budget.

    Empty text counts as one token. Duplicate rows count as separate documents, and ordering is hash-based.
    """
    return mix_sources(
        repartition_if_small(docs, "doc_id"), training_token_count()
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Upsampled rows are packed once per copy.

    Empty text yields a single one-token chunk. Chunks of equal length are ordered by a hash of their id.
    """
    return build_packing_layout(repartition_if_small(docs, "doc_id"))


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each output in the shared workspace."""
    output_dir = new_workspace_path(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(files.join(output_dir, name))
        docs = spark.read.parquet(files.join(output_dir, name))
    return docs
