"""Test shuffle sizes using Spark's stage metrics. All citations are synthetic."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, md5, when

from platewatch.operators.profiling import distinct_row_count
from platewatch.plans import silver
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import build_gold
from platewatch.quality.audit import visit_lineage
from platewatch.session import session_settings
from platewatch.storage import writers
from platewatch.storage.writers import write_csv, write_parquet
from tests import builders
from tests.compare import assert_same_rows

ROWS = 10_000


def distinct_citations(spark: SparkSession) -> DataFrame:
    """Build a two-partition DataFrame of ROWS citations, each for a different restaurant."""
    row_seq_df = spark.range(ROWS, numPartitions=2).toDF("row_seq")
    citations_df = row_seq_df.crossJoin(
        broadcast(builders.citations(spark, {}).drop("row_seq"))
    )
    return citations_df.withColumn("camis", md5(col("row_seq").cast("string")))


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run the action and return the metrics for each of its Spark stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def measure_shuffle_write_bytes(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    return sum(
        stage.shuffleWriteBytes() for stage in collect_stage_metrics(spark, action)
    )


def test_lineage_shuffles_only_hashes_for_unique_rows(spark, lake):
    citations_df = distinct_citations(spark)
    duplicates_df = citations_df.filter("row_seq < 3").withColumn(
        "row_seq", col("row_seq") + ROWS
    )
    write_csv(citations_df.union(duplicates_df), lake.path("raw"))
    path = lake.path("visit_lineage")
    assert (
        0
        < measure_shuffle_write_bytes(
            spark, lambda: write_parquet(visit_lineage(lake.read("raw"), "run"), path)
        )
        < 20 * ROWS
    )
    expected = [(row_seq, row_seq % ROWS) for row_seq in range(ROWS + 3)]
    assert_same_rows(
        lake.read("visit_lineage").select("row_seq", "silver_row_seq"), expected
    )


def test_distinct_row_count_shuffles_one_digest_per_row(spark):
    numeric_columns = [
        F.hash("id", lit(i)).cast("string").alias(f"n{i}") for i in range(12)
    ]
    df = spark.range(ROWS).select(*numeric_columns)
    counts = []
    assert (
        0
        < measure_shuffle_write_bytes(
            spark, lambda: counts.append(distinct_row_count(df, df.columns))
        )
        < 50 * ROWS
    )
    assert counts == [ROWS]


def test_row_digest_compares_numbers_by_value(spark):
    large_number = "12345678901234567890"
    distinct_rows = [
        ("0", "7"),
        ("7", "0"),
        ("7", None),
        (None, "7"),
        (None, None),
        (large_number, "7"),
        (large_number[:-1] + "1", "7"),
    ]
    equivalent_rows = [
        ("-0.0", " 07"),
        ("0.7e1", None),
        (None, None),
        (large_number + ".0", "+7"),
    ]
    df = builders.make_df(
        spark, **dict(zip(["a.b", "0"], zip(*distinct_rows, *equivalent_rows)))
    )
    assert distinct_row_count(df, df.columns) == len(distinct_rows)


def test_partitioned_silver_write_does_not_shuffle(spark, tmp_path):
    boro = when(col("row_seq") % 2 == 0, "QUEENS").otherwise("BRONX")
    cleaned_df = clean(distinct_citations(spark).withColumn("boro", boro))
    assert (
        measure_shuffle_write_bytes(
            spark, lambda: silver.write_partitioned(cleaned_df, str(tmp_path))
        )
        == 0
    )
    assert sorted(
        partition_dir.name for partition_dir in tmp_path.glob("*=2024/*")
    ) == ["borough=BRONX", "borough=QUEENS"]
    assert spark.read.parquet(str(tmp_path)).count() == ROWS
    assert (
        silver.read_partitions(spark, str(tmp_path), 2024, ["QUEENS"]).count()
        == ROWS // 2
    )


def test_gold_reads_a_large_silver_file_in_small_splits(spark, lake, monkeypatch):
    monkeypatch.setattr(writers, "ROW_GROUP_BYTES", 2**15, raising=False)
    write_parquet(clean(distinct_citations(spark)).coalesce(1), lake.path("silver"))
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        stages = collect_stage_metrics(
            spark,
            lambda: build_gold(lake, tables=("fact_inspections", "dim_restaurant")),
        )
    scans = [stage for stage in stages if stage.inputRecords() == ROWS]
    assert len(scans) == 2 and all(scan.numTasks() > 5 for scan in scans)
    assert (
        lake.read("fact_inspections").count()
        == lake.read("dim_restaurant").count()
        == ROWS
    )
    assert spark.conf.get("spark.sql.files.minPartitionNum", None) is None
