"""Test that physical plans use the optimizations needed to scale to large datasets."""

import re

import pytest

from platewatch.catalog import discover_queries
from platewatch.incremental import loads
from platewatch.session import session_settings
from platewatch.sources.tables import read_updates
from tests.compare import explain_plan

QUERIES = discover_queries()

# The JVM interprets methods above this bytecode size instead of JIT-compiling them.
MAX_JIT_METHOD_BYTES = 8000


def scanned_columns(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_reports_prune_unused_columns(spark, tiny_dir):
    visit_columns = {"row_seq", "camis", "inspection_date", "inspection_type", "score"}
    assert (
        scanned_columns(explain_plan(QUERIES["monthly_trend"](spark, tiny_dir)))
        == visit_columns
    )
    plan = explain_plan(QUERIES["borough_summary"](spark, tiny_dir))
    assert scanned_columns(plan) == visit_columns | {"grade", "boro", "record_date"}


def test_silver_slice_prunes_partitions_and_columns(spark, tiny_dir):
    plan = explain_plan(QUERIES["silver_partitioned_slice"](spark, tiny_dir))
    assert re.search(
        r"PartitionFilters: .*inspection_year#\d+ = 2024.*borough#\d+ IN \(MANHATTAN,QUEENS\)",
        plan,
    )
    assert scanned_columns(plan) == {
        "camis",
        "boro",
        "cuisine_description",
        "inspection_date",
        "critical_flag",
    }


def test_incremental_load_filter_is_pushed_down_to_scan(spark, tiny_dir):
    first_load_df, _ = loads.split_by_sequence(read_updates(spark, tiny_dir))
    assert re.search(
        r"PushedFilters: .*LessThanOrEqual\(update_seq", explain_plan(first_load_df)
    )


def test_top_n_limit_is_applied_before_shuffle(spark, tiny_dir):
    assert "TakeOrderedAndProject" in explain_plan(
        QUERIES["worst_restaurants"](spark, tiny_dir)
    )
    grouped_plan = explain_plan(
        QUERIES["worst_per_borough_cuisine"](spark, tiny_dir), "simple"
    )
    assert re.search(r"WindowGroupLimit .* Partial", grouped_plan)


@pytest.mark.parametrize(
    "name",
    [
        "clean_text_fields",
        "fact_inspections",
        "dim_restaurant",
        "enriched_visits",
        "duplicate_groups",
        "export_validate",
    ],
)
def test_full_table_queries_are_distributed_and_jit_compilable(
    strained, tiny_dir, name
):
    plan = explain_plan(QUERIES[name](strained, tiny_dir))
    assert not re.search("Python|SinglePartition|CartesianProduct|NestedLoopJoin", plan)
    with session_settings(strained, {"spark.sql.adaptive.enabled": "false"}):
        generated_code = explain_plan(QUERIES[name](strained, tiny_dir), "codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        <= MAX_JIT_METHOD_BYTES
    )
