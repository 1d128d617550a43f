"""Tests that approximate aggregates stay within their error bounds and lineage identifies the correct source rows."""

from collections import Counter, defaultdict
from pathlib import Path

from platewatch.analytics.queries import (
    approx_restaurants_trailing_year,
    approx_score_quantiles,
)
from platewatch.definitions import expand_sql_references
from platewatch.functions.text import MISSING_TOKENS
from platewatch.plans.lake import GOLD_TABLES, Lake
from platewatch.quality import queries
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, connect, collect_rows


def _is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (max(2, 0.05 * exact) if exact else 0)


def _value_counts(rows: list[dict], column: str) -> Counter:
    return Counter(
        row[column]
        for row in rows
        if row[column] is not None and row[column] not in MISSING_TOKENS
    )


def test_column_cardinality(setting):
    rows = read_rows(setting[1], "citations")
    estimates = collect_rows(queries.approx_column_cardinality(*setting))
    assert len(estimates) == 31
    for column, non_missing_count, approx_distinct in estimates:
        counts = _value_counts(rows, column)
        assert non_missing_count == counts.total() and _is_within_tolerance(
            approx_distinct, len(counts)
        )


def test_frequent_values(setting):
    rows = read_rows(setting[1], "citations")
    expected = [
        (column, value, count)
        for column in queries.HIGH_CARDINALITY_COLUMNS
        for value, count in _value_counts(rows, column).items()
        if 200 * count >= len(rows)
    ]
    assert_same_rows(queries.approx_frequent_values(*setting), expected)


def test_score_quantiles(setting):
    sql = "SELECT cuisine_description, list(score) FROM ${enriched_visits} WHERE score IS NOT NULL GROUP BY 1"
    scores = {
        cuisine: values
        for cuisine, values in connect(setting[1])
        .sql(expand_sql_references(sql))
        .fetchall()
        if cuisine
    }
    by_cuisine = defaultdict(list)
    for cuisine, percentile, visit_count, estimate in sorted(
        collect_rows(approx_score_quantiles(*setting))
    ):
        assert visit_count == len(scores[cuisine]) and estimate in scores[cuisine]
        assert (
            sum(score <= estimate for score in scores[cuisine])
            >= visit_count * (percentile - 1) / 100 - 1
        )
        assert (
            sum(score < estimate for score in scores[cuisine])
            <= visit_count * (percentile + 1) / 100 + 1
        )
        by_cuisine[cuisine].append(estimate)
    assert by_cuisine.keys() == scores.keys()
    assert all(
        len(estimates) == 5 and estimates == sorted(estimates)
        for estimates in by_cuisine.values()
    )


def test_trailing_year_restaurant_counts(setting):
    sql = """
        WITH visits AS (SELECT *, date_trunc('month', inspection_date)::DATE AS month FROM ${enriched_visits})
        SELECT m.boro, m.month, count(*), count(DISTINCT camis),
               count(DISTINCT camis) FILTER (critical_violation_count > 0)
        FROM (SELECT DISTINCT boro, month FROM visits) m
        JOIN visits v ON v.boro = m.boro AND v.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
        GROUP BY 1, 2
    """
    exact_rows = sorted(connect(setting[1]).sql(expand_sql_references(sql)).fetchall())
    for row, exact in zip(
        sorted(collect_rows(approx_restaurants_trailing_year(*setting))),
        exact_rows,
        strict=True,
    ):
        assert (
            row[:3] == exact[:3]
            and _is_within_tolerance(row[3], exact[3])
            and _is_within_tolerance(row[4], exact[4])
        )


def test_lineage(setting):
    lineage_df = queries.visit_lineage(*setting)
    expected = connect(setting[1]).sql(
        expand_sql_references(
            "SELECT * FROM ${silver_row_of} WHERE COLUMNS(*) IS NOT NULL"
        )
    )
    assert_same_rows(lineage_df.drop("source_file", "run_id"), expected.fetchall())
    source_files, run_ids = zip(
        *collect_rows(lineage_df.select("source_file", "run_id").distinct())
    )
    lake = Lake(setting[0], lineage_df.inputFiles()[0].partition("/gold/")[0])
    lake.require(*GOLD_TABLES)
    assert {Path(file).name for file in source_files} <= {
        Path(file).name for file in lake.read("raw").inputFiles()
    }
    assert set(run_ids) == {f"ingest-{lake.finished_at('raw')}"}
