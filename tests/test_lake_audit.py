"""Test the audit summary against the SQL definitions of its sections and hand-computed values."""

from collections import Counter
from pathlib import Path

import pytest

from platewatch.definitions import load_sql_definition
from platewatch.errors import DataError, MissingInputError
from platewatch.plans.audit import audit_run
from platewatch.plans.bronze import land_table
from platewatch.plans.gold import build_gold
from platewatch.plans.silver import build_silver
from platewatch.quality.audit import EXCLUSION_REASONS
from platewatch.quality.queries import lake_audit
from platewatch.schema import DATA_COLUMNS
from platewatch.storage.workspace import materialize
from platewatch.storage.writers import write_parquet
from tests import brute_force
from tests.builders import citations, table
from tests.compare import assert_same_rows, collect_rows


def expected_audit(data_dir: str) -> list[tuple]:
    connection = brute_force.connect_with_citations(
        brute_force.downloaded_rows(data_dir)
    )
    connection.register("citation_updates", table("citation_updates", []))

    def fetch_rows(name: str) -> list[tuple]:
        return connection.sql(load_sql_definition(name)).fetchall()

    cleaning_counts = dict(fetch_rows("cleaning_audit"))
    reason_counts = Counter(row[1] for row in fetch_rows("fact_exclusions"))
    silver_columns = dict(
        zip(
            connection.sql(load_sql_definition("silver_build")).columns,
            zip(*fetch_rows("silver_build")),
        )
    )
    del silver_columns["row_seq"]
    has_visit_key = "camis IS NOT NULL AND inspection_date IS NOT NULL AND inspection_type IS NOT NULL"
    sections = {
        "cleaning": cleaning_counts,
        "nulls": {
            name.removeprefix("unknown_"): values.count(None)
            for name, values in silver_columns.items()
        },
        "excluded": {reason: reason_counts[reason] for reason in EXCLUSION_REASONS},
        "keys": {
            name: unmatched
            for name, _, unmatched in fetch_rows("gold_key_checks")
            if not name.startswith("update")
        },
        "lineage": {
            "bronze_rows": len(
                connection.sql(load_sql_definition("cleaned_citations")).filter(
                    has_visit_key
                )
            ),
            "silver_rows": cleaning_counts["bronze_rows"] - reason_counts.total(),
            "visits": len(fetch_rows("fact_inspections")),
        },
    }
    return [
        (section, item, value)
        for section, items in sections.items()
        for item, value in items.items()
    ]


def test_download_audit_matches_reference_sql(setting):
    summary = collect_rows(lake_audit(*setting))
    assert_same_rows([row[:3] for row in summary], expected_audit(setting[1]))
    assert len({row[3] for row in summary}) == 1


def test_snapshot_audit_requires_all_layers_and_leaves_them_unchanged(spark, lake):
    raw_df = citations(
        spark,
        {},
        {"score": "12.0"},
        {"violation_code": "07A"},
        {"inspection_date": "1900-01-01"},
    )
    stages = {
        "ingest": lambda lake: land_table(lake, raw_df.drop("nta")),
        "silver": build_silver,
        "gold": build_gold,
    }
    for stage, build in stages.items():
        with pytest.raises(MissingInputError, match=f"Run the {stage} stage first"):
            audit_run(lake)
        build(lake)
    files_before_audit = {
        path: path.read_bytes() for path in Path(lake.root).rglob("*") if path.is_file()
    }

    summary = collect_rows(audit_run(lake))
    metrics = {(section, item): value for section, item, value, _ in summary}
    assert len(summary) == len(metrics) == 14 + len(DATA_COLUMNS) + 6 + 6 + 3
    assert [metrics["excluded", reason] for reason in EXCLUSION_REASONS] == [
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    assert [metrics["nulls", name] for name in ("camis", "inspection_date", "nta")] == [
        0,
        1,
        3,
    ]
    assert [
        metrics["lineage", item] for item in ("bronze_rows", "silver_rows", "visits")
    ] == [3, 2, 1]
    assert {row[3:] for row in summary} == set(
        collect_rows(lake.read("visit_lineage").select("run_id"))
    )
    assert all(
        path.read_bytes() == content for path, content in files_before_audit.items()
    )

    write_parquet(
        materialize(lake.read("dim_restaurant").filter("camis = 'none'")),
        lake.path("dim_restaurant"),
    )
    with pytest.raises(DataError, match="1 in fact_to_restaurant"):
        audit_run(lake)
