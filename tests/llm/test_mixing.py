"""Tests for source mixing: target weights and the token budget are met without unnecessary repetition."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length, lit

from platewatch.errors import SettingsError
from platewatch.llm import mixing, queries
from platewatch.llm.mixing import MixtureSettings, mix_sources
from tests.compare import assert_same_rows, collect_records, collect_rows

SIZES = np.array([1e4, 1e6, 1e8])
SOURCES = np.array([3.0, 2.0, 1.0])


def weights(exponent: float) -> np.ndarray:
    raw_weights = np.repeat(SIZES, SOURCES.astype(int)) ** exponent
    return raw_weights / raw_weights.sum()


def entropy(exponent: float) -> float:
    return -(weights(exponent) * np.log(weights(exponent))).sum()


@pytest.mark.parametrize("flattening", [0, 0.3, 0.75, 1])
def test_exponent_achieves_target_entropy(flattening):
    exponent = MixtureSettings(flattening, max_epochs=1e9).exponent(SIZES, SOURCES)
    assert entropy(exponent) == pytest.approx(
        (1 - flattening) * entropy(1) + flattening * np.log(6)
    )


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = MixtureSettings(flattening=1, max_epochs=4, budget_factor=2).exponent(
        SIZES, SOURCES
    )
    assert (2 * weights(exponent) / weights(1)).max() == pytest.approx(4)
    with pytest.raises(SettingsError):
        MixtureSettings(max_epochs=1, budget_factor=2)


def test_downsamples_dominant_source_and_upsamples_small_sources_evenly(strained):
    source_expr = "CASE WHEN id < 100 THEN NULL WHEN id < 1000 THEN 'books' ELSE 'web' END AS source"
    docs = strained.range(6000).selectExpr("id", source_expr)
    settings = MixtureSettings(max_epochs=3.5, block_tokens=500)
    mixed_df, repartitioned_df = (
        mix_sources(df, col("id") % 20 + 1, settings)
        for df in (docs, docs.repartition(3))
    )
    samples = collect_records(mixed_df)
    assert_same_rows(
        repartitioned_df.select("row.id", "position"),
        [(sample["row"]["id"], sample["position"]) for sample in samples],
    )

    tokens_by_source = {None: 1050, "books": 9450, "web": 52_500}
    raw_weights = {
        source: tokens ** samples[0]["exponent"]
        for source, tokens in tokens_by_source.items()
    }
    for source, expected_counts in {None: {3, 4}, "books": {1, 2}, "web": {1}}.items():
        source_samples = [
            sample for sample in samples if sample["row"]["source"] == source
        ]
        budget = 63_000 * raw_weights[source] / sum(raw_weights.values())
        assert source_samples[0]["weight"] == pytest.approx(budget / 63_000)
        assert (
            set(Counter(sample["row"]["id"] for sample in source_samples).values())
            == expected_counts
        )
        for fraction in (0.25, 1):
            tokens = sum(
                sample["n_tokens"]
                for sample in source_samples
                if sample["position"] < fraction
            )
            assert tokens == pytest.approx(fraction * budget, abs=11)

    ordered_ids = defaultdict(list)
    for sample in sorted(samples, key=lambda sample: sample["position"]):
        ordered_ids[sample["row"]["source"], sample["epoch"]].append(
            sample["row"]["id"]
        )
    assert sorted(ordered_ids["books", 0]) == list(range(100, 1000))
    assert (
        ordered_ids["books", 1]
        != ordered_ids["books", 0][: len(ordered_ids["books", 1])]
    )


def test_mixes_identical_rows_without_broadcasting_sources(strained, monkeypatch):
    monkeypatch.setattr(mixing, "is_small", lambda sources: False)
    docs = strained.range(1000).selectExpr("if(id < 900, 'web', 'books') AS source")
    mixed_df = mix_sources(
        docs, lit(5), MixtureSettings(flattening=1, max_epochs=9, block_tokens=50)
    )
    assert_same_rows(
        mixed_df.groupBy("row.source").agg(count_distinct("position")),
        [("web", 500), ("books", 500)],
    )


def test_sample_token_shares_match_source_weights(spark, large_dir):
    mixed_df = queries.source_mixture(spark, large_dir)
    source_totals = collect_rows(
        mixed_df.groupBy("source", "weight").agg(F.sum("n_tokens"))
    )
    total_tokens = sum(tokens for *_, tokens in source_totals)
    assert all(
        tokens / total_tokens == pytest.approx(weight, rel=0.05)
        for _, weight, tokens in source_totals
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    token_count = length("text")
    unchanged_df = mix_sources(
        odd_docs, token_count, MixtureSettings(flattening=0)
    ).select("row.*")
    assert unchanged_df.dtypes == odd_docs.dtypes
    assert_same_rows(unchanged_df, collect_rows(odd_docs))
    counts_by_id = dict(
        collect_rows(mix_sources(odd_docs, token_count).groupBy("row.doc_id").count())
    )
    assert (counts_by_id[3], counts_by_id[5]) == (4, 1)
    assert mix_sources(no_docs, token_count).isEmpty()
