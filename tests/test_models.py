"""Test models against closed-form solutions where available, and on held-out data otherwise."""

import itertools
import random
from collections import Counter
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, sequence, when, zeroifnull

from platewatch.definitions import expand_sql_references
from platewatch.models import queries
from platewatch.models.effects import fit_additive
from platewatch.models.forecast import forecast_borough_scores
from platewatch.models.risk import predict_next_visit_risk
from platewatch.models.segments import FEATURE_COLUMNS, segment_restaurants
from platewatch.models.text import predict_critical_flags, predict_cuisines
from platewatch.models.topics import compute_cuisine_topics
from platewatch.plans.cleaning import clean
from platewatch.plans.gold import StarSchema
from platewatch.schema import VISIT_KEY
from tests.builders import citations, make_df
from tests.compare import assert_same_rows, connect, collect_rows


def _fetch(data_dir: str, sql: str) -> list[tuple]:
    return connect(data_dir).sql(expand_sql_references(sql)).fetchall()


def _to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def _fit_reference_ridge(
    examples: list[list], labels: np.ndarray, penalty: float
) -> list[tuple]:
    """Solve ridge regression in closed form and return (term, example count, coefficient) tuples."""
    terms = sorted({term for example in examples for term in example})
    design = np.array(
        [[term in example for term in terms] for example in map(set, examples)], float
    )
    coefficients = np.linalg.solve(
        design.T @ design + penalty * np.eye(len(terms)), design.T @ labels
    )
    return list(
        zip(terms, design.sum(axis=0).astype(int).tolist(), coefficients.tolist())
    )


def test_area_and_cuisine_effects_match_reference_ridge(setting):
    sql = "SELECT nta, cuisine_description, score FROM ${scored_visits} JOIN ${dim_restaurant} USING (camis)"
    visits = [row for row in _fetch(setting[1], sql) if None not in row]
    scores = np.array([score for _, _, score in visits])
    reference = _fit_reference_ridge(
        [[("nta", nta), ("cuisine", cuisine)] for nta, cuisine, _ in visits],
        scores - scores.mean(),
        10,
    )
    expected = [
        (*term, count, effect + float(scores.mean()))
        for term, count, effect in reference
    ]
    assert_same_rows(queries.adjusted_area_cuisine_effects(*setting), expected)


def test_violation_point_weights_match_reference_ridge(setting):
    visits = _fetch(
        setting[1],
        """SELECT list_distinct(list(violation_code)), min(score) FROM ${visit_rows}
           GROUP BY camis, inspection_date, inspection_type HAVING count(DISTINCT score) = 1""",
    )
    expected = _fit_reference_ridge(
        [codes for codes, _ in visits], np.array([score for _, score in visits]), 1
    )
    assert_same_rows(queries.violation_point_weights(*setting), expected)


def test_additive_fit_retains_constant_feature(spark):
    assert_same_rows(
        fit_additive(make_df(spark, terms=[["a"]], label=[8.0], weight=[3]), penalty=1),
        [("a", 3, 6.0)],
    )
    assert_same_rows(
        fit_additive(make_df(spark, terms=[["a"]], label=[0.0], weight=[3]), penalty=1),
        [("a", 3, 0.0)],
    )


def test_additive_fit_is_accurate_with_many_features(spark):
    pairs = range(2500)
    terms = [[f"a{pair}", f"b{pair}"] for pair in pairs]
    train_df = make_df(
        spark,
        terms=terms,
        label=[float(pair % 50) for pair in pairs],
        weight=[1 + p % 7 for p in pairs],
    )
    expected = [
        (term, 1 + p % 7, (p % 50) * (1 + p % 7) / (3 + 2 * (p % 7)))
        for p in pairs
        for term in terms[p]
    ]
    assert_same_rows(fit_additive(train_df, penalty=1), expected, tolerance=1e-6)


def test_predicts_risk_for_all_held_out_visits_with_history(spark, sample_dir):
    predictions_df = queries.next_visit_risk(spark, sample_dir)
    sql = """SELECT camis, inspection_date, inspection_type, score >= 28 FROM ${scored_visits}
             QUALIFY inspection_date >= '2024-07-01'
                 AND inspection_date::DATE > min(inspection_date::DATE) OVER (PARTITION BY camis)"""
    assert_same_rows(predictions_df.drop("risk"), _fetch(sample_dir, sql))
    result = _to_pandas(predictions_df)
    positive_risks = result.risk[result.is_bad].to_numpy()
    negative_risks = result.risk[~result.is_bad].to_numpy()
    roc_auc = np.greater.outer(positive_risks, negative_risks).mean()
    assert roc_auc >= 0.63 and abs(result.risk.mean() - result.is_bad.mean()) <= 0.06


def test_risk_model_has_no_target_leakage(strained, awkward_dir):
    star = StarSchema.of_snapshot(strained, awkward_dir)
    is_last_day = expr(
        "to_date(inspection_date) = max(to_date(inspection_date)) OVER (PARTITION BY camis)"
    )
    score_offset = when(
        is_last_day
        & expr("year(inspection_date) * 100 + month(inspection_date) >= 202407"),
        99,
    )
    perturbed_df = star.visits.withColumn(
        "score", col("score") + zeroifnull(score_offset)
    )
    risk_dfs = [
        predict_next_visit_risk(df, star.dim_restaurant).select(*VISIT_KEY, "risk")
        for df in (star.visits, perturbed_df)
    ]
    assert_same_rows(risk_dfs[0], collect_rows(risk_dfs[1]))


def test_predicts_critical_flags_from_text(spark, sample_dir):
    predictions_df = queries.critical_flag_from_text(spark, sample_dir)
    sql = """SELECT row_seq, critical_flag FROM ${silver_build} WHERE violation_description IS NOT NULL
             AND (critical_flag IN ('Critical', 'Not Critical') AND inspection_date < '2024-07-01') IS NOT TRUE"""
    assert_same_rows(predictions_df.drop("predicted_flag"), _fetch(sample_dir, sql))
    labelled = _to_pandas(predictions_df).query(
        "critical_flag in ('Critical', 'Not Critical')"
    )
    assert (labelled.critical_flag == labelled.predicted_flag).mean() >= 0.95


def test_flag_prediction_uses_full_text_and_is_case_insensitive(spark):
    labelled = [
        ("live mice seen", "Critical"),
        ("dim light seen", "Not Critical"),
        ("dim hall", "Not Critical"),
    ] * 5
    texts = ["LIVE \t MICE", "so " * 20_000 + "live mice", "Dim  Light", "?"]
    rows = [
        {"violation_description": text, "critical_flag": flag}
        for text, flag in labelled + [(t, None) for t in texts]
    ]
    predictions = sorted(
        collect_rows(predict_critical_flags(clean(citations(spark, *rows))))
    )
    assert [row[2] for row in predictions] == [
        "Critical",
        "Critical",
        "Not Critical",
        "Not Critical",
    ]


def test_predicts_cuisines_from_names(spark, sample_dir):
    predictions_df = queries.cuisine_from_name(spark, sample_dir)
    sql = """SELECT camis, cuisine_description FROM ${dim_restaurant}
             WHERE dba IS NOT NULL AND (camis[-1] IN ('0', '5') OR cuisine_description IS NULL)"""
    assert_same_rows(
        predictions_df.dropna(subset="predicted_cuisine").drop("predicted_cuisine"),
        _fetch(sample_dir, sql),
    )
    held_out = _to_pandas(predictions_df).dropna()
    assert (held_out.cuisine_description == held_out.predicted_cuisine).mean() >= 0.55


def test_unseen_name_falls_back_to_most_common_cuisine(spark):
    cuisines = ["Pizza", "Pizza", "Thai"]
    train_df = make_df(
        spark,
        camis=list("123"),
        dba=["Al's Slice", "Slice Co", "Wok Co"],
        cuisine_description=cuisines,
    )
    test_df = make_df(spark, camis=list("456"), dba=["THE WOK", "Unheard Of", "!!"])
    assert [
        row[2] for row in sorted(collect_rows(predict_cuisines(train_df, test_df)))
    ] == ["Thai", "Pizza", "Pizza"]
    assert [
        row[2] for row in collect_rows(predict_cuisines(train_df.limit(0), test_df))
    ] == [None] * 3


def test_segments_have_low_inertia_and_are_numbered_by_score(spark, sample_dir):
    segments_df = queries.restaurant_segments(spark, sample_dir)
    sql = """SELECT camis, avg(score), max(score), avg((critical_violation_count > 0)::INT) FROM ${scored_visits}
             GROUP BY camis HAVING count(*) >= 3"""
    assert_same_rows(segments_df.drop("segment"), _fetch(sample_dir, sql))
    result = _to_pandas(segments_df)
    features = result[list(FEATURE_COLUMNS)]
    standardised = (features - features.mean()) / features.std(ddof=0)
    residuals = standardised - standardised.groupby(result.segment).transform("mean")
    assert (residuals**2).to_numpy().sum() <= 0.28 * (standardised**2).to_numpy().sum()
    assert result.groupby("segment").avg_score.mean().sort_values().index.tolist() == [
        1,
        2,
        3,
        4,
        5,
    ]


def test_restaurants_with_identical_features_share_a_segment(spark):
    visits_df = make_df(
        spark, camis=list("aaabbb"), score=[1, 1, 2] * 2, has_critical=[True] * 6
    )
    assert_same_rows(
        segment_restaurants(visits_df).select("camis", "segment"), [("a", 1), ("b", 1)]
    )


def test_forecast_outperforms_prior_year_mean(spark, large_dir):
    sql = """SELECT boro, avg(score) FROM ${enriched_visits}
             WHERE inspection_date >= '2023-07-01' AND inspection_date < '2024-07-01' GROUP BY boro"""
    result = _to_pandas(queries.borough_score_forecast(spark, large_dir))
    baseline = result.boro.map(dict(_fetch(large_dir, sql)))
    assert len(result) == 30
    assert (result.forecast_score - result.avg_score).abs().mean() <= 0.85 * (
        baseline - result.avg_score
    ).abs().mean()


def test_forecast_horizon_is_excluded_from_training(spark):
    dates = [datetime(1024, 1, 1), datetime(2024, 8, 1), datetime(2024, 8, 1)]
    visits_df = make_df(
        spark, camis=list("112"), inspection_date=dates, score=[10, 90, 90]
    )
    forecast_df = forecast_borough_scores(
        visits_df, make_df(spark, camis=list("12"), boro=["BRONX", "QUEENS"]), months=2
    )
    assert_same_rows(
        forecast_df.drop("year_month"),
        [("BRONX", 0, None, 10.0), ("BRONX", 1, 90.0, 10.0)],
    )


def test_recovers_synthetic_topics(spark):
    topic_words = {
        "Diner": (["shelf", "bin", "cellar", "rack"], ["gnawed", "infested", "nested"]),
        "Sushi": (
            ["fridge", "freezer", "cooler", "chiller"],
            ["warm", "thawing", "tepid"],
        ),
        "Cafe": (["drain", "sink", "pipe", "trap"], ["leaks", "blocked", "gurgles"]),
    }
    rows = [
        (f"The {subject} {fault}. Fix it this week.", f"{subject}-{fault}", cuisine)
        for cuisine, words in topic_words.items()
        for subject, fault in itertools.product(*words)
    ]
    silver_df = spark.createDataFrame(
        rows + [("Fix it.", None, "Vague")],
        ["violation_description", "violation_code", "cuisine_description"],
    )
    topic_rows = collect_rows(compute_cuisine_topics(silver_df, topics=3))
    dominant_terms = {
        cuisine: set(terms[:7])
        for cuisine, _, terms, _, share in topic_rows
        if share > 0.95
    }
    assert dominant_terms == {
        cuisine: {*subjects, *faults}
        for cuisine, (subjects, faults) in topic_words.items()
    }
    assert [
        share for cuisine, *_, share in topic_rows if cuisine == "Vague"
    ] == pytest.approx([1 / 3] * 3)


def test_recovers_rare_topic_in_large_vocabulary(spark):
    rng = random.Random(5)
    common_words = {
        name: [f"{name}{i}" for i in range(2700)] for name in ("pest", "drain")
    }
    rare_words = ["raw", "fish", "warm", "thawed", "tuna", "salmon", "tepid", "ice"]
    common_rows = [
        (" ".join([word, *rng.sample(vocab[:30], 3)]), name, name)
        for name, vocab in common_words.items()
        for word in vocab
    ]
    rare_rows = [
        (" ".join(words), "fish", "fish")
        for words in itertools.combinations(rare_words, 3)
    ]
    columns = ["violation_description", "violation_code", "cuisine_description"]
    common_df = spark.createDataFrame(common_rows, columns).withColumn(
        "copy", explode(sequence(lit(1), lit(30)))
    )
    topic_rows = collect_rows(
        compute_cuisine_topics(
            common_df.drop("copy").union(spark.createDataFrame(rare_rows, columns)),
            topics=3,
        )
    )
    dominant_terms = {
        cuisine: set(terms)
        for cuisine, _, terms, _, share in topic_rows
        if share > 0.95
    }
    assert dominant_terms["fish"] == set(rare_words) and all(
        dominant_terms[name] <= set(vocab[:30]) for name, vocab in common_words.items()
    )


def test_forecast_weights_old_months_by_actual_age(spark):
    def forecast(first_year: int) -> float:
        dates = [datetime(first_year, 1, 1)] * 500 + [datetime(2024, 1, 1)] * 10
        visits_df = make_df(
            spark,
            camis=["1"] * 510,
            inspection_date=dates,
            score=[90] * 500 + [10] * 10,
        )
        return (
            forecast_borough_scores(
                visits_df, make_df(spark, camis=["1"], boro=["BRONX"]), months=1
            )
            .first()
            .forecast_score
        )

    assert forecast(2017) != pytest.approx(forecast(2018))
    assert forecast(1824) == pytest.approx(10)


def test_topic_citation_counts_sum_to_cuisine_totals(setting):
    sql = "SELECT cuisine_description, count(violation_description) FROM ${silver_build} GROUP BY 1"
    totals = Counter()
    for cuisine, _, _, citation_count, _ in collect_rows(
        queries.violation_topics(*setting)
    ):
        totals[cuisine] += citation_count
    assert totals == pytest.approx(
        {cuisine: n for cuisine, n in _fetch(setting[1], sql) if cuisine and n}
    )
