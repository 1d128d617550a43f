"""Tests for the quality and toxicity classifiers: held-out accuracy and architecture-specific behaviour."""

import itertools
import zlib
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from platewatch.llm import quality, queries, toxicity
from platewatch.llm.ragged import to_lists
from platewatch.llm.texts import text_udf
from platewatch.llm.training import sample_labelled_features
from tests.brute_force import read_rows
from tests.builders import make_df
from tests.compare import assert_same_rows, explain_plan, collect_records, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

# (query, label column, number of folds, held-out fold, decision threshold)
QUERIES = [
    (queries.quality_scores, "quality", 4, 2, 0.7),
    (queries.toxicity_scores, "toxic", 5, 0, 0.5),
]


def assign_fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.mark.parametrize(("query", "label", "folds", "fold", "threshold"), QUERIES)
def test_held_out_accuracy_per_class(
    spark, large_dir, query, label, folds, fold, threshold
):
    rows = collect_records(query(spark, large_dir))
    assert len(rows) == len(read_rows(large_dir, "documents"))
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], folds) == fold) for row in rows
    )
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= threshold)
        for row in rows
    )
    true_labels = {row["doc_id"]: row[label] for row in read_rows(large_dir, "labels")}
    for target in (0, 1):
        correct = [
            row["predicted"] == target
            for row in rows
            if row["held_out"] and true_labels.get(row["doc_id"]) == target
        ]
        assert sum(correct) >= 0.9 * len(correct)


@pytest.mark.parametrize(("query", "label", "folds", "fold", "threshold"), QUERIES)
def test_held_out_labels_do_not_leak_into_training(
    spark, tiny_dir, tmp_path, query, label, folds, fold, threshold
):
    labels = read_rows(tiny_dir, "labels")
    flipped_labels = [
        row | {label: row[label] ^ (assign_fold(row["doc_id"], folds) == fold)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(read_rows(tiny_dir, "documents")[::-1]),
        tmp_path / "documents.parquet",
    )
    assert_same_rows(query(spark, str(tmp_path)), collect_rows(query(spark, tiny_dir)))


def test_training_sample_is_capped_and_excludes_invalid_labels(spark):
    def parse_int_features(texts: pa.BinaryArray) -> pa.ListArray:
        return to_lists(
            np.array([int(text) for text in texts.to_pylist()]),
            np.ones(len(texts), int),
        )

    docs = documents(
        spark,
        [
            *[(doc_id, str(doc_id)) for doc_id in range(100)],
            (1, "1"),
            (None, "0"),
            (100, None),
        ],
    )
    doc_ids = [1, 1, 2, 2, 3, 4, None, 100, 777, *range(10, 100)]
    raw_labels = [1, 1, 0, 1, None, 5, 1, 1, 1, *[0] * 90]
    feature_udf = text_udf(parse_int_features, "array<long>")
    features, _, labels = sample_labelled_features(
        docs,
        make_df(spark, id=doc_ids, label=raw_labels),
        feature_udf,
        7,
        "doc_id",
        "text",
    )
    assert features[labels == 1].tolist() == [1]
    assert len(features[labels == 0]) == 7 and features[labels == 0].min() >= 10


def assert_gradients_match_numerical(
    forward: Callable, parameters: dict[str, np.ndarray], labels: np.ndarray
) -> None:
    def compute_loss() -> float:
        return -np.log(np.where(labels, forward().scores, 1 - forward().scores)).mean()

    gradients = forward().gradients(labels)
    base_loss = compute_loss()
    for name, values in parameters.items():
        for index in np.ndindex(values.shape):
            values[index] += 1e-6
            assert (compute_loss() - base_loss) / 1e-6 == pytest.approx(
                gradients[name][index], abs=1e-4
            ), name
            values[index] -= 1e-6


def test_attention_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(9, 5))
    counts = np.array([1, 5, 3])
    labels = np.array([1, 0, 1])
    settings = quality.QualitySettings(encoding_size=4, attention_size=3, steps=0)
    initial_parameters = quality.train_network(
        features, counts, labels, settings
    ).parameters
    parameters = {
        name: rng.normal(size=values.shape)
        for name, values in initial_parameters.items()
    }
    assert_gradients_match_numerical(
        lambda: quality.ForwardPass(parameters, features, counts), parameters, labels
    )


def test_factorization_machine_pairwise_interactions_and_gradients():
    rng = np.random.default_rng(0)
    shapes = {"bias": 1, "weights": 4, "vectors": (4, 3)}
    parameters = {name: rng.normal(size=shape) for name, shape in shapes.items()}
    model = toxicity.ToxicityModel(pd.RangeIndex(4), rng.random(4), parameters)
    feature_indices = np.array([0, 1, 2, 3, 1, 3])
    counts = np.array([4, 0, 2])
    vectors = parameters["vectors"] * model.strengths[:, None]
    interaction_term = sum(
        left @ right for left, right in itertools.combinations(vectors, 2)
    ) / (1 + model.strengths.sum())
    logit = (
        parameters["bias"][0]
        + parameters["weights"] @ model.strengths
        + interaction_term
    )
    assert toxicity.ForwardPass(model, feature_indices, counts).scores[
        0
    ] == pytest.approx(1 / (1 + np.exp(-logit)))
    assert_gradients_match_numerical(
        lambda: toxicity.ForwardPass(model, feature_indices, counts),
        parameters,
        np.array([1, 0, 1]),
    )


def test_attention_detects_spam_passage_at_end_of_long_text(spark):
    # Synthetic spam.
    spam = " BUY!!! NOW$$$" * 40
    rows = [
        (
            doc_id,
            generate_prose(doc_id, 200 + 10 * doc_id) + ("" if doc_id % 2 else spam),
        )
        for doc_id in range(200)
    ]
    labels = make_df(spark, id=list(range(200)), label=[0, 1] * 100)
    model = quality.fit_quality(documents(spark, rows), labels)
    held_out_docs = documents(
        spark,
        [(0, generate_prose("new", 3000) + spam), (1, generate_prose("new", 3000))],
    )
    spam_row, clean_row = collect_records(
        quality.score_quality(held_out_docs, model).orderBy("doc_id")
    )
    assert (spam_row["predicted"], clean_row["predicted"]) == (0, 1)
    assert (
        sum(spam_row["attention"]) == pytest.approx(1, abs=1e-4)
        and sum(spam_row["attention"][-2:]) > 0.5
    )


def test_learning_word_interactions_requires_latent_factors(spark):
    # The groups and insults are fictional. Each insult is toxic for only one of the two groups.
    phrases = ["trolls slimy", "elves pointy", "trolls pointy", "elves slimy"]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_prose(doc_id, 20)} {phrases[doc_id % 4]}")
            for doc_id in range(1200)
        ],
    )
    labels = make_df(spark, id=list(range(1000)), label=[1, 1, 0, 0] * 250)
    accuracies = []
    for factors in (0, 8):
        model = toxicity.fit_toxicity(
            docs, labels, toxicity.ToxicitySettings(factors=factors)
        )
        rows = collect_rows(
            toxicity.score_toxicity(docs.where("doc_id >= 1000"), model).select(
                "doc_id", "predicted"
            )
        )
        accuracies.append(
            np.mean([predicted == (doc_id % 4 < 2) for doc_id, predicted in rows])
        )
    assert accuracies[0] < 0.7 and accuracies[1] > 0.97


def test_passage_features_are_independent_of_batching():
    texts = pa.array(
        [b"  One two", b"", b"two two!\n", b" \n", generate_prose("long", 130).encode()]
    )
    batch_features, counts = quality.extract_passage_features(texts)
    assert counts.tolist() == [1, 0, 1, 0, 3]
    assert np.array_equal(
        batch_features,
        np.vstack(
            [quality.extract_passage_features(texts[i : i + 1])[0] for i in range(5)]
        ),
    )


@pytest.mark.parametrize(
    ("fit", "score"),
    [
        (quality.fit_quality, quality.score_quality),
        (toxicity.fit_toxicity, toxicity.score_toxicity),
    ],
)
def test_handles_edge_case_rows(spark, odd_docs, no_docs, fit, score):
    labels = make_df(spark, id=[1, 2, None, 5, 6, 6, 7], label=[1, 0, 1, None, 1, 1, 0])
    model = fit(odd_docs, labels)
    scored_df = score(odd_docs, model)
    assert_same_rows(
        scored_df.select("doc_id", "text", "lang", "source"), EDGE_CASE_ROWS
    )
    assert explain_plan(scored_df, "simple").count("over_texts") == 1
    scores = dict(collect_rows(scored_df.select("doc_id", "score")))
    assert (
        all(0 <= value <= 1 for value in scores.values())
        and scores[1] == scores[2] == scores[3]
    )
    assert score(no_docs, model).isEmpty()


def test_untrained_models_reject_only_blank_documents(spark, odd_docs, no_docs):
    labels = make_df(spark, id=[1], label=[1])
    filtered_df = quality.drop_low_quality(
        odd_docs, quality.fit_quality(no_docs, labels)
    )
    assert_same_rows(
        filtered_df, [row for row in collect_rows(odd_docs) if row[0] not in (1, 2, 3)]
    )
    scored_df = toxicity.score_toxicity(
        odd_docs, toxicity.fit_toxicity(no_docs, labels)
    )
    assert set(collect_rows(scored_df.select("score", "predicted"))) == {(0.0, 0)}
