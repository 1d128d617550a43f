"""Tests for near-duplicate detection: sketches estimate Jaccard similarity and groups match an all-pairs comparison."""

import itertools
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from platewatch.errors import SettingsError
from platewatch.llm import near_dedup, queries
from platewatch.llm.definitions import NEAR_DUPLICATE_GROUPS_SQL
from platewatch.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    find_near_duplicates,
)
from platewatch.llm.sketching import (
    compute_required_bands,
    compute_shingle_hashes,
    shingle_set,
    compute_similarity_sketches,
)
from tests.compare import assert_matches_sql, assert_same_rows, connect, collect_rows
from tests.llm.corpus import documents, replace_random_words, generate_prose


def reference_shingles(text: str, width: int) -> set[str]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    return {
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def all_pairs_groups(texts: list[str], similarity: SimilaritySettings) -> list[tuple]:
    shingle_sets = [
        reference_shingles(text, similarity.shingle_words) for text in texts
    ]
    groups = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        if (
            groups[i] != groups[j]
            and left
            and 100 * len(left & right) >= similarity.percent * len(left | right)
        ):
            min_group, max_group = sorted((groups[i], groups[j]))
            groups = [min_group if group == max_group else group for group in groups]
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]


@settings(deadline=None)
@given(
    texts=st.lists(st.text("aAé É\n\x0b\x1c\xa0\0", max_size=40), max_size=6),
    width=st.integers(1, 5),
)
def test_hashed_and_exact_shingle_counts_match_reference(texts, width):
    expected_sizes = [len(reference_shingles(text, width)) for text in texts]
    assert (
        compute_shingle_hashes(pa.array(texts, pa.binary()), width)[1].tolist()
        == expected_sizes
    )
    assert [len(shingle_set(text.encode(), width)) for text in texts] == expected_sizes


def test_long_word_hashes_depend_on_every_byte():
    variants = ["a" * position + "b" + "a" * (40 - position) for position in range(41)]
    assert compute_shingle_hashes(pa.array([" ".join(variants * 2)], pa.binary()), 1)[
        1
    ].tolist() == [41]


@pytest.mark.parametrize(("shared", "own"), [(1, 1), (8, 1), (80, 10), (2000, 1000)])
def test_sketches_have_no_empty_bins_and_match_minhash_accuracy(shared, own):
    num_pairs, num_bins = 300, 64
    elements = np.random.default_rng(0).integers(
        0, 2**64, (num_pairs, shared + 2 * own), np.uint64
    )
    sizes = np.full(num_pairs, shared + own)
    left, right = (
        compute_similarity_sketches(subset.ravel(), sizes, num_bins)
        for subset in (elements[:, own:], elements[:, :-own])
    )
    assert left.max() < 2**64 - 1
    jaccard = shared / (shared + 2 * own)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(jaccard, abs=0.012)
    assert estimates.var() < 1.25 * jaccard * (1 - jaccard) / num_bins


def test_band_count_is_derived_from_false_negative_rate():
    assert [
        compute_required_bands(similarity, 6, 1e-6) for similarity in (0.8, 0.85, 1)
    ] == [46, 30, 1]
    with pytest.raises(SettingsError):
        SimilaritySettings(percent=0)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicate_groups(spark, sample_dir),
        connect(sample_dir),
        NEAR_DUPLICATE_GROUPS_SQL,
    )


def test_adversarial_corpus_matches_brute_force_with_few_comparisons(
    strained, monkeypatch
):
    tokens = [f"n{i}" for i in range(22)]
    boundary_texts = [" ".join(tokens), " ".join(tokens[:19]), " ".join(tokens[4:])]
    edit_chain = list(
        itertools.accumulate(
            range(25),
            lambda text, step: replace_random_words(text, step, 2),
            initial=generate_prose("chain", 100),
        )
    )
    dense_cluster = [
        replace_random_words(generate_prose("crowd", 150), f"c{i}", 1 + i % 9)
        for i in range(200)
    ]
    shared_prefix_texts = [
        f"{generate_prose('passage', 80)} {generate_prose(i, 12 + i % 30)}"
        for i in range(200)
    ]
    texts = [
        *boundary_texts,
        *reversed(edit_chain),
        *dense_cluster,
        *shared_prefix_texts,
        *[f"{text} end" for text in shared_prefix_texts[::10]],
    ]
    texts += ["Two words", "two\tWORDS", "two", *[dense_cluster[8]] * 50]
    # Variants of one template; almost every pair falls just below the similarity threshold.
    texts += [
        replace_random_words(generate_prose("form", 200), f"f{i}", 4)
        for i in range(300)
    ]

    comparison_counts = []
    original_confirmed = near_dedup._SimilarityMatcher._confirmed
    monkeypatch.setattr(
        near_dedup._SimilarityMatcher,
        "_confirmed",
        lambda self, pairs: comparison_counts.append(pairs.count())
        or original_confirmed(self, pairs),
    )
    similarity = SimilaritySettings(shingle_words=3, percent=85)
    expected = all_pairs_groups(texts, similarity)
    assert [row[2] for row in expected[:3]] == [0, 0, 2]
    assert_same_rows(
        find_near_duplicates(documents(strained, enumerate(texts)), similarity),
        expected,
    )
    assert sum(comparison_counts) < 10 * len(texts)


def test_handles_edge_case_rows(odd_docs, no_docs):
    shingle_counts = {
        row[:2]: len(reference_shingles(row[1] or "", 5))
        for row in collect_rows(odd_docs)
    }
    assert_same_rows(
        find_near_duplicates(odd_docs),
        [
            (doc_id, count, doc_id, True)
            for (doc_id, _), count in shingle_counts.items()
        ],
    )
    assert find_near_duplicates(no_docs).isEmpty()


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text = generate_prose("group", 200)
    rows = [
        (None, text),
        (4, text),
        (4, text),
        (4, replace_random_words(text, "a", 1)),
        (9, replace_random_words(text, "b", 1)),
    ]
    assert collect_rows(
        drop_near_duplicates(documents(spark, rows)).select("doc_id")
    ) == [(4,)]
