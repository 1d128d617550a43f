"""Tests for language identification on held-out monolingual and multilingual texts."""

import zlib

import pytest

from platewatch.errors import DataError
from platewatch.llm import queries
from platewatch.llm.languages import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, explain_plan, collect_records, collect_rows
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

SYLLABLES = {
    "aa": "ba ke di lo mu ra se ti no vu ha pe",
    "bb": "sch ung ei ö ch tz ra se",
    "cc": "да не ко ли ми ст",
}


def text(language: str, num_words: int, seed: object = "unseen") -> str:
    return generate_prose(seed, num_words, syllables=SYLLABLES[language])


@pytest.fixture(scope="module")
def model(spark) -> LanguageModel:
    doc_counts = {"aa": 200, "bb": 20, "cc": 5}
    rows = [
        (seed, text(language, 100, seed), language)
        for language, count in doc_counts.items()
        for seed in range(count)
    ]
    return fit_language_model(
        documents(spark, [*rows, (1, "123", "dd"), (2, None, "ee")])
    )


def test_held_out_accuracy_on_sample(spark, sample_dir):
    true_languages = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_dir, "documents")
    }
    rows = collect_records(queries.document_languages(spark, sample_dir))
    assert len(rows) == len(true_languages) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    correct = [
        row["lang_pred"] == true_languages[row["doc_id"]]
        for row in rows
        if row["held_out"]
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_detects_languages_and_proportions_in_multilingual_text(spark, model):
    word_counts = [
        {"bb": 500},
        {"aa": 300, "bb": 900},
        {"aa": 2000, "bb": 600, "cc": 100},
    ]
    segments_by_doc = [
        {language: text(language, count) for language, count in counts.items()}
        for counts in word_counts
    ]
    docs = documents(
        spark, enumerate(" ".join(segments.values()) for segments in segments_by_doc)
    )
    for row in collect_records(identify_languages(docs, model)):
        byte_sizes = {
            language: len(segment.encode())
            for language, segment in segments_by_doc[row["doc_id"]].items()
        }
        expected_shares = {
            language: size / sum(byte_sizes.values())
            for language, size in byte_sizes.items()
        }
        assert {
            entry["lang"]: entry["share"] for entry in row["mixture"]
        } == pytest.approx(expected_shares, abs=0.03)
        assert (
            row["lang_pred"]
            == row["mixture"][0]["lang"]
            == max(expected_shares, key=expected_shares.get)
        )


def test_high_penalty_excludes_short_quotation_from_mixture(spark, model):
    docs = documents(spark, [(1, f"{text('aa', 500)} {text('bb', 20)}")])
    language_counts = [
        len(identify_languages(docs, model, penalty).first().mixture)
        for penalty in (4, 1000)
    ]
    assert language_counts == [2, 1]


def test_handles_edge_case_rows(spark, odd_docs, no_docs, model):
    assert model.languages == ["aa", "bb", "cc"]
    predictions_df = identify_languages(odd_docs, fit_language_model(odd_docs))
    expected = [
        (row[0], *(("aa", 1.0) if (row[1] or "").strip() else ("und", 0.0)))
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(predictions_df.select("doc_id", "lang_pred", "score"), expected)
    assert explain_plan(predictions_df, "simple").count("over_texts") == 1
    short_texts_df = identify_languages(
        documents(spark, enumerate(["12 €🙂!", "д", "ö"])), model
    )
    assert_same_rows(
        short_texts_df.select("doc_id", "lang_pred"), [(0, "und"), (1, "cc"), (2, "bb")]
    )
    assert identify_languages(no_docs, model).isEmpty()
    assert set(
        collect_rows(
            identify_languages(odd_docs, fit_language_model(no_docs)).select(
                "lang_pred"
            )
        )
    ) == {("und",)}


def test_raises_when_max_languages_is_exceeded(odd_docs):
    with pytest.raises(DataError, match="max_languages=1"):
        fit_language_model(odd_docs, lang_col="source", max_languages=1)
