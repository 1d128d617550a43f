"""Tests for the corpus pipeline: the output of each stage, and edge-case rows across all five stages."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from platewatch.operators.joins import BROADCAST_BYTES_SETTING
from platewatch.session import session_settings
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, explain_plan, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    replace_random_words,
    generate_prose,
    with_conflicting_columns,
)


def test_drops_low_quality_and_duplicate_documents_and_keeps_clean_ones(
    spark, sample_dir, tmp_path
):
    texts = {row["doc_id"]: row["text"] for row in read_rows(sample_dir, "documents")}
    labels = read_rows(sample_dir, "labels")
    clean_texts = [
        texts[row["doc_id"]]
        for row in labels
        if row["quality"] and len(texts[row["doc_id"]]) > 2000
    ][:14]
    low_quality_text = next(
        texts[row["doc_id"]] for row in labels if not row["quality"]
    )
    rows = [
        *[(doc_id, text, "en", "web") for doc_id, text in enumerate(clean_texts[:12])],
        (0, clean_texts[0], "en", "web"),
        (20, clean_texts[1], None, "web"),
        (21, replace_random_words(clean_texts[2], "near", 1), "en", "web"),
        (22, low_quality_text, "en", "web"),
        (23, None, "en", "web"),
        (24, "", "en", "web"),
        (25, "\n".join([clean_texts[12], clean_texts[3]] * 100), "en", "web"),
        (None, clean_texts[13], "en", None),
    ]
    docs, id_counts = with_conflicting_columns(documents(spark, rows)), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        input_docs, docs = docs, spark.read.parquet(str(tmp_path / name))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in collect_rows(docs.select("doc_id"))
        )
        if name != "packing":
            assert docs.dtypes == input_docs.dtypes and set(collect_rows(docs)) <= set(
                collect_rows(input_docs)
            )

    assert id_counts["quality"] == Counter([*range(12), 0, 20, 21, 25, None])
    assert id_counts["quality"] - id_counts["exact_dedup"] == Counter([0, 1])
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([21])
    assert id_counts["mixing"][None] == 4
    assert (
        Counter(
            doc_id
            for (doc_id,) in collect_rows(docs.filter("piece = 0").select("doc_id"))
        )
        == id_counts["mixing"]
    )


@pytest.mark.parametrize("name", ["exact_dedup", "near_dedup", "mixing"])
def test_stage_output_is_identical_for_broadcast_and_shuffle_joins(
    strained, tiny_dir, name
):
    text = generate_prose("crowd", 300)
    stage = dict(corpus_pipeline.STAGES)[name]
    duplicates = [
        (
            doc_id,
            text if doc_id % 2 else replace_random_words(text, doc_id, 1),
            "aa",
            "forum",
        )
        for doc_id in range(10, 50)
    ]
    docs = with_conflicting_columns(
        documents(strained, [*EDGE_CASE_ROWS, *duplicates, *duplicates[-1:] * 20])
    )
    broadcast_df = stage(strained, docs, tiny_dir)
    with session_settings(strained, {BROADCAST_BYTES_SETTING: "0"}):
        shuffled_df = stage(strained, docs, tiny_dir)
    assert explain_plan(shuffled_df).count("SortMergeJoin") > explain_plan(
        broadcast_df
    ).count("SortMergeJoin")
    assert_same_rows(shuffled_df, collect_rows(broadcast_df))


def test_empty_corpus_produces_empty_output(spark, tiny_dir, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(Path(tiny_dir, filename))[:0], tmp_path / filename)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.isEmpty()
