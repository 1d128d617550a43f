"""Tests for exact deduplication: chunk recipes reconstruct their texts and match if and only if the texts do."""

import hashlib

import pytest
from pyspark.sql.functions import col

from platewatch.llm import queries
from platewatch.llm.definitions import EXACT_DUPLICATE_GROUPS_SQL
from platewatch.llm.exact_dedup import (
    ChunkingSettings,
    build_chunk_store,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    connect,
    explain_plan,
    collect_records,
    collect_rows,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_prose

ONE = generate_prose("one", 400)
OTHER = generate_prose("other", 400)
TEXTS = [
    ONE,
    ONE,
    ONE + " ",
    ONE.lower(),
    ONE + OTHER,
    OTHER + ONE,
    ONE + ONE,
    "🙂" * 999,
    "a\r\n." * 99,
    "",
    None,
]


def test_sample_matches_reference_sql(strained, sample_dir):
    groups_df = queries.exact_duplicate_groups(strained, sample_dir)
    assert_matches_sql(groups_df, connect(sample_dir), EXACT_DUPLICATE_GROUPS_SQL)


@pytest.mark.parametrize(
    "chunking",
    [ChunkingSettings(), ChunkingSettings(mean_bytes=100, fingerprint_bits=1)],
)
def test_chunk_store_round_trips_despite_fingerprint_collisions(spark, chunking):
    docs = documents(spark, enumerate(TEXTS))
    store = build_chunk_store(docs, chunking)
    chunks = {
        tuple(row["chunk_id"].values()): row["chunk"]
        for row in collect_records(store.chunks)
    }
    assert len(set(chunks.values())) == len(chunks) == store.chunks.count()
    reconstructed_texts = {
        row["document"]["id"]: "".join(
            chunks[tuple(chunk_id.values())] for chunk_id in row["recipe"]
        )
        for row in collect_records(store.recipes)
    }
    assert reconstructed_texts == {
        doc_id: text or "" for doc_id, text in enumerate(TEXTS)
    }
    assert "Python" not in explain_plan(store.recipes)
    duplicates_df = (
        find_exact_duplicates(docs, chunking)
        .filter("NOT kept")
        .select("doc_id", "keep_id", "group_size")
    )
    assert_same_rows(duplicates_df, [(0, 1, 2), (9, 10, 2)])


def test_insertion_changes_only_adjacent_chunks(spark):
    text = generate_prose("shifted", 20_000)
    chunks_df = documents(spark, [(1, text), (2, "A new start. " + text)]).select(
        ChunkingSettings().chunks(col("text"))
    )
    (original_chunks,), (edited_chunks,) = collect_rows(chunks_df)
    assert 500 < len(text) / len(original_chunks) < 2000
    assert len(set(edited_chunks) - set(original_chunks)) == 1


def test_texts_differing_in_invalid_utf8_are_not_duplicates(spark):
    # Synthetic text with deliberately invalid UTF-8 bytes.
    docs = spark.sql(
        "SELECT doc_id, string(raw) AS text FROM VALUES (1, x'61FF'), (2, x'61FE') AS t(doc_id, raw)"
    )
    assert_same_rows(
        find_exact_duplicates(docs).select("doc_id", "kept"), [(1, True), (2, True)]
    )


def test_handles_edge_case_rows(odd_docs, no_docs):
    digests = [
        hashlib.sha256((row[1] or "").encode()).hexdigest() for row in EDGE_CASE_ROWS
    ]
    singletons = {
        (row[0], row[0], 1, True, digest)
        for row, digest in zip(EDGE_CASE_ROWS[2:], digests[2:])
    }
    assert_same_rows(
        find_exact_duplicates(odd_docs),
        [(1, 2, 2, False, digests[0]), (2, 2, 2, True, digests[0]), *singletons],
    )
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert_same_rows(
        deduplicated_df, {row for row in collect_rows(odd_docs) if row[0] != 1}
    )
    assert (
        find_exact_duplicates(no_docs).isEmpty()
        and drop_exact_duplicates(no_docs).isEmpty()
    )


def test_skewed_group_keeps_largest_non_null_id(strained):
    rows = [(doc_id, ONE if doc_id % 3 else str(doc_id)) for doc_id in range(300)]
    deduplicated_df = drop_exact_duplicates(documents(strained, [*rows, (None, ONE)]))
    assert_same_rows(
        deduplicated_df.select("doc_id"),
        [(doc_id,) for doc_id in [*range(0, 300, 3), 299]],
    )
