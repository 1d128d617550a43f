"""Tests that the vectorized BPE encoder produces the same token ids and counts as the `tokenizers` library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, normalizers

from platewatch.errors import SettingsError
from platewatch.llm import queries
from platewatch.llm.bpe import BytePairEncoder, load_encoder
from platewatch.llm.queries import (
    COUNTING_VOCABULARY,
    TRAINING_VOCABULARY,
    load_named_encoder,
)
from platewatch.llm.texts import iter_text_slices
from platewatch.llm.token_counts import count_tokens
from tests.brute_force import read_rows
from tests.compare import assert_same_rows, explain_plan
from tests.llm.corpus import EDGE_CASE_ROWS

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0aAz1'.,!<|é×ßİΣ漢🙂\0",
    *map(chr, (0x301, 0x2003, 0x200B, 0x2028, 0x3000)),
    *[
        "'s",
        "'ll",
        "the",
        "aaaa",
        "  ",
        "\n\n",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|endof",
    ],
]


@pytest.fixture(scope="module", params=[COUNTING_VOCABULARY, TRAINING_VOCABULARY])
def pair(request, tokenizers) -> tuple[BytePairEncoder, Tokenizer]:
    return load_named_encoder(request.param), tokenizers[request.param]


def assert_same_ids(
    encoder: BytePairEncoder, tokenizer: Tokenizer, texts: list[str]
) -> None:
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    ids, lengths = encoder.encode(pa.array(texts, pa.binary()))
    assert lengths.tolist() == list(map(len, expected))
    assert ids.tolist() == [token for tokens in expected for token in tokens]


@settings(deadline=None, max_examples=150)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=12
    )
)
def test_ids_match_reference_for_arbitrary_text(pair, texts):
    assert_same_ids(*pair, texts)


def test_ids_match_reference_at_split_boundaries(pair):
    assert_same_ids(
        *pair, [f"so{a}{b}{c}" for a in FRAGMENTS for b in " \n.'" for c in FRAGMENTS]
    )


def test_ids_match_reference_for_latin_letters_and_long_runs(pair):
    latin_texts = [f" a{chr(code_point)}b" for code_point in range(0x80, 0x250)]
    assert_same_ids(
        *pair, [*latin_texts, "a" * 5001, "ab" * 3000, "=" * 999, " " * 777, "\n" * 101]
    )


def test_unknown_split_rule_is_applied_to_whole_texts(tokenizers, tmp_path):
    tokenizer = Tokenizer.from_str(tokenizers[COUNTING_VOCABULARY].to_str())
    tokenizer.normalizer = normalizers.Replace("new york", "NYC")
    tokenizer.save(str(tmp_path / "other.json"))
    assert_same_ids(
        load_encoder(str(tmp_path / "other.json")),
        tokenizer,
        ["in new york, new  york", ""],
    )


def test_rejects_non_bpe_models(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(SettingsError, match="byte-level BPE"):
        load_encoder(str(tmp_path / "words.json"))


def test_slices_preserve_text_boundaries():
    texts = ["a" * 700, None, "b" * 5000, "c", "d" * 900]
    slices = [
        text_slice.to_pylist() for text_slice in iter_text_slices(pa.array(texts), 1000)
    ]
    assert len(slices) > 2 and sum(slices, []) == [
        (text or "").encode() for text in texts
    ]


def expected_counts(tokenizer: Tokenizer, rows: list[tuple], limit: int) -> list[tuple]:
    counts = map(
        len,
        tokenizer.encode_batch(
            [text or "" for _, text in rows], add_special_tokens=False
        ),
    )
    return [
        (doc_id, len((text or "").encode()), count, count > limit)
        for (doc_id, text), count in zip(rows, counts)
    ]


def test_sample_token_counts_match_reference(spark, sample_dir, tokenizers):
    rows = [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]
    expected = expected_counts(tokenizers[COUNTING_VOCABULARY], rows, 1024)
    assert_same_rows(queries.document_token_counts(spark, sample_dir), expected)


def test_counts_each_edge_case_row_without_shuffle(odd_docs, no_docs, tokenizers):
    encoder = load_named_encoder(COUNTING_VOCABULARY)
    counts_df = count_tokens(odd_docs, encoder, limit=3)
    expected = expected_counts(
        tokenizers[COUNTING_VOCABULARY], [row[:2] for row in EDGE_CASE_ROWS], 3
    )
    assert (3, 3, 3, False) in expected
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit"), expected
    )
    assert explain_plan(counts_df, "simple").count(
        "over_texts"
    ) == 1 and "Exchange" not in explain_plan(counts_df)
    assert count_tokens(no_docs, encoder, limit=3).isEmpty()
