"""Vectorized byte-pair encoding (BPE) for batches of texts.

Words repeat within a corpus, so texts are first split into chunks at boundaries that no token can span,
and each distinct chunk in a batch is encoded once. The chunks' pre-tokens are concatenated into one ragged
array. Each iteration merges the lowest-ranked pair of every pre-token simultaneously, and removes
pre-tokens with no mergeable pairs from the active set.
"""

import json
import re
import string
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from platewatch.errors import SettingsError
from platewatch.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    take_sequences,
    segment_sum,
    to_binary,
)

# Terminates each pre-token and never appears in a merge pair. Also marks symbols consumed by a merge.
_END_SENTINEL = 2**31 - 1
_NO_RANK, _STALE_RANK = 2**32 - 1, 2**32 - 2
_CHUNKS_PER_BLOCK = 20_000
_EMPTY_BPE_MODEL = {"type": "BPE", "vocab": {}, "merges": []}

# Unicode whitespace characters, which tokenizer split patterns match in runs.
_WHITESPACE_CODE_POINTS = [
    *range(0x9, 0xE),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]

# A chunk matching this pattern is a single pre-token under both known pre-tokenization pipelines.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"
_LOWER_CASE_STEPS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
_VERBATIM_STEPS = [
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": True,
    }
]

# Vocabulary files map printable Latin-1 bytes to themselves, and all other bytes to U+0100 onwards.
_UNPRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_CODE_POINT_TO_BYTE = {
    0x100 + index: byte for index, byte in enumerate(_UNPRINTABLE_BYTES)
}


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: token id pairs in rank order, and the merged token id for each pair."""

    pairs: pd.Index
    results: np.ndarray

    def apply(self, symbols: np.ndarray, lengths: np.ndarray) -> None:
        """Merge in place until no mergeable pairs remain. Each sequence must end with `_END_SENTINEL`."""
        positions = np.arange(len(symbols))
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        while len(lengths):
            starts = lengths_to_offsets(lengths)[:-1]
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            is_active = min_ranks != _NO_RANK
            merge_idx = _drop_overlapping_merges(
                np.flatnonzero(is_active & (ranks == min_ranks))
            )
            symbols[positions[merge_idx]] = self.results[ranks[merge_idx]]
            symbols[positions[merge_idx + 1]] = _END_SENTINEL
            ranks[merge_idx], is_active[merge_idx + 1] = _STALE_RANK, False

            lengths = np.add.reduceat(is_active, starts)
            active_idx = np.flatnonzero(is_active)
            positions = positions[active_idx]
            ranks = ranks[active_idx]
            lengths = lengths[lengths > 0]
            stale_idx = np.flatnonzero(ranks == _STALE_RANK)
            changed_idx = np.concatenate([stale_idx - 1, stale_idx])
            ranks[changed_idx] = self._ranks(
                symbols[positions[changed_idx]], symbols[positions[changed_idx + 1]]
            )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Look up the merge rank of each pair. A missing pair gives -1, which wraps around to `_NO_RANK`."""
        return self.pairs.get_indexer(_pair_key(left, right)).astype(np.uint32)


@dataclass(frozen=True)
class BytePairEncoder:
    """BPE encoder that matches `tokenizers` ids, without adding special tokens. Create one with `load_encoder`.

    A special token's string within a text is encoded as that single token, matching the library's default.
    """

    merges: MergeTable
    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    special_ids: dict[str, int]
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer
    # Converts plain words to pre-tokens. None if the split rule is unknown, in which case texts are not chunked.
    plain_pre_tokens: Callable[[pa.StringArray], pa.StringArray] | None

    def count(self, texts: pa.BinaryArray) -> np.ndarray:
        """Return the token count of each text."""
        _, lengths, chunk_idx, chunks_per_text = self._encode_chunks(texts)
        return segment_sum(lengths[chunk_idx], chunks_per_text)

    def encode(self, texts: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        ids, lengths, chunk_idx, chunks_per_text = self._encode_chunks(texts)
        ids, lengths = take_sequences(ids, lengths, chunk_idx)
        return ids, segment_sum(lengths, chunks_per_text)

    def _encode_chunks(self, texts: pa.BinaryArray) -> tuple[np.ndarray, ...]:
        """Return the distinct chunks' token ids and lengths, followed by each text's chunk indices and count."""
        data, sizes = from_binary(texts)
        is_boundary = (
            self._safe_cuts(data)
            if self.plain_pre_tokens
            else np.zeros(len(data) + 1, bool)
        )
        is_boundary[lengths_to_offsets(sizes)] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary(data, np.diff(boundaries)).dictionary_encode()
        unique_chunks = chunks.dictionary.view(pa.string())
        starts = range(0, len(unique_chunks) + 1, _CHUNKS_PER_BLOCK)
        ids, lengths = zip(
            *(
                self._encode_block(unique_chunks[start : start + _CHUNKS_PER_BLOCK])
                for start in starts
            )
        )
        chunks_per_text = np.diff(
            np.searchsorted(boundaries, lengths_to_offsets(sizes))
        )
        return (
            np.concatenate(ids),
            np.concatenate(lengths),
            chunks.indices.to_numpy(),
            chunks_per_text,
        )

    def _safe_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of guaranteed token boundaries, with one entry per byte plus one for the end offset.

        A token always starts at punctuation after an ASCII letter, where whitespace begins, and after a lone newline.
        """
        raw = data.tobytes()
        special_bytes = set("".join(self.special_ids).encode())
        spaces = [chr(code_point).encode() for code_point in _WHITESPACE_CODE_POINTS]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _byte_membership_mask(
            raw[1:], set(string.punctuation.encode()) - special_bytes
        )
        is_boundary[1:-1] &= _byte_membership_mask(
            raw[:-1], set(string.ascii_letters.encode())
        )

        ends_space = _byte_membership_mask(
            raw[:-2], {space[-2] for space in spaces if len(space) > 1}
        )
        ends_space = ends_space & _byte_membership_mask(
            raw[1:-1], {space[-1] for space in spaces}
        )
        ends_space |= _byte_membership_mask(raw[1:-1], set(string.whitespace.encode()))
        begins_space = (
            _byte_membership_mask(
                raw[2:], set(string.whitespace.encode()) - special_bytes
            )
            & ~ends_space
        )
        is_boundary[2:-1] |= begins_space
        is_boundary[3:-1] |= (
            begins_space[:-1]
            & (data[2:-1] == ord("\n"))
            & ~_byte_membership_mask(raw[3:], {s[0] for s in spaces})
        )
        return is_boundary

    def _encode_block(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        is_plain = np.zeros(len(chunks), bool)
        plain_tokens = chunks[:0]
        if self.plain_pre_tokens:
            is_plain = pc.match_substring_regex(chunks, _PLAIN_WORD_PATTERN).to_numpy(
                zero_copy_only=False
            )
            plain_tokens = self.plain_pre_tokens(chunks.filter(is_plain))
        pre_tokenized = self._pre_tokens(chunks.filter(~is_plain))
        other_tokens = [token for tokens in pre_tokenized for token in tokens]
        other_bytes = pa.array(
            [b"?" if isinstance(token, int) else token for token in other_tokens],
            pa.binary(),
        )
        terminated = pc.binary_join_element_wise(
            pa.concat_arrays([plain_tokens.view(pa.binary()), other_bytes]), b"", b" "
        )

        data, lengths = from_binary(terminated)
        ends = lengths_to_offsets(lengths)[1:]
        symbols = self.byte_ids[data]
        symbols[ends - 2], symbols[ends - 1] = (
            self.last_byte_ids[data[ends - 2]],
            _END_SENTINEL,
        )
        for index, token in enumerate(other_tokens, len(plain_tokens)):
            if isinstance(token, int):
                symbols[ends[index] - 2] = token
        self.merges.apply(symbols, lengths)

        is_token = symbols != _END_SENTINEL
        pre_tokens_per_chunk = np.array(
            [1] * len(plain_tokens) + [len(tokens) for tokens in pre_tokenized],
            np.int64,
        )
        token_counts = segment_sum(segment_sum(is_token, lengths), pre_tokens_per_chunk)
        chunk_positions = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_tokens) + np.cumsum(~is_plain)
            )
            - 1
        )
        return take_sequences(symbols[is_token], token_counts, chunk_positions)

    def _pre_tokens(self, chunks: pa.StringArray) -> list[list[bytes | int]]:
        """Pre-tokenize each chunk with the tokenizer file's rules, returning special tokens as their ids."""
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        special_regex = re.compile(f"({special_pattern or '(?!)'})")

        def pre_tokenize(part: str) -> list[bytes | int]:
            if part in self.special_ids:
                return [self.special_ids[part]]
            normalized = (
                self.normalizer.normalize_str(part) if self.normalizer else part
            )
            tokens = self.pre_tokenizer.pre_tokenize_str(normalized)
            return [
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                for token, _ in tokens
            ]

        texts = (
            chunk.decode(errors="replace")
            for chunk in chunks.view(pa.binary()).to_pylist()
        )
        return [
            [
                token
                for part in special_regex.split(text)
                for token in pre_tokenize(part)
            ]
            for text in texts
        ]


def load_encoder(path: str) -> BytePairEncoder:
    """Read a byte-level BPE vocabulary in the JSON format of `tokenizers`. Executors need not see the file."""
    config = json.loads(Path(path).read_bytes())
    model = config["model"]
    added_tokens = config["added_tokens"]
    steps = _get_stage_steps(config["normalizer"], "normalizers") + _get_stage_steps(
        config["pre_tokenizer"], "pretokenizers"
    )
    options = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    options += [
        token[name]
        for token in added_tokens
        for name in ("single_word", "lstrip", "rstrip", "normalized")
    ]
    if (
        "merges" not in model
        or not steps
        or steps[-1]["type"] != "ByteLevel"
        or any(options)
    ):
        raise SettingsError(f"{path} is not a plain byte-level BPE vocabulary.")

    # Only the library's normalizer and pre-tokenizer are needed, so skip loading the vocabulary into it.
    tokenizer = Tokenizer.from_str(
        json.dumps(config | {"model": _EMPTY_BPE_MODEL, "added_tokens": []})
    )
    vocab = model["vocab"]
    pairs = (
        pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]
    )
    merge_rules = np.fromiter(
        ((vocab[a], vocab[b], vocab[a + b]) for a, b in pairs), (np.int32, 3)
    )
    left, right, merged_ids = np.ascontiguousarray(merge_rules.T)
    ranks = np.arange(len(merged_ids))
    creation_ranks = np.full(max(vocab.values()) + 1, -1)
    np.maximum.at(creation_ranks, merged_ids, ranks)
    if (np.maximum(creation_ranks[left], creation_ranks[right]) >= ranks).any():
        raise SettingsError(
            f"In {path}, a merge ranks before one that makes its parts."
        )

    byte_to_code_point = {
        byte: code_point for code_point, byte in _CODE_POINT_TO_BYTE.items()
    }
    alphabet = [chr(byte_to_code_point.get(byte, byte)) for byte in range(256)]
    return BytePairEncoder(
        MergeTable(pd.Index(_pair_key(left, right)), merged_ids),
        byte_ids=np.array([vocab[char] for char in alphabet], np.int32),
        last_byte_ids=np.array(
            [
                vocab[char + (model.get("end_of_word_suffix") or "")]
                for char in alphabet
            ],
            np.int32,
        ),
        special_ids={token["content"]: token["id"] for token in added_tokens},
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
        plain_pre_tokens=(
            _normalize_verbatim
            if steps == _VERBATIM_STEPS
            else _lstrip_and_lowercase if steps == _LOWER_CASE_STEPS else None
        ),
    )


def _get_stage_steps(stage: dict | None, steps_key: str) -> list[dict]:
    return stage.get(steps_key, [stage]) if stage else []


def _normalize_verbatim(words: pa.StringArray) -> pa.StringArray:
    return words


def _lstrip_and_lowercase(words: pa.StringArray) -> pa.StringArray:
    return pc.utf8_lower(pc.ascii_ltrim_whitespace(words))


def _byte_membership_mask(raw: bytes, byte_values: set[int]) -> np.ndarray:
    return np.frombuffer(
        raw.translate(bytes(byte in byte_values for byte in range(256))), bool
    )


def _pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * 0x9E3779B1 + right


def _drop_overlapping_merges(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so only the first two of three equal symbols merge."""
    is_consecutive = np.diff(positions, prepend=-2) == 1
    if not is_consecutive.any():
        return positions
    run_starts = np.maximum.accumulate(np.where(is_consecutive, 0, positions))
    return positions[(positions - run_starts) % 2 == 0]
