"""Vectorized text processing: Arrow UDFs that pass Spark columns to NumPy, and word hashing."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from platewatch.llm.ragged import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    segment_sum,
)

SLICE_BYTES = 2**20

# Per-row overhead added to each text's size, so a slice of many short texts stays within the memory budget.
_BYTES_PER_ROW = 256
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def text_udf(
    kernel: Callable[[pa.BinaryArray], pa.Array],
    result_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `kernel` to whole UTF-8 texts, in slices of about `slice_bytes`.

    Nulls are treated as empty strings. Task memory scales with the slice size, or the longest text if larger.
    """

    def apply_kernel(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(text_slice) for text_slice in iter_text_slices(texts, slice_bytes)]
        )
        pa.default_memory_pool().release_unused()
        return results

    return arrow_udf(apply_kernel, result_type)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.BinaryArray]:
    """Yield consecutive slices of whole texts as binary arrays, treating nulls as empty strings."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    slice_ids = (
        lengths_to_offsets(from_binary(texts)[1] + _BYTES_PER_ROW)[:-1] // slice_bytes
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(texts)]
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def to_struct(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, stored as spans of an ASCII-lowercased byte buffer."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.BinaryArray, separators: str = string.whitespace) -> "Words":
        """Split texts on the given ASCII separators. Each text in `data` is followed by one space."""
        raw, sizes = from_binary(pc.binary_join_element_wise(texts, b"", b" "))
        from_chars = string.ascii_uppercase + separators
        to_chars = string.ascii_lowercase + " " * len(separators)
        data = (
            raw.tobytes().translate(
                bytes.maketrans(from_chars.encode(), to_chars.encode())
            )
            + b" " * 8
        )
        boundaries = np.flatnonzero(
            np.diff(np.frombuffer(data, np.uint8) != ord(" "), prepend=False)
        )
        starts = boundaries[::2].copy()
        return cls(
            data,
            starts,
            boundaries[1::2] - starts,
            np.diff(np.searchsorted(starts, lengths_to_offsets(sizes))),
        )

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes. Words are read in 8-byte blocks."""
        lengths = (
            self.lengths if max_bytes is None else np.minimum(self.lengths, max_bytes)
        )
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)
        hashes = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes += lengths.astype(np.uint64) * 0x9E3779B97F4A7C15

        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_ids = np.repeat(long_words, extra_block_counts)
        offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = (
            uint64_view[self.starts[word_ids] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_ids] - offsets, 8)]
        )
        hashes[long_words] += segment_sum(
            mix64(blocks + mix64(offsets.astype(np.uint64))), extra_block_counts
        )
        return mix64(hashes)
