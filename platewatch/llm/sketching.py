"""Word shingling and fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017).

Texts are split into words on ASCII whitespace, with A to Z lowercased. A text's shingle set contains its distinct
n-grams of `width` words. A shorter text forms a single shingle, and a text with no words has no shingles.
"""

import hashlib
import math

import numpy as np
import pyarrow as pa

from platewatch.llm.ragged import (
    lengths_to_offsets,
    distinct,
    take_sequences,
    concat_ranges,
    to_binary,
    to_lists,
)
from platewatch.llm.texts import Words, mix64, to_struct

SKETCH_TYPE = "n_shingles long, digest binary, buckets array<long>"

_EMPTY_BIN = np.uint64(2**64 - 1)
_FRACTION_BITS = 48


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    """Return the exact, unhashed shingle set, used to verify candidate pairs."""
    words = text.lower().split()
    return set(zip(*(words[offset:] for offset in range(min(width, len(words))))))


def compute_shingle_hashes(
    texts: pa.BinaryArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's shingle set as sorted 64-bit hashes, along with the set sizes."""
    words = Words.of(texts)
    padded_counts = np.maximum(words.counts, width)
    starts = lengths_to_offsets(padded_counts)[:-1]
    padded_hashes = np.zeros(padded_counts.sum() + width, np.uint64)
    padded_hashes[concat_ranges(starts, words.counts)] = words.hashes()
    shingle_hashes = np.zeros(len(padded_hashes) - width, np.uint64)
    for offset in range(width):
        shingle_hashes *= 0xD1342543DE82EF95
        shingle_hashes += padded_hashes[offset : offset + len(shingle_hashes)]
    shingle_counts = np.where(words.counts > 0, padded_counts - width + 1, 0)
    return distinct(
        shingle_hashes[concat_ranges(starts, shingle_counts)], shingle_counts
    )


def compute_similarity_sketches(
    hashes: np.ndarray, sizes: np.ndarray, num_bins: int
) -> np.ndarray:
    """Sketch each set as `num_bins` values. Two sketches match in a bin with probability equal to Jaccard similarity.

    Each pass hashes every element to a bin and a value. A bin keeps its minimum, and values from earlier
    passes are always smaller. After `num_bins` passes, pass `num_bins + i` assigns all elements to bin i, so
    a non-empty set has no empty bins. A set is finished once all its bins are filled, which takes one pass
    for a long text. The number of matching bins obeys the same Chernoff bounds as independent MinHash values.
    """
    sketches = np.full((len(sizes), num_bins), _EMPTY_BIN)
    pending, passes_done = np.flatnonzero(sizes), 0
    while len(pending):
        # Later passes never overwrite earlier ones, so batching passes does not change the result.
        passes = np.arange(
            passes_done,
            min(passes_done + passes_done // 2 + 1, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        elements, counts = take_sequences(hashes, sizes, pending)
        pass_hashes = mix64(elements + mix64(passes + 1))
        bin_ids = np.where(
            passes < num_bins, (pass_hashes >> 32) * num_bins >> 32, passes - num_bins
        ).view(np.int64)
        bin_ids += np.repeat(pending * num_bins, counts)
        values = passes << _FRACTION_BITS | pass_hashes & (2**_FRACTION_BITS - 1)
        np.minimum.at(sketches.reshape(-1), bin_ids.reshape(-1), values.reshape(-1))
        pending = pending[sketches[pending].max(axis=1) == _EMPTY_BIN]
        passes_done = passes_done + len(passes)
    return sketches


def compute_required_bands(
    similarity: float, bins_per_band: int, miss_rate: float
) -> int:
    """Return the number of LSH bands needed for a false negative rate of at most `miss_rate` at `similarity`."""
    mismatch_prob = 1 - similarity**bins_per_band
    return (
        math.ceil(math.log(miss_rate) / math.log(mismatch_prob)) if mismatch_prob else 1
    )


def sketch_texts(
    texts: pa.BinaryArray, width: int, bands: int, bins_per_band: int
) -> pa.StructArray:
    """Return each text's shingle count, a 128-bit digest of its shingle set, and its LSH bucket for each band."""
    hashes, sizes = compute_shingle_hashes(texts, width)
    num_bins = bands * bins_per_band
    bin_hashes = mix64(
        compute_similarity_sketches(hashes, sizes, num_bins)
        + mix64(np.arange(num_bins, dtype=np.uint64))
    )
    buckets = bin_hashes.reshape(-1, bins_per_band).sum(axis=1).view(np.int64)
    digests = [
        hashlib.sha256(set_bytes).digest()[:16]
        for set_bytes in to_binary(hashes, sizes).to_pylist()
    ]
    return to_struct(
        n_shingles=sizes,
        digest=pa.array(digests, pa.binary()),
        buckets=to_lists(buckets, np.full(len(sizes), bands)),
    )
