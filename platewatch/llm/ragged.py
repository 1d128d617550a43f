"""Ragged arrays: variable-length sequences stored as a flat NumPy array of values and an array of lengths."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def take_sequences(
    values: np.ndarray, lengths: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths of the sequences at `indices`, in that order."""
    selected_bytes, byte_lengths = from_binary(to_binary(values, lengths).take(indices))
    return selected_bytes.view(values.dtype), byte_lengths // values.itemsize


def segment_sum(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each sequence along the first axis. Empty sequences sum to 0."""
    is_nonempty = lengths > 0
    nonempty_sums = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][is_nonempty], axis=0
    )
    totals = np.zeros((len(lengths), *values.shape[1:]), nonempty_sums.dtype)
    totals[is_nonempty] = nonempty_sums
    return totals


def distinct(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each sequence, returning the new values and lengths."""
    values = values.copy()
    offsets = lengths_to_offsets(lengths)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        values[start:end].sort()
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return values[is_first[:-1]], segment_sum(is_first[:-1], lengths)


def to_lists(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and lengths of an Arrow list array, which must not contain nulls."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Return the raw bytes of each sequence as an Arrow binary array."""
    offsets_buffer = pa.array(
        lengths_to_offsets(lengths) * values.itemsize, pa.int32()
    ).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets_buffer, pa.py_buffer(values)]
    )


def from_binary(binary_array: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and lengths of an Arrow binary array, which must not contain nulls."""
    if len(binary_array) == 0:
        return np.zeros(0, np.uint8), np.zeros(0, np.int64)
    _, offsets_buffer, data_buffer = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(binary_array) + 1, 4 * binary_array.offset
    ).astype(np.int64)
    return np.frombuffer(data_buffer or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ], np.diff(offsets)
