"""Vectorized operations on a batch of texts. Ragged arrays are stored as values plus offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SPACE = 0x20

# Maps non-letter ASCII bytes to a space and leaves all other bytes unchanged.
_LETTER_LOOKUP = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], np.uint8
)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def parent_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in a ragged array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row of a ragged array. Empty rows sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    sums[nonempty_rows] = np.add.reduceat(values, offsets[nonempty_rows])
    return sums


def flat_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, which must not contain nulls."""
    large_binary = strings.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each row of a ragged array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values.view(np.uint8))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def pack_int_lists(lists: pa.Array) -> pa.Array:
    """Pack each list of integers into bytes as little-endian uint32 values."""
    values = lists.flatten().to_numpy().astype("<u4")
    return binary_array(values, lengths_to_offsets(lists.value_lengths().to_numpy()))


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def concat_lists(lists: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the lists between each pair of consecutive offsets."""
    return list_array(
        lists.flatten(), lengths_to_offsets(lists.value_lengths().to_numpy())[offsets]
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace and return the word dictionary, indices and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten().dictionary_encode()
    indices = words.indices.to_numpy()
    is_word = (pc.binary_length(words.dictionary).to_numpy() > 0)[indices]
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    return words.dictionary, indices[is_word], offsets


def letters_only(texts: pa.Array) -> pa.Array:
    """Lowercase the texts and replace each non-letter ASCII character with a space."""
    data, offsets = flat_bytes(pc.utf8_lower(texts))
    return binary_array(_LETTER_LOOKUP[data], offsets).view(pa.string())


def lookup_indices(table: pa.Array, unique_values: pa.Array) -> np.ndarray:
    """Return the index of each of ``unique_values`` in a large ``table``, or -1 if not found."""
    # Build the hash table on the smaller side so the lookup is cheap enough to run per batch.
    matches = pc.index_in(table, unique_values.cast(table.type))
    positions = np.full(len(unique_values), -1)
    positions[matches.drop_null().to_numpy()] = pc.indices_nonzero(
        matches.is_valid()
    ).to_numpy()
    return positions


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one SplitMix64 step, a bijection on 64-bit values that mixes all bits."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return mixed ^ mixed >> 31


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash per string by summing the hashes of its (position, byte) pairs."""
    data, offsets = flat_bytes(strings)
    positions = concat_ranges(np.zeros(len(strings), np.int64), np.diff(offsets))
    return splitmix64(row_sums(splitmix64(positions << 8 | data), offsets))


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window by repeated doubling. The combined sub-windows may overlap."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:])
        span += step
    return values


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` values."""

    def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> 29
        mixed += right
        return mixed

    return sliding_reduce(values.astype(np.uint64), width, combine)
