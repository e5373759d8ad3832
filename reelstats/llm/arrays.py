"""NumPy helpers for hashing and for ragged arrays, stored as flat values plus row offsets."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, and the multipliers of the SplitMix64 finaliser.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def generate_odd_multipliers(count: int, seed: int) -> np.ndarray:
    """Generate odd 32-bit multipliers, identical across machines. Each permutes uint32 values."""
    hashes = mix64(
        (np.arange(1, count + 1, dtype=np.uint64) + np.uint64(seed << 32))
        * GOLDEN_RATIO_64
    )
    return hashes.astype(np.uint32) | 1


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row along the first axis. Empty rows yield zero."""
    non_empty = np.diff(offsets) > 0
    reduced = np.zeros((len(non_empty), *values.shape[1:]), values.dtype)
    reduced[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty])
    return reduced


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning a code per element and one element index per code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def find_key_matches(
    sorted_keys: np.ndarray, probes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe indices and key indices of all matching pairs."""
    starts = np.searchsorted(sorted_keys, probes)
    in_range = np.flatnonzero(starts < len(sorted_keys))
    matched = in_range[sorted_keys[starts[in_range]] == probes[in_range]]
    counts = np.searchsorted(sorted_keys, probes[matched], "right") - starts[matched]
    return np.repeat(matched, counts), concat_ranges(starts[matched], counts)


class MultiSetBloomFilter:
    """Bloom filter that tests 64-bit hashes against up to 32 sets, with no false negatives."""

    def __init__(self, hash_sets: Sequence[np.ndarray]) -> None:
        index_bits = min(sum(map(len, hash_sets)).bit_length() + 6, 24)
        self._shift = 64 - index_bits
        self._table = np.zeros(1 << index_bits, np.uint32)
        for set_index, hashes in enumerate(hash_sets):
            self._table[hashes >> self._shift] |= 1 << set_index

    def masks(self, hashes: np.ndarray) -> np.ndarray:
        """Return a bitmask per hash, with bit `i` set if the hash may be in set `i`."""
        return self._table.take((hashes >> self._shift).view(np.int64))


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_list_array(
    row_indices: np.ndarray, row_count: int, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build `row_count` lists of structs, given each struct's row index in ascending order."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return to_list_array(
        structs, np.searchsorted(row_indices, np.arange(row_count + 1))
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Convert a ragged numeric array to an Arrow binary array of each row's bytes."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    array: pa.Array, dtype: np.dtype | type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a binary or string array. Inverse of `to_binary_array`."""
    array = array.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(array) + 1, array.offset * 8)
    values = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize
