"""NumPy helpers for ragged arrays: many short lists stored as one flat array plus offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list, given the list lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `start, start + 1, ...` of the given lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_boundary[1:-1])
    return is_boundary.nonzero()[0]


def count_per_list(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the flags that are set in each list."""
    return np.diff(np.searchsorted(np.flatnonzero(flags), offsets))


def bounded_slices(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most `budget`; an over-budget element gets its own slice."""
    cumulative_costs = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        stop = max(
            int(
                np.searchsorted(
                    cumulative_costs, cumulative_costs[start] + budget, "right"
                )
            )
            - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def factorize_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Encode the distinct rows of non-negative columns as codes from 0, in order of first appearance."""
    keys, key_range = np.int64(0), 1
    for column in columns:
        radix = int(column.max(initial=0)) + 1
        if key_range > 1 and key_range * radix >= 2**63:
            keys = pd.factorize(keys)[0]
            column = pd.factorize(column)[0]
            key_range = radix = len(column)
        keys = keys * radix + column if key_range > 1 else column.astype(np.int64)
        key_range *= radix
    return pd.factorize(keys)[0]


def distinct_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct row of a matrix, and the factorized code of every row."""
    codes = factorize_rows(rows.T)
    unique_idx = np.empty(codes.max(initial=-1) + 1, np.int64)
    unique_idx[codes] = np.arange(len(rows))
    return unique_idx, codes


def find_rows(table: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return each query row's index in a `table` of distinct rows, or `len(table)` if not found."""
    codes = factorize_rows(np.concatenate(pair) for pair in zip(table.T, queries.T))
    return np.minimum(codes[len(table) :], len(table))


def sum_by(group_ids: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum `values` by zero-based group id."""
    sums = np.zeros(group_ids.max(initial=-1) + 1, values.dtype)
    np.add.at(sums, group_ids, values)
    return sums


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of Arrow strings and their offsets. Null is treated as empty."""
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = filled.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(filled) + 1, 8 * filled.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray | None = None
) -> pa.Array:
    """Build an Arrow list array from values and offsets. Defaults to a single list of all values."""
    list_offsets = [0, len(values)] if offsets is None else offsets
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), values)


def pack(rows: np.ndarray, offsets: np.ndarray | None = None) -> pa.Array:
    """Encode rows of non-negative integers as varints, one binary value per offset range.

    Small integers take one byte, so packed lists are much smaller than Spark rows or arrays.
    """
    offsets = np.array([0, len(rows)]) if offsets is None else offsets
    remaining = rows.ravel()
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= 1 << bits
    byte_offsets = lengths_to_offsets(sizes)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(positions):
        has_more = remaining > 0x7F
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) << 7
        active_idx = np.flatnonzero(has_more)
        positions = positions[active_idx] + 1
        remaining = remaining[active_idx] >> 7
    return binary_array(
        data, byte_offsets[offsets * (rows.shape[1] if rows.ndim == 2 else 1)]
    )


def unpack(values: pa.Array, width: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `pack` into a matrix of `width` columns and each value's row offsets."""
    data, offsets = flat_bytes(values)
    ends = np.flatnonzero(data < 0x80)
    decoded = data[ends].astype(np.int64)
    active_idx = np.flatnonzero(data[ends - 1] >= 0x80)
    positions = ends[active_idx] - 1
    while len(active_idx):
        decoded[active_idx] = decoded[active_idx] << 7 | data[positions] & 0x7F
        continuation_idx = np.flatnonzero(data[positions - 1] >= 0x80)
        active_idx = active_idx[continuation_idx]
        positions = positions[continuation_idx] - 1
    return decoded.reshape(-1, width), np.searchsorted(ends, offsets) // width
