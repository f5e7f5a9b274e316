"""Bit-sliced Hamming distance comparisons: each word operation processes 64 fingerprints."""

from __future__ import annotations

import numpy as np

from adtally.llm.support.arrays import bounded_slices, parent_indices, concat_ranges

_ALL = np.uint64(2**64 - 1)
_COMPARISONS_PER_STEP = 1 << 15


def cluster_within_buckets(
    fingerprints: np.ndarray, bounds: np.ndarray, radius: int
) -> np.ndarray:
    """Label each fingerprint with the lowest index in its connected component.

    Fingerprints are connected if they share a bucket and their Hamming distance is at most
    `radius`. `bounds` holds the bucket offsets. Each fingerprint is compared with the blocks of 64
    that hold the earlier members of its bucket. Edges are merged incrementally and never stored.
    """
    planes = to_bit_planes(fingerprints)
    roots = np.arange(len(fingerprints))
    bucket_starts = np.repeat(bounds[:-1], np.diff(bounds))
    query_indices = np.flatnonzero(bucket_starts < roots)
    first_blocks = bucket_starts[query_indices] // 64
    n_blocks = (query_indices - 1) // 64 - first_blocks + 1
    for batch in bounded_slices(n_blocks, _COMPARISONS_PER_STEP):
        query_idx = query_indices[batch][parent_indices(n_blocks[batch])]
        block = concat_ranges(first_blocks[batch], n_blocks[batch])
        lanes = _lower_lane_mask(query_idx - 64 * block) & ~_lower_lane_mask(
            bucket_starts[query_idx] - 64 * block
        )
        match_masks = lanes_within_radius(
            planes, block, lanes, fingerprints[query_idx], radius
        )
        hits = np.flatnonzero(match_masks)
        hit_idx, lane = np.nonzero(_unpack_bits(match_masks[hits]))
        _union_components(
            roots, query_idx[hits[hit_idx]], 64 * block[hits[hit_idx]] + lane
        )
    return roots


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Bit `lane` of `planes[bit, block]` belongs to fingerprint `64 * block + lane`.
    """
    padded = np.append(fingerprints, np.zeros(-len(fingerprints) % 64, np.uint64))
    by_plane = np.ascontiguousarray(_unpack_bits(padded).T)
    return np.packbits(by_plane, axis=1, bitorder="little").view("<u8")


def lanes_within_radius(
    planes: np.ndarray,
    blocks: np.ndarray,
    lanes: np.ndarray,
    queries: np.ndarray,
    radius: int,
) -> np.ndarray:
    """Return, per query, a mask of the given lanes in its block within Hamming distance `radius`.

    The 64 distances are held in vertical counters, one word per binary digit, initialized to
    overflow as soon as the radius is exceeded. A carry-save adder consumes two planes at a time. A
    lane is cleared when it overflows, and a block is skipped once all its lanes are cleared.
    """
    n_digits = max(radius.bit_length(), 1)
    bias = 2**n_digits - 1 - radius
    counters = [
        np.full(len(blocks), _ALL * (bias >> digit & 1)) for digit in range(n_digits)
    ]
    result, query_indices = np.zeros(len(blocks), np.uint64), np.arange(len(blocks))
    for bit in range(0, 64, 2):
        low_diff, high_diff = (
            planes[pos][blocks] ^ (queries >> pos & 1) * _ALL for pos in (bit, bit + 1)
        )
        partial_sum = low_diff ^ high_diff
        carry = low_diff & high_diff | partial_sum & counters[0]
        counters[0] = counters[0] ^ partial_sum
        for digit in range(1, n_digits):
            counters[digit], carry = counters[digit] ^ carry, counters[digit] & carry
        lanes = lanes & ~carry
        if not lanes.all():
            active = np.flatnonzero(lanes)
            query_indices, blocks, lanes, queries, *counters = (
                values[active]
                for values in (query_indices, blocks, lanes, queries, *counters)
            )
    result[query_indices] = lanes
    return result


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, 64
    )


def _lower_lane_mask(lane: np.ndarray) -> np.ndarray:
    """Return bitmasks of the lanes below `lane`, which may be outside the block."""
    return np.where(lane >= 64, _ALL, ~(_ALL << np.clip(lane, 0, 63).astype(np.uint64)))


def _union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's components in place, pointing every member at the lowest index."""
    while len(unmerged := np.flatnonzero(roots[left] != roots[right])):
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots[:] = compressed
