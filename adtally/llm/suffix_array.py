"""Suffix array construction by induced sorting (SA-IS) and the permuted LCP array for one shard.

Based on Nong, Zhang and Chan, "Linear Suffix Array Construction by Almost Pure Induced-Sorting"
(2009), and Kärkkäinen, Manzini and Puglisi, "Permuted Longest-Common-Prefix Array" (2009). A
suffix is S-type if it sorts before the next suffix in the text, and L-type otherwise. An S-type
suffix preceded by an L-type suffix is leftmost S-type (LMS). A text is an array of signed integers
terminated by a unique sentinel 0, the smallest symbol.
"""

from __future__ import annotations

import numpy as np

from adtally.llm.support.arrays import lengths_to_offsets, concat_ranges, run_offsets

_PENDING = -1


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    if len(text) == 1:
        return np.zeros(1, np.int32)
    is_s_type = _classify_suffixes(text)
    is_lms = np.append(False, is_s_type[1:] & ~is_s_type[:-1])
    lms_positions = np.flatnonzero(is_lms)
    buckets = _Buckets(text, is_s_type)

    substring_order = buckets.induce(
        lms_positions[np.argsort(text[lms_positions], kind="stable")]
    )
    sorted_lms = substring_order[is_lms.take(substring_order)]
    names = _name_lms_substrings(
        text, lms_positions, np.cumsum(is_lms, dtype=np.int32).take(sorted_lms) - 1
    )
    if names.max() + 1 < len(names):
        sorted_lms = lms_positions.take(suffix_array(names))
    return buckets.induce(sorted_lms)


def permuted_lcp(text: np.ndarray, sa: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's predecessor in the suffix array `sa` and their LCP length.

    Symbols must fit in 16 bits. Only irreducible LCP values are computed by comparison: if both
    suffixes are preceded by the same symbol, the value is that of the previous position minus one.
    """
    predecessors = np.empty(len(text), np.int32)
    predecessors[sa] = np.roll(sa, 1)
    prev_symbols = np.roll(text, 1)
    active_starts = np.flatnonzero(prev_symbols != prev_symbols.take(predecessors))

    padded = np.append(text, np.zeros(4, text.dtype)).astype("<u2")
    packed_symbols = np.ndarray(len(text), "<u8", padded, strides=(2,))
    match_ends = np.zeros(len(text), np.int32)
    left = active_starts
    right = predecessors[active_starts].astype(np.int64)
    while len(left):
        diff_bits = packed_symbols[left] ^ packed_symbols[right]
        match_ends[active_starts] = left + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 4
        )
        match_idx = np.flatnonzero(diff_bits == 0)
        active_starts = active_starts[match_idx]
        left = left[match_idx] + 4
        right = right[match_idx] + 4
    return predecessors, np.maximum.accumulate(match_ends) - np.arange(
        len(text), dtype=np.int32
    )


def _classify_suffixes(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes. A run of equal symbols takes the type of its last position."""
    offsets = run_offsets(text)
    symbols = text[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], True), np.diff(offsets))


def _name_lms_substrings(
    text: np.ndarray, lms_positions: np.ndarray, lms_order: np.ndarray
) -> np.ndarray:
    """Build the reduced text by replacing each LMS substring with its rank."""
    starts = lms_positions.take(lms_order)
    lengths = np.append(np.diff(lms_positions) + 1, 1).take(lms_order)
    candidates = np.flatnonzero(lengths[1:] == lengths[:-1])
    left = concat_ranges(starts[candidates], lengths[candidates])
    right = left + np.repeat(
        starts[candidates + 1] - starts[candidates], lengths[candidates]
    )
    mismatches = np.flatnonzero(text[left] != text[right])
    is_new_rank = np.ones(len(lms_order), bool)
    is_new_rank[candidates + 1] = False
    is_new_rank[
        candidates[np.searchsorted(np.cumsum(lengths[candidates]), mismatches, "right")]
        + 1
    ] = True
    ranks = np.cumsum(is_new_rank) - 1
    names = np.empty(len(lms_order), np.int16 if ranks[-1] < 2**15 - 1 else np.int32)
    names[lms_order] = ranks
    return names


class _Buckets:
    """Suffix array buckets by first symbol, each holding its L-type suffixes before its S-type ones."""

    def __init__(self, text: np.ndarray, is_s_type: np.ndarray) -> None:
        self._text = text
        self._symbols = int(text.max()) + 1
        sizes = np.bincount(
            2 * text.astype(np.int64) + is_s_type, minlength=2 * self._symbols
        )
        self._bounds = lengths_to_offsets(sizes)
        self._smaller_slots = np.repeat(np.tile([False, True], self._symbols), sizes)
        # Per position, the preceding suffix's bucket if it is L-type (S-type, respectively), else -1.
        self._larger_before = np.roll(np.where(is_s_type, -1, text), 1)
        self._smaller_before = np.roll(np.where(is_s_type, text, -1), 1)
        self._smaller_before[0] = -1

    def induce(self, sorted_lms: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the given order of the LMS suffixes."""
        sa = np.where(self._smaller_slots, np.int32(0), np.int32(_PENDING))
        lms_counts = np.bincount(self._text.take(sorted_lms), minlength=self._symbols)
        sa[concat_ranges(self._bounds[1::2], lms_counts)] = sorted_lms
        _scan(sa, self._bounds[:-1:2].copy(), self._larger_before)
        np.putmask(sa, self._smaller_slots, _PENDING)
        sa[0] = len(sa) - 1
        reversed_sa = sa[::-1].copy()
        _scan(reversed_sa, len(sa) - self._bounds[2::2], self._smaller_before)
        return reversed_sa[::-1].copy()


def _scan(sa: np.ndarray, heads: np.ndarray, prev_buckets: np.ndarray) -> None:
    """Scan `sa` once, inserting each suffix's text predecessor at the head of its bucket.

    All slots up to the next pending one are final, so they are processed in one vectorized step.
    """
    pos, lookahead = 0, 64
    while pos < len(sa):
        block = sa[pos : pos + lookahead]
        min_idx = block.argmin()
        if block[min_idx] == _PENDING:
            block = block[:min_idx]
        pos += len(block)
        lookahead = min(2 * len(block) + 1024, 1 << 16)

        buckets = prev_buckets.take(block)
        inducing_idx = (buckets >= 0).nonzero()[0]
        inducing_idx = inducing_idx[buckets[inducing_idx].argsort(kind="stable")]
        buckets = buckets[inducing_idx]
        offsets = run_offsets(buckets)
        run_starts = offsets[:-1]
        counts = offsets[1:] - offsets[:-1]
        unique_buckets = buckets[run_starts].astype(np.int64)
        slots = (heads[unique_buckets] - run_starts).repeat(counts) + np.arange(
            len(buckets)
        )
        sa[slots] = block[inducing_idx] - 1
        heads[unique_buckets] += counts
