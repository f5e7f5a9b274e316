"""Minimizer-based text segmentation: identical windows fall in segments with the same anchor.

A window's anchor is its minimizer (Roberts et al., 2004), the smallest hash among its fixed-length
substrings. It depends only on the window's bytes, and adjacent windows usually share it. Hashes
only determine which windows are compared, never whether they are equal.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adtally.llm.support.arrays import (
    flat_bytes,
    parent_indices,
    concat_ranges,
    run_offsets,
)

_BASE = 0x9E3779B97F4A7C15
_WINDOWS_PER_STEP = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)


class Segments(NamedTuple):
    """Text segments. `text` is the source text index; `recurs` flags an anchor repeated within one."""

    text: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_segments(texts: pa.Array, window: int, anchor_bytes: int) -> Segments:
    """Split texts into segments under `2 * window` bytes, with each window in exactly one."""
    data, offsets = flat_bytes(texts)
    eligible_idx = np.flatnonzero(np.diff(offsets) >= window)
    if not len(eligible_idx):
        return Segments(*[np.empty(0, np.int64)] * 4, np.empty(0, bool))
    change_points, anchors = map(
        np.concatenate, zip(*_minimizers(data, window, anchor_bytes))
    )

    # Within each text, find the runs of consecutive windows that share a minimizer position.
    window_start = offsets[eligible_idx]
    window_stop = offsets[eligible_idx + 1] - window + 1
    first_run_idx = np.searchsorted(change_points, window_start, "right") - 1
    run_counts = np.searchsorted(change_points, window_stop) - first_run_idx
    parent_idx = parent_indices(run_counts)
    run_idx = concat_ranges(first_run_idx, run_counts)
    starts = np.maximum(change_points[run_idx], window_start[parent_idx])
    stops = np.minimum(
        np.append(change_points, len(data))[run_idx + 1], window_stop[parent_idx]
    )
    anchors = anchors[run_idx]

    # Periodic text repeats the same anchor at successive positions; merge such runs into a segment.
    is_head = np.append(
        True, (anchors[1:] != anchors[:-1]) | (parent_idx[1:] != parent_idx[:-1])
    )
    relative_starts = starts - np.maximum.accumulate(np.where(is_head, starts, 0))
    is_head[1:] |= (
        relative_starts[1:] // anchor_bytes != relative_starts[:-1] // anchor_bytes
    )
    heads = np.flatnonzero(is_head)
    tails = np.append(heads[1:], len(starts)) - 1
    text_idx = eligible_idx[parent_idx[heads]]
    lengths = stops[tails] - starts[heads] + window - 1
    return Segments(
        text_idx,
        starts[heads] - offsets[text_idx],
        lengths,
        anchors[heads],
        tails > heads,
    )


def _minimizers(
    data: np.ndarray, window: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of window offsets where the minimizer position changes, with its hashes."""
    prev_position = -1
    for offset in range(0, len(data) - window + 1, _WINDOWS_PER_STEP):
        hashes = _rolling_hashes(
            data[offset : offset + _WINDOWS_PER_STEP + window - 1], width
        )
        minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        span, target_span = 1, window - width + 1
        while span < target_span:
            step = min(span, target_span - span)
            minima = np.minimum(minima[:-step], minima[step:])
            span += step
        change_points = run_offsets(minima)[:-1]
        positions = (minima[change_points] & _POSITION_MASK).astype(np.int64)
        new_runs = slice(int(offset + positions[0] == prev_position), None)
        prev_position = offset + positions[-1]
        yield offset + change_points[new_runs], hashes[positions[new_runs]].view(
            np.int64
        )


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash modulo 2**64 for every substring of `width` bytes."""
    powers, inverses = _powers(len(data).bit_length())
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[: len(data)], out=prefix_sums[1:])
    return (prefix_sums[width:] - prefix_sums[:-width]) * inverses[
        : len(data) - width + 1
    ]


@functools.cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return powers of the base from exponent 2, and of its modular inverse from exponent 1."""
    powers, inverses = (
        np.cumprod(np.full(1 << bits, base, np.uint64))
        for base in (_BASE, pow(_BASE, -1, 2**64))
    )
    return powers * np.uint64(_BASE), inverses
