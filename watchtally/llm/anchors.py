"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor (minimizer) is the minimum hash of its fixed-length substrings, so it depends only on the window.
Adjacent windows usually share an anchor (winnowing; Schleimer, Wilkerson and Aiken, 2003). A segment is a run of such
windows, and every window of a text belongs to exactly one segment.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from watchtally.llm.common.arrays import GOLDEN_GAMMA, changes, explode_indices

_WINDOWS_PER_SCAN = 2**16


class Segments(NamedTuple):
    """Per-segment arrays: text index, global byte offset, window count, anchor hash and whether it repeats within."""

    owners: np.ndarray
    starts: np.ndarray
    n_windows: np.ndarray
    anchors: np.ndarray
    recurs: np.ndarray


class Segmenter:
    """Segment texts using ``window``-byte windows and ``anchor``-byte anchors. Long texts are scanned in chunks."""

    def __init__(self, window: int, anchor: int):
        self._window = window
        self._anchor = anchor
        self._n_choices = window - anchor + 1
        self._powers = np.cumprod(np.full(_WINDOWS_PER_SCAN + window, GOLDEN_GAMMA))
        self._inverse_powers = np.cumprod(
            np.full_like(self._powers, pow(int(GOLDEN_GAMMA), -1, 2**64))
        )

    def cut(self, data: np.ndarray, offsets: np.ndarray) -> Segments | None:
        """Segment the texts delimited by ``offsets``. Return None if their total length is less than one window."""
        scans = list(self._scans(data, offsets))
        return Segments(*map(np.concatenate, zip(*scans))) if scans else None

    def _scans(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[Segments]:
        # Exclusive upper bound on the window start positions of each text.
        ends = offsets[1:] - self._window + 1
        boundaries = np.concatenate([offsets, ends[ends > offsets[:-1]]])
        for base in range(0, ends[-1], _WINDOWS_PER_SCAN):
            hashes = self._hashes(
                data[base : base + _WINDOWS_PER_SCAN + self._window - 1]
            )
            anchors = _sliding_minimum(hashes, self._n_choices)
            is_start = changes(anchors)
            is_start[
                boundaries[(boundaries >= base) & (boundaries < base + len(anchors))]
                - base
            ] = True
            # Split long runs. Only periodic text keeps an anchor for longer than one substring stays in the window.
            run_starts = np.flatnonzero(is_start)
            run_idx, segment_idx = explode_indices(
                -(-np.diff(run_starts, append=len(anchors)) // self._n_choices)
            )
            starts = run_starts[run_idx] + segment_idx * self._n_choices
            anchor_repeats = np.append(
                ~is_start[1:] & (hashes[: len(anchors) - 1] == anchors[1:]), False
            )

            text_indices = np.searchsorted(offsets, base + starts, "right") - 1
            segments = Segments(
                text_indices,
                base + starts,
                np.diff(starts, append=len(anchors)),
                anchors[starts].view(np.int64),
                np.logical_or.reduceat(anchor_repeats, starts),
            )
            yield Segments(
                *(values[segments.starts < ends[text_indices]] for values in segments)
            )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            (data + np.uint64(1)) * self._powers[: len(data)], out=prefix_sums[1:]
        )
        hashes = prefix_sums[self._anchor :] - prefix_sums[: -self._anchor]
        hashes *= self._inverse_powers[self._anchor : len(prefix_sums)]
        return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
