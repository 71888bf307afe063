"""Suffix arrays built by two-stage sorting (Itoh and Tanaka, 1999), and longest common prefix (LCP) arrays.

A suffix is *small* (S-type) if it sorts before its successor, the suffix that starts one byte later, and *large*
(L-type) otherwise. Only the small suffixes are sorted directly; the order of the large ones is induced from them.
"""

from __future__ import annotations

import numpy as np

from watchtally.llm.common.arrays import changes, lengths_to_offsets

MAX_BYTES = 2**27

_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 4
_KEY_BITS = _SYMBOL_BITS * _SYMBOLS_PER_KEY


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Return the start offsets of all suffixes in lexicographic order. ``data`` must have 1 to ``MAX_BYTES`` bytes."""
    if not 0 < len(data) <= MAX_BYTES:
        raise ValueError(f"a suffix array takes 1 to {MAX_BYTES} bytes")
    run_starts = np.flatnonzero(changes(data))
    run_values = data[run_starts]
    is_small = np.repeat(
        np.append(run_values[:-1] < run_values[1:], False),
        np.diff(run_starts, append=len(data)),
    )
    return _induced_sort(data, is_small, _sort_small_suffixes(data, is_small))


def lcp_array(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length, in bytes, of each sorted suffix and the one before it.

    Only adjacent suffixes preceded by different bytes are compared. Every other pair's LCP is one less than that of
    the pair starting a byte earlier (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    n_bytes = len(data)
    preceding = np.append(data.astype(np.int16), np.int16(-1))[suffixes - 1]
    ranks = np.flatnonzero(changes(preceding))[1:]
    starts = suffixes[ranks]
    prev_starts = suffixes[ranks - 1]
    limits = n_bytes - np.maximum(starts, prev_starts)

    byte_windows = np.ndarray(
        n_bytes, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    ).copy()
    match_ends, depth = np.arange(n_bytes), 0
    while len(starts):
        difference = byte_windows[starts + depth] ^ byte_windows[prev_starts + depth]
        n_equal = (
            np.bitwise_count(~difference & (difference - np.uint64(1))).astype(np.int64)
            >> 3
        )
        match_ends[starts] = starts + np.minimum(depth + n_equal, limits)
        depth += 8
        active = np.flatnonzero((n_equal == 8) & (depth < limits))
        starts = starts[active]
        prev_starts = prev_starts[active]
        limits = limits[active]
    return np.maximum.accumulate(match_ends)[suffixes] - suffixes


def _sort_small_suffixes(data: np.ndarray, is_small: np.ndarray) -> np.ndarray:
    """Stage one: sort small suffixes by their bytes up to the next small suffix, then break ties by prefix doubling."""
    starts = np.flatnonzero(is_small)
    # Each symbol encodes the suffix type, so tied suffixes also agree on where their next small suffix starts.
    symbols = np.append(
        2 * data.astype(np.int64) + is_small + 1, np.zeros(_SYMBOLS_PER_KEY, np.int64)
    )
    gaps = np.diff(starts, append=len(data))
    ranks = np.zeros(len(starts), np.int64)
    active, depth = np.arange(len(starts)), 0
    while len(active):
        positions, keys = starts[active] + depth, 0
        for offset in range(_SYMBOLS_PER_KEY):
            keys = keys << _SYMBOL_BITS | symbols[offset:][positions]
        depth += _SYMBOLS_PER_KEY
        tied = _refine_ranks(ranks, active, keys)
        active = tied[gaps[tied] >= depth]

    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    next_indices = np.minimum(np.arange(len(starts)) + 1, len(starts) - 1)
    while len(tied):
        tied = _refine_ranks(ranks, tied, ranks[next_indices[tied]])
        next_indices[tied] = next_indices[next_indices[tied]]
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranks] = starts
    return sorted_starts


def _refine_ranks(
    ranks: np.ndarray, indices: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Sort complete groups of equal rank by ``keys``, update ``ranks`` in place, and return the indices still tied."""
    sort_keys = ranks[indices] << _KEY_BITS | keys
    order = np.argsort(sort_keys)
    indices = indices[order]
    sort_keys = sort_keys[order]
    old_ranks = sort_keys >> _KEY_BITS
    positions = np.arange(len(indices))
    is_first = changes(sort_keys)
    ranks[indices] = (
        old_ranks
        + np.maximum.accumulate(positions * is_first)
        - np.maximum.accumulate(positions * changes(old_ranks))
    )
    return indices[~(is_first & np.append(is_first[1:], True))]


def _induced_sort(
    data: np.ndarray, is_small: np.ndarray, small_suffixes: np.ndarray
) -> np.ndarray:
    """Stage two: scan the first-byte buckets in order, inserting each suffix's predecessor if that is large."""
    bucket_sizes = np.bincount(data, minlength=256)
    bucket_offsets = lengths_to_offsets(bucket_sizes)
    suffixes = np.empty(len(data), np.int64)
    n_large = bucket_sizes - np.bincount(data[small_suffixes], minlength=256)
    suffixes[
        np.arange(len(small_suffixes)) + np.cumsum(n_large)[data[small_suffixes]]
    ] = small_suffixes
    is_large = np.append(~is_small, False)
    bucket_heads = bucket_offsets[:-1].copy()

    def insert_predecessors(successors: np.ndarray) -> None:
        starts = successors - 1
        starts = starts[is_large[starts]]
        counts = np.bincount(data[starts], minlength=256)
        positions = np.repeat(
            bucket_heads - lengths_to_offsets(counts)[:-1], counts
        ) + np.arange(len(starts))
        suffixes[positions] = starts[np.argsort(data[starts], kind="stable")]
        bucket_heads[:] += counts

    insert_predecessors(np.array([len(data)]))
    for bucket in np.flatnonzero(bucket_sizes):
        cursor = bucket_offsets[bucket]
        while cursor < bucket_heads[bucket]:
            scan_start, cursor = cursor, bucket_heads[bucket]
            insert_predecessors(suffixes[scan_start:cursor])
        insert_predecessors(suffixes[cursor : bucket_offsets[bucket + 1]])
    return suffixes
