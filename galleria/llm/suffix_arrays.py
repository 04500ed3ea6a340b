"""Suffix sorting and longest previous factors for a block of text within a single task."""

from __future__ import annotations

import numpy as np


def sort_suffixes(
    symbols: np.ndarray, first_columns: np.ndarray, counts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the suffix array of aligned strings as rows, columns and LCP lengths.

    Each row of ``symbols`` is a string whose suffixes start in ``counts`` consecutive columns,
    beginning at ``first_columns``. Suffixes are grouped by column and sorted lexicographically,
    using one stable sort to induce each column's order from the next. The longest common prefix
    (LCP) is computed against the preceding suffix in the same column, up to ``depth`` symbols.
    """
    order = np.arange(len(symbols))
    column_results = []
    for column, symbol in reversed(list(enumerate(np.ascontiguousarray(symbols.T)))):
        order = order[np.argsort(symbol[order], kind="stable")]
        rows = order[
            ((first_columns <= column) & (column < first_columns + counts))[order]
        ]
        if len(rows):
            prefixes = symbols[rows, column : column + depth]
            mismatches = np.ones((len(rows), depth + 1), bool)
            np.not_equal(prefixes[1:], prefixes[:-1], out=mismatches[1:, :depth])
            column_results.append(
                (rows, np.full(len(rows), column), mismatches.argmax(axis=1))
            )
    return tuple(map(np.concatenate, zip(*column_results)))


def longest_previous_factors(
    positions: np.ndarray, lcp: np.ndarray, min_length: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and suffix array index of each suffix's longest earlier match.

    ``positions`` is in suffix order, and ``lcp`` holds each suffix's common prefix length with its
    predecessor. The best earlier match is the previous or the next smaller position in that order
    (Crochemore and Ilie, IPL 2008). Matches shorter than ``min_length`` are reported as length 0.
    """
    prev_lcp, prev_indices = _previous_smaller(positions, lcp, min_length)
    next_lcp, next_indices = _previous_smaller(
        positions[::-1], np.append(0, lcp[:0:-1]), min_length
    )
    next_lcp = next_lcp[::-1]
    next_indices = len(positions) - 1 - next_indices[::-1]
    lengths = np.maximum(prev_lcp, next_lcp)
    return lengths * (lengths >= min_length), np.where(
        prev_lcp >= next_lcp, prev_indices, next_indices
    )


def _previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the LCP and index of each suffix's previous smaller position by pointer jumping."""
    min_lcp = lcp.copy()
    pointers = np.arange(len(positions)) - 1
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[pointers[active]] > positions[active]]):
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[pointers[active]])
        pointers[active] = pointers[pointers[active]]
        active = active[min_lcp[active] >= min_length]
    return min_lcp, pointers
