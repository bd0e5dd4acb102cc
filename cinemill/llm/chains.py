"""Walking many word sequences side by side, one position at a time, with numpy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


def cut_chains(counts: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cuts rows of the given lengths into chains of at most ``longest`` positions.

    Returns each chain's first position, length and row, longest chains first.
    """
    per_row = -(-counts // longest)
    row = np.repeat(np.arange(len(counts)), per_row)
    nth = np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row)
    start = (np.cumsum(counts) - counts)[row] + nth * longest
    length = np.minimum(longest, counts[row] - nth * longest)
    order = np.argsort(-length, kind="stable")
    return start[order], length[order], row[order]


def steps(start: np.ndarray, length: np.ndarray) -> Iterator[np.ndarray]:
    """For each step, the positions of the chains that are still going on; these are always the
    first so many chains."""
    for t in range(int(length[0]) if len(length) else 0):
        yield start[: np.searchsorted(-length, -t, side="left")] + t
