"""Similarity links inside one bounded block of rows, as a few edges."""

from __future__ import annotations

import numpy as np

#: Columns of the 0/1 matrix that are multiplied at a time.
STRIPE = 4096


def forest(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric link matrix, the first row of its connected group."""
    label = np.arange(len(linked))
    waiting = np.ones(len(linked), bool)
    for row in range(len(linked)):
        if not waiting[row]:
            continue
        group = np.zeros(len(linked), bool)
        group[row] = True
        fresh = group
        while fresh.any():
            fresh = linked[fresh].any(0) & ~group
            group = group | fresh
        label[group] = row
        waiting &= ~group
    return label


def common_counts(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many values each two of the sets share; ``values`` holds the sets end to end."""
    count = np.zeros((len(sizes), len(sizes)), np.float32)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.append(True, values[1:] != values[:-1]) if len(values) else np.zeros(0, bool)
    column = np.cumsum(new) - 1
    shared = np.bincount(column)[column] > 1  # a value of one set adds nothing
    owner = owner[shared]
    column = np.cumsum(new[shared]) - 1
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, STRIPE):
        part = slice(*np.searchsorted(column, [start, start + STRIPE]))
        stripe = np.zeros((len(sizes), min(STRIPE, int(column[-1]) + 1 - start)), np.float32)
        stripe[owner[part], column[part] - start] = 1
        count += stripe @ stripe.T
    np.fill_diagonal(count, sizes)
    return count
