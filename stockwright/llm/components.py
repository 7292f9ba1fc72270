"""Connected components of a graph that fits into one task."""

from __future__ import annotations

import numpy as np


def forest(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest node that links reach from each of ``n`` nodes, in one task's memory."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[left], label[right])
        new = label.copy()
        np.minimum.at(new, label[left], low)
        np.minimum.at(new, label[right], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        new = new[label]
        if np.array_equal(new, label):
            return label
        label = new
