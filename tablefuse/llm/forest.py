"""Components of the links that one task has found, to send on a few links instead of all."""

from __future__ import annotations

import numpy as np


def roots(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The smallest node number reachable from each of ``n`` nodes over the links ``a[i]``-``b[i]``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label
