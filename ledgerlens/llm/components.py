"""Connected components within one task's arrays."""

from __future__ import annotations

import numpy as np


def array_components(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the components of ``a[i]`` and ``b[i]`` for all i.

    ``label`` names each item's component by its smallest item, and so does
    the result.
    """
    label = label.copy()
    while len(a):
        x, y = label[a], label[b]
        apart = x != y
        a, b, x, y = a[apart], b[apart], x[apart], y[apart]
        low = np.minimum(x, y)
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        while len(moved := np.flatnonzero(label[label] != label)):
            label[moved] = label[label[moved]]
    return label
