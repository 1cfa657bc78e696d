"""Hilbert curve indexing (Skilling, "Programming the Hilbert curve", 2004)."""

import numpy as np


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each row of `cells`, using `bits` bits per coordinate.

    Cells with consecutive keys are adjacent. The total bits across all axes must not exceed 63.
    """
    axes = cells.T.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            # Reflect the curve in the upper half of an axis, and swap axes in the lower half.
            is_upper = (axis >> level) & 1 == 1
            swap_mask = np.where(is_upper, 0, (axes[0] ^ axis) & low_bits_mask)
            axes[0] ^= np.where(is_upper, low_bits_mask, swap_mask)
            axis ^= swap_mask
    # The interleaved bits form the key's Gray code; decode it with a running XOR.
    keys = np.zeros(len(cells), np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | ((keys ^ axis >> level) & 1)
    return keys
