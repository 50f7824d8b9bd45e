"""MinHash signatures of texts, cut into bands."""

from __future__ import annotations

import math

import numpy as np

from starmart.llm.tokens import mix


def choose_bands(threshold: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` hashes needed so that two sets exactly as similar as
    ``threshold`` agree in at least one band with probability ``recall``."""
    return max(1, math.ceil(math.log1p(-recall) / math.log1p(-threshold ** rows)))


def band_hashes(runs: np.ndarray, bounds: np.ndarray, bands: int, rows: int) -> np.ndarray:
    """One 64-bit hash per text and band, from the lowest values of the text's
    shingles under ``bands * rows`` random orders. Texts must not be empty."""
    keys = mix(np.arange(1, 2 * bands * rows + 1, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F)).reshape(2, bands, rows)
    out = np.zeros((len(bounds) - 1, bands), np.uint64)
    for band in range(bands):
        for row in range(rows):
            order = (runs ^ keys[0, band, row]) * (keys[1, band, row] | np.uint64(1))
            lowest = np.minimum.reduceat(order ^ (order >> np.uint64(32)), bounds[:-1])
            out[:, band] = mix(out[:, band] + lowest + np.uint64(row + 1))
    return out
