"""Shingle sets and their sketches, based on Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017).

The probability that two sketches agree in a coordinate equals the Jaccard similarity of their sets, and the number of
matching coordinates obeys Chernoff bounds, as with independent MinHashes. However, a large set is hashed only once.
"""

import numpy as np
import pyarrow as pa

from raincheck.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    mix64,
    concat_ranges,
    lengths_to_row_indices,
    hash_windows,
)
from raincheck.llm.words import hash_words

_EMPTY_BIN = np.iinfo(np.uint64).max


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, ignoring ASCII case, and per-text bounds.

    A text with fewer than ``width`` words yields a single shingle, and a text with no words yields none.
    """
    word_hashes, bounds = hash_words(texts, lower=True)
    n_words = np.diff(bounds)
    starts = bounds[:-1] + width * np.arange(len(n_words))
    padded = np.zeros(len(word_hashes) + width * len(n_words), np.uint64)
    padded[concat_ranges(starts, n_words)] = word_hashes
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    shingles = mix64(hash_windows(padded, width)[concat_ranges(starts, n_shingles)])

    bounds = lengths_to_bounds(n_shingles)
    for start, end in zip(bounds[:-1], bounds[1:]):
        shingles[start:end].sort()
    is_new = np.ones(len(shingles) + 1, bool)
    is_new[1:-1] = shingles[1:] != shingles[:-1]
    is_new[bounds] = True
    distinct_idx = np.flatnonzero(is_new[:-1])
    return shingles[distinct_idx], np.searchsorted(distinct_idx, bounds)


def sketch_sets(elements: np.ndarray, bounds: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute a similarity sketch for each set, as a row of ``n_bins`` coordinates.

    In each of the first ``n_bins`` rounds, every element is hashed to a bin and a value. Each of the next ``n_bins``
    rounds assigns all elements to a single bin, so no bin stays empty. A bin keeps its minimum value, and earlier
    rounds produce smaller values, so a set can stop early once all its bins are filled.
    """
    sizes = np.diff(bounds)
    sketches = np.full((len(sizes), n_bins), _EMPTY_BIN)
    set_idx = lengths_to_row_indices(sizes)
    is_active = sizes > 0
    round_bits = (2 * n_bins).bit_length()
    for round_idx in range(2 * n_bins):
        if not len(elements):
            break
        hashes = mix64(elements + (round_idx + 1) * GOLDEN_RATIO_64 % 2**64)
        bins = (
            (hashes % n_bins).astype(np.int64)
            if round_idx < n_bins
            else round_idx - n_bins
        )
        values = hashes >> round_bits | round_idx << (64 - round_bits)
        np.minimum.at(sketches.reshape(-1), set_idx * n_bins + bins, values)
        is_active[is_active] = (sketches[is_active] == _EMPTY_BIN).any(axis=1)
        in_active_set = is_active[set_idx]
        elements = elements[in_active_set]
        set_idx = set_idx[in_active_set]
    return sketches


def compute_band_keys(sketches: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of each sketch, seeded with the band index."""
    keys = np.arange(sketches.shape[1] // rows_per_band, dtype=np.uint64)
    for row in range(rows_per_band):
        keys = mix64(keys + sketches[:, row::rows_per_band])
    return keys


def build_parity_bitmaps(
    elements: np.ndarray, bounds: np.ndarray, n_words: int
) -> np.ndarray:
    """Build a bitmap of ``n_words`` 64-bit words for each set, in which every element flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of their sets' symmetric difference
    (Sandes, Teodoro and Melo, 2020).
    """
    bitmaps = np.zeros((len(bounds) - 1, n_words), np.uint64)
    word_idx = lengths_to_row_indices(np.diff(bounds)) * n_words + (
        (elements >> 6) % n_words
    ).astype(np.int64)
    np.bitwise_xor.at(bitmaps.reshape(-1), word_idx, 1 << (elements & 63))
    return bitmaps
