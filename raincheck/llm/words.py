"""Vectorised tokenisation and word hashing for UTF-8 text, without allocating a Python object per word.

A word is a run of bytes other than ASCII whitespace (space and the control characters from tab to carriage return).
"""

import numpy as np
import pyarrow as pa

from raincheck.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    sliding_uint64,
    mix64,
    concat_ranges,
    find_true_runs,
    unpack_binary,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BYTE_PREFIX_MASKS = np.array([256**n - 1 for n in range(9)], np.uint64)


def find_word_spans(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of every word, and each text's bounds within those arrays."""
    starts, ends = find_true_runs(
        (data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds
    )
    return starts, ends, np.searchsorted(starts, bounds)


def hash_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash per word and each text's bounds within the hashes. ``lower`` lowercases ASCII only."""
    data, bounds = unpack_binary(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends, word_bounds = find_word_spans(data, bounds)
    return hash_spans(data, starts, ends), word_bounds


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, processing the entire span in 8-byte blocks."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        (blocks[starts] & _BYTE_PREFIX_MASKS.take(lengths, mode="clip"))
        + lengths.astype(np.uint64) * GOLDEN_RATIO_64
    )
    long_span_idx = np.flatnonzero(lengths > 8)
    n_extra_blocks = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, n_extra_blocks)
    offsets = 8 * concat_ranges(1, n_extra_blocks)
    extra_blocks = blocks[starts[span_idx] + offsets] & _BYTE_PREFIX_MASKS.take(
        lengths[span_idx] - offsets, mode="clip"
    )
    hashes[long_span_idx] += np.add.reduceat(
        mix64(mix64(extra_blocks) + offsets.astype(np.uint64)),
        lengths_to_bounds(n_extra_blocks)[:-1],
    )
    return hashes
