"""NumPy and Arrow helpers for vectorized processing of document batches.

Variable-length rows are stored as a flat array plus offsets (``bounds``): row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def hash_windows(hashes: np.ndarray, window_size: int, span: int = 1) -> np.ndarray:
    """Hash each sliding window of ``window_size`` items, given a hash for each window of ``span`` items."""
    while span < window_size:
        step = min(span, window_size - span)
        combined = hashes[:-step] * pow(GOLDEN_RATIO_64, span, 2**64)
        combined ^= combined >> 29
        combined += hashes[step:]
        hashes, span = combined, span + step
    return hashes


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every offset of a byte array, zero-padding past the end."""
    return np.ndarray(
        len(data), "<u8", np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def lengths_to_bounds(lengths: Iterable[int]) -> np.ndarray:
    """Convert row lengths to row bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    shifts = (starts + lengths - lengths.cumsum()).repeat(lengths)
    return shifts + np.arange(len(shifts))


def runs_from_start_flags(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a boolean mask of run starts."""
    starts = is_run_start.nonzero()[0]
    lengths = -starts
    lengths[:-1] += starts[1:]
    lengths[-1:] += len(is_run_start)
    return starts, lengths


def find_equal_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return runs_from_start_flags(is_run_start)


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of true values. Runs do not cross row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def find_first_occurrences(codes: np.ndarray) -> np.ndarray:
    """Return the index of each code's first occurrence. Codes must be numbered in order of first appearance."""
    return find_equal_runs(np.maximum.accumulate(codes))[0]


def partition_by_hash(
    hashes: np.ndarray, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Partition hashes into buckets, returning the stable sort indices, the non-empty bucket IDs and their bounds."""
    buckets = (hashes % n_buckets).astype(np.min_scalar_type(n_buckets))
    sort_indices = np.argsort(buckets, kind="stable")
    buckets = buckets[sort_indices]
    starts, lengths = find_equal_runs(buckets)
    return sort_indices, buckets[starts].astype(np.int32), lengths_to_bounds(lengths)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype=np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack an Arrow binary column into flat values and row bounds. The column must not contain nulls."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return values, (bounds - bounds[0]) // values.itemsize


def pack_binary(values: np.ndarray, bounds: Iterable[int]) -> pa.Array:
    """Pack flat values and row bounds into an Arrow binary column. The inverse of ``unpack_binary``."""
    offsets = np.asarray(bounds, np.int64) * values.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def to_list_array(values: np.ndarray | pa.Array, bounds: Iterable[int]) -> pa.Array:
    """Build an Arrow list array from flat values and row bounds."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def chunk_text_batches(batches: Batches, chunk_bytes: int) -> Batches:
    """Split batches so each binary ``text`` column holds at most ``chunk_bytes`` bytes plus one document."""
    for batch in batches:
        bounds = unpack_binary(batch["text"])[1]
        split_offsets = np.linspace(
            0, bounds[-1], bounds[-1] // chunk_bytes + 1, endpoint=False
        )
        for start, end in pairwise(
            np.unique([*np.searchsorted(bounds, split_offsets), batch.num_rows])
        ):
            yield batch.slice(start, end - start)
