"""Static byte context trees for prediction by partial matching (PPM), with escape method C and exclusions (Moffat, 1990).

Each byte is encoded in the longest context in which it was observed. Every longer context emits an escape symbol,
whose count is the number of distinct bytes observed there, and those bytes are then excluded from the shorter context.

A node is a byte string encoded as an integer with a leading sentinel 1. Its parent, the string without its last
byte, is that byte's context.
"""

from typing import NamedTuple

import numpy as np

from raincheck.llm.arrays import sliding_uint64, concat_ranges

MAX_ORDER = 6

# Pads the context at the start of a document. This byte never occurs in UTF-8.
_START_BYTE = 0xFF


class ContextTree(NamedTuple):
    """Sorted nodes with the code length of their last byte, and sorted contexts with their escape cost, both in bits."""

    nodes: np.ndarray
    symbol_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


def extract_byte_ngrams(data: np.ndarray, bounds: np.ndarray, order: int) -> np.ndarray:
    """Pack each byte and its ``order`` preceding context bytes into an integer."""
    padded = np.concatenate([np.full(order, _START_BYTE, np.uint8), data])
    ngrams = (sliding_uint64(padded)[: len(data)].byteswap() >> 8 * (7 - order)).view(
        np.int64
    )
    n_to_pad = np.minimum(np.diff(bounds), order)
    ngrams[concat_ranges(bounds[:-1], n_to_pad)] |= 256 ** (
        order + 1
    ) - 256 ** concat_ranges(1, n_to_pad)
    return ngrams


def get_suffix_nodes(ngrams: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """Return the node for the last ``length`` bytes of each n-gram."""
    return ngrams & (256**length - 1) | 256**length


def build_context_tree(
    nodes: np.ndarray, counts: np.ndarray, totals: np.ndarray
) -> ContextTree:
    """Build a static context tree from node counts. ``nodes`` must include every substring of each node.

    For each node, ``totals`` holds the total count of all bytes observed in its context plus the context's escape
    count. Observed bytes missing from ``nodes`` are encoded via the escape, so their counts are added to its count.

    The bytes excluded after an escape depend only on the context being escaped from, since it contains every byte
    observed in longer contexts. The savings from exclusion are therefore included in that context's escape cost.
    """
    sort_indices = np.argsort(nodes)
    nodes = nodes[sort_indices]
    counts = counts[sort_indices]
    contexts, first_indices, parent_indices = np.unique(
        nodes >> 8, return_index=True, return_inverse=True
    )
    totals = totals[sort_indices][first_indices]
    escape_counts = totals - np.bincount(parent_indices, counts)

    # The empty context falls back to a uniform order -1 model, where each of the 256 bytes has a count of 1.
    excluded_counts = np.bincount(
        parent_indices, _lookup_suffix_values(nodes, counts, shortest=1, default=1)
    )
    remaining_mass = 1 - excluded_counts / _lookup_suffix_values(
        contexts, totals, shortest=0, default=256
    )
    escape_bits = np.log2(
        totals / escape_counts * np.where(remaining_mass > 0, remaining_mass, 1)
    )
    return ContextTree(
        nodes, np.log2(totals[parent_indices] / counts), contexts, escape_bits
    )


def _lookup_suffix_values(
    nodes: np.ndarray, values: np.ndarray, shortest: int, default: int
) -> np.ndarray:
    """Look up the value of each node's suffix (first byte dropped). Nodes of length ``shortest`` get ``default``."""
    lengths = np.searchsorted(256 ** np.arange(1, MAX_ORDER + 2), nodes, "right")
    suffix_indices = np.searchsorted(
        nodes, get_suffix_nodes(nodes, np.maximum(lengths - 1, shortest))
    )
    return np.where(lengths > shortest, values[suffix_indices], default)


def compute_code_lengths(
    tree: ContextTree, ngrams: np.ndarray, order: int
) -> np.ndarray:
    """Compute the code length in bits of each n-gram's last byte, given the preceding bytes."""

    def find_nodes(
        sorted_nodes: np.ndarray, nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = np.searchsorted(sorted_nodes, nodes)
        return indices, np.append(sorted_nodes, 0)[indices] == nodes

    bits = np.zeros(len(ngrams))
    pending = np.arange(len(ngrams))
    for length in range(order + 1, 0, -1):
        nodes = get_suffix_nodes(ngrams[pending], length)
        indices, found = find_nodes(tree.nodes, nodes)
        bits[pending[found]] += tree.symbol_bits[indices[found]]
        pending = pending[~found]
        indices, found = find_nodes(tree.contexts, nodes[~found] >> 8)
        bits[pending[found]] += tree.escape_bits[indices[found]]
    bits[pending] += 8
    return bits
