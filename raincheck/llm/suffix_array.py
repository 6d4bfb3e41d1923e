"""Suffix array construction by grouping (GSACA), without recursion or renaming.

Based on Baier, "Linear-time suffix sorting: a new approach for suffix array construction" (2016).
A group holds the suffixes that begin with the same Lyndon word, and its id is the first rank it will occupy.
The steps are sequential, so each one is vectorized across many independent families of texts.
"""

from typing import NamedTuple

import numpy as np

from raincheck.llm.arrays import (
    lengths_to_bounds,
    find_equal_runs,
    concat_ranges,
    lengths_to_row_indices,
    runs_from_start_flags,
)


class _Step(NamedTuple):
    """The groups finalized in one iteration, one per active family.

    Each member consists of its group's Lyndon word, ``repeats`` further copies of it, and the smaller suffix ``rests``.
    """

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    rests: np.ndarray


class _Groups:
    """The current suffix groups. Member lists are never modified; stale entries are filtered out on read."""

    def __init__(self, n: int):
        self.of, self.size, self.ending_at, self._list_start, self._list_length = (
            np.zeros((5, n), np.int32)
        )
        self._lists = np.empty(2 * n, np.int32)
        self._n_listed = 0

    def form(self, groups: np.ndarray, sizes: np.ndarray, members: np.ndarray) -> None:
        """Create new groups from ``members``, which must be ordered by group and then by text position."""
        self.of[members] = groups.repeat(sizes)
        self.size[groups] = self._list_length[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self._list_start[groups] = self._n_listed + sizes.cumsum() - sizes
        self._lists[self._n_listed : self._n_listed + len(members)] = members
        self._n_listed += len(members)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the suffixes in the given groups, ordered by group and then by text position."""
        lengths = self._list_length[groups]
        candidates = self._lists[
            concat_ranges(self._list_start[groups], lengths)
        ].astype(np.intp)
        return candidates[self.of[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes into new groups, one per run length, ranked just above the remainder of their old groups."""
        keys = self.of[suffixes].astype(np.int64) << 32 | run_lengths
        order = keys.argsort(kind="stable")
        keys = keys[order]
        starts, sizes = find_equal_runs(keys)
        first_idx, n_new_groups = find_equal_runs(keys[starts] >> 32)
        old_groups = keys[starts[first_idx]] >> 32
        n_remaining = self.size[old_groups] - np.add.reduceat(sizes, first_idx)
        self.size[old_groups] = n_remaining
        self.ending_at[old_groups + np.maximum(n_remaining - 1, 0)] = old_groups
        self.form(
            (old_groups + n_remaining - starts[first_idx]).repeat(n_new_groups)
            + starts,
            sizes,
            suffixes[order],
        )


def suffix_array(
    data: np.ndarray, bounds: np.ndarray, families: np.ndarray
) -> np.ndarray:
    """Return all text positions, sorted by family and then by the suffix from that position to the end of its text.

    :param data: bytes, or other small non-negative symbols.
    :param families: a small non-negative family id for each text. Ties between equal suffixes follow text order.
    """
    # Every text is delimited by a sentinel on both sides. Sentinels take the lowest ranks and are never sorted.
    n_sentinels = len(bounds)
    lengths = np.diff(bounds)
    positions = (np.arange(len(data)) + lengths_to_row_indices(lengths) + 1).astype(
        np.int32
    )
    groups = _Groups(len(data) + n_sentinels)
    groups.of[bounds + np.arange(n_sentinels)] = np.arange(n_sentinels)
    n_symbols = int(data.max(initial=0)) + 1
    _group_by_first_symbol(
        groups,
        families.astype(np.int64).repeat(lengths) * n_symbols + data,
        positions,
        n_sentinels,
    )

    family_bounds = n_sentinels + lengths_to_bounds(
        np.bincount(families, lengths).astype(np.int64)
    )
    steps = _group_by_lyndon_prefix(
        groups, family_bounds[:-1], family_bounds[1:], n_sentinels
    )
    ranks = _emit_groups(groups.of, steps)
    order = np.empty(len(data), np.int64)
    order[ranks[positions] - n_sentinels] = np.arange(len(data))
    return order


def _group_by_first_symbol(
    groups: _Groups, symbols: np.ndarray, positions: np.ndarray, first_rank: int
) -> None:
    sorted_keys = np.sort(symbols << 32 | positions)
    starts, sizes = find_equal_runs(sorted_keys >> 32)
    groups.form(first_rank + starts, sizes, sorted_keys & 0xFFFFFFFF)


def _group_by_lyndon_prefix(
    groups: _Groups,
    lower_bounds: np.ndarray,
    upper_bounds: np.ndarray,
    n_sentinels: int,
) -> list[_Step]:
    """Process each family's groups in descending order, appending each Lyndon word to its previous smaller suffixes.

    Unprocessed suffixes form a doubly linked list. All greater suffixes have already been unlinked, so the previous
    smaller suffix of a run of adjacent members is the run's predecessor, and the next smaller suffix is its successor.
    """
    prev_links = np.arange(-1, len(groups.of) - 1, dtype=np.int32)
    next_links = prev_links + 2
    steps = []
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        upper_bounds = groups.ending_at[upper_bounds[is_active] - 1].astype(np.intp)
        members = groups.members(upper_bounds)

        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = prev_links[members[1:]] != members[:-1]
        first_idx, run_lengths = runs_from_start_flags(is_run_start)
        last_idx = first_idx + run_lengths - 1
        previous_smaller = prev_links[members[first_idx]].astype(np.intp)
        next_smaller = next_links[members[last_idx]]
        next_links[previous_smaller], prev_links[next_smaller] = (
            next_smaller,
            previous_smaller,
        )

        repeats = last_idx.repeat(run_lengths) - np.arange(len(members))
        steps.append(
            _Step(
                upper_bounds,
                groups.size[upper_bounds],
                members,
                repeats,
                next_smaller.repeat(run_lengths),
            )
        )
        in_text = groups.of[previous_smaller] >= n_sentinels
        groups.promote(previous_smaller[in_text], run_lengths[in_text])
    return steps


def _emit_groups(ranks: np.ndarray, steps: list[_Step]) -> np.ndarray:
    """Process the groups in ascending order, ranking each group's members by the suffix after their Lyndon word."""
    for step in reversed(steps):
        keys = (step.groups.repeat(step.sizes) + step.repeats) << 32 | ranks[step.rests]
        ranks[step.members[keys.argsort(kind="stable")]] = concat_ranges(
            step.groups, step.sizes
        )
    return ranks
