"""A word-level suffix automaton over reference passages that tracks the first document containing each substring.

Based on Blumer et al., "The smallest automaton recognizing the subwords of a text" (1985).
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple


class Automaton(NamedTuple):
    """Per-state transitions, suffix links, longest substring lengths and first document ids."""

    moves: list[dict]
    links: list[int]
    lengths: list[int]
    first_docs: list[int]


def build_automaton(passages: Iterable[tuple[int, Sequence]]) -> Automaton:
    """Build a suffix automaton from ``(doc_id, words)`` passages. Matches never cross passage boundaries."""
    transitions, links, lengths, first_docs = automaton = Automaton(
        [{}], [-1], [0], [0]
    )
    last = 0
    for doc_id, words in sorted(passages, key=lambda passage: passage[0]):
        for word in (*words, None):
            state, last = last, len(transitions)
            transitions.append({})
            links.append(0)
            lengths.append(lengths[state] + 1)
            first_docs.append(doc_id)
            while (
                state >= 0
                and (target := transitions[state].setdefault(word, last)) == last
            ):
                state = links[state]
            if state < 0:
                continue
            if lengths[target] == lengths[state] + 1:
                links[last] = target
                continue
            clone = len(transitions)
            transitions.append(transitions[target].copy())
            links.append(links[target])
            lengths.append(lengths[state] + 1)
            first_docs.append(first_docs[target])
            links[target] = links[last] = clone
            while state >= 0 and transitions[state][word] == target:
                transitions[state][word] = clone
                state = links[state]
    return automaton


def compute_matching_statistics(
    automaton: Automaton, words: Sequence, before_doc_id: int
) -> list[int]:
    """Return the length of the longest match ending at each word, in documents with an id below ``before_doc_id``."""
    transitions, links, lengths, first_docs = automaton
    state = length = 0
    match_lengths = []
    for word in words:
        while True:
            target = transitions[state].get(word)
            if target is not None and first_docs[target] < before_doc_id:
                state, length = target, length + 1
                break
            if state == 0:
                break
            state = links[state]
            length = lengths[state]
        match_lengths.append(length)
    return match_lengths


def find_matched_spans(
    automaton: Automaton, words: Sequence, before_doc_id: int, min_words: int
) -> list[list[int]]:
    """Return the maximal half-open ``[start, end]`` word spans covered by matches of at least ``min_words`` words."""
    spans = []
    for end, length in enumerate(
        compute_matching_statistics(automaton, words, before_doc_id), 1
    ):
        if length < min_words:
            continue
        if spans and end - length <= spans[-1][1]:
            spans[-1][1] = end
        else:
            spans.append([end - length, end])
    return spans
