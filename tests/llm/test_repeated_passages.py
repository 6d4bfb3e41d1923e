"""Tests for suffix automata and word-level passage deduplication, checked against brute force."""

import random
from itertools import compress

from hypothesis import given, settings
from hypothesis import strategies as st

from raincheck.llm.repeated_passages import PASSAGE_WINDOWS, remove_repeated_passages
from raincheck.llm.suffix_automaton import build_automaton, compute_matching_statistics
from tests.llm.corpora import (
    create_corpus,
    random_words,
    edge_case_rows,
    random_text,
    split_words,
)
from tests.support import assert_rows

SMALL_ALPHABET_TEXT = st.text("abc", max_size=25)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(-2, 3), SMALL_ALPHABET_TEXT), max_size=5),
    SMALL_ALPHABET_TEXT,
    st.integers(-2, 4),
)
def test_matching_statistics_count_only_earlier_documents(passages, text, cutoff_id):
    earlier_passages = [passage for doc_id, passage in passages if doc_id < cutoff_id]
    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0
            or any(text[end - n : end] in passage for passage in earlier_passages)
        )
        for end in range(1, len(text) + 1)
    ]
    assert (
        compute_matching_statistics(build_automaton(passages), text, cutoff_id)
        == expected
    )


def brute_force_deduplicate(rows, window):
    def enumerate_ngrams(words):
        return enumerate(zip(*(words[i:] for i in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: row[0]
    ):
        for _, ngram in enumerate_ngrams(split_words(text)):
            first_doc_ids.setdefault(ngram, doc_id)
    for doc_id, text in rows:
        words = split_words(text)
        keep_mask = [True] * len(words)
        for i, ngram in enumerate_ngrams(words):
            if doc_id is not None and first_doc_ids[ngram] < doc_id:
                keep_mask[i : i + window] = [False] * window
        yield doc_id, len(words), keep_mask.count(False), " ".join(
            compress(words, keep_mask)
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_passages(
        create_corpus(spark, rows), window, **options
    ).collect()
    actual = [
        (
            r.doc_id,
            r.n_words,
            sum(s.end - s.start for s in r.spans),
            " ".join(split_words(r.kept)),
        )
        for r in result
    ]
    assert_rows(actual, brute_force_deduplicate(rows, window))
    return {row.doc_id: row.kept for row in result}


def test_removes_injected_passages_and_handles_edge_cases(spark):
    rng = random.Random(1)
    long_doc_words = random_words(rng, 3 * PASSAGE_WINDOWS)
    intra_doc_repeat = random_text(rng, 20)
    boundary_words = long_doc_words[PASSAGE_WINDOWS - 6 : PASSAGE_WINDOWS + 7]
    texts = [
        " ".join(long_doc_words),
        "Before\n\n" + " \t".join(boundary_words) + "  after.\n",
        " ".join(long_doc_words[:12]),
    ]
    texts += [
        f"{intra_doc_repeat} {intra_doc_repeat}",
        " ".join(long_doc_words).upper(),
        random_text(rng, 100) + " " + "\n".join(long_doc_words[5:]),
    ]
    kept_texts = assert_matches_brute_force(
        spark, [*enumerate(texts), *edge_case_rows(rng)], 13
    )
    assert (kept_texts[0], kept_texts[1], kept_texts[3]) == (
        texts[0],
        "Before\n\nafter.\n",
        texts[3],
    )


def test_handles_frequent_passages_across_many_small_shards(spark, at_scale):
    rng = random.Random(2)
    common_passages = [random_text(rng, 8) for _ in range(4)]
    texts = [" ".join(rng.choices("abcdef", k=rng.randint(0, 30))) for _ in range(400)]
    texts[::2] = [f"{text} {rng.choice(common_passages)}" for text in texts[::2]]
    assert_matches_brute_force(
        spark, [(rng.randint(-500, 500), text) for text in texts], 5, shard_passages=2
    )


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 13)
