"""Test Stupid Backoff scores against a brute-force implementation."""

import math
import random
from collections import Counter

import pytest

from raincheck.llm.backoff_scores import backoff_scores
from tests.llm.corpora import ascii_lower, create_corpus, edge_case_rows, split_words
from tests.support import assert_rows


def ngrams(text, order):
    padded = [None] * (order - 1) + split_words(ascii_lower(text))
    return list(zip(*(padded[i:] for i in range(order))))


def count_ngrams(texts, order):
    counts = Counter()
    for text in texts:
        doc_ngrams = ngrams(text, order)
        counts.update(
            ngram[start:] for ngram in doc_ngrams for start in range(order + 1)
        )
        counts.update((None,) * n for n in range(1, order) if doc_ngrams)
    return counts


def brute_force_scores(rows, order, reference=None):
    corpus_counts = count_ngrams(
        [text for _, text in (rows if reference is None else reference)], order
    )
    for doc_id, text in rows:
        held_out_counts = count_ngrams([text] if reference is None else [], order)

        def score(ngram, held_out_counts=held_out_counts):
            if not ngram:
                return 1 / max(corpus_counts[()] - held_out_counts[()], 1)
            count = corpus_counts[ngram] - held_out_counts[ngram]
            return (
                count / (corpus_counts[ngram[:-1]] - held_out_counts[ngram[:-1]])
                if count
                else 0.4 * score(ngram[1:])
            )

        doc_ngrams = ngrams(text, order)
        log10_score = math.fsum(math.log10(score(ngram)) for ngram in doc_ngrams)
        n_full_matches = sum(
            corpus_counts[ngram] > held_out_counts[ngram] for ngram in doc_ngrams
        )
        yield doc_id, len(doc_ngrams), n_full_matches, log10_score, (
            10 ** (-log10_score / len(doc_ngrams)) if doc_ngrams else None
        )


def repetitive_rows(rng, n):
    return [
        (
            i,
            " ".join(
                rng.choices("aAbcdefg", [30, 9, 8, 4, 2, 1, 1, 1], k=rng.randint(0, 30))
            ),
        )
        for i in range(n)
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_brute_force(spark, at_scale, order):
    rng = random.Random(order)
    rows = repetitive_rows(rng, 200) + edge_case_rows(rng)
    scores = backoff_scores(
        create_corpus(spark, rows), order=order, block_bytes=500, partition_words=2000
    )
    assert_rows(scores, brute_force_scores(rows, order))


def test_scores_against_reference_corpus(spark):
    reference = [(1, "the cat sat"), (2, "the cat ran")]
    rows = [(1, "The cat sat"), (2, "sat dog")]
    scores = backoff_scores(create_corpus(spark, rows), create_corpus(spark, reference))
    assert_rows(scores, brute_force_scores(rows, 3, reference))
    assert_rows(
        scores.select("log10_score"),
        [(math.log10(1 / 2),), (math.log10(0.4**2 / 6 * 0.4**3 / 6),)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "alone alone")]], ids=["empty", "no other words"]
)
def test_handles_empty_ngram_counts(spark, rows):
    assert_rows(backoff_scores(create_corpus(spark, rows)), brute_force_scores(rows, 3))
