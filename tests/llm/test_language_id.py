"""Tests for language identification on unseen text, with code lengths checked against a byte-by-byte reference."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from raincheck.llm.context_tree import compute_code_lengths
from raincheck.llm.language_id import identify_languages, train_language_model
from tests.llm.corpora import create_corpus, edge_case_rows
from tests.support import assert_rows

# Synthetic languages. The first two differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "lo", "mi", "su"],
    "ak": ["ak", "ol", "im", "us"],
    "zh": ["жа", "ло", "ka"],
}


def random_text_in_language(rng, lang, n_words):
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def contexts(text, order):
    data = b"\xff" * order + text.encode()
    return [
        ([data[i - n : i] for n in range(order, -1, -1)], data[i])
        for i in range(order, len(data))
    ]


def brute_force_bits(training, text, order):
    counts = defaultdict(Counter)
    for backoff_contexts, byte in (
        pair for training_text in training for pair in contexts(training_text, order)
    ):
        for context in backoff_contexts:
            counts[context][byte] += 1
    bits = 0
    for backoff_contexts, byte in contexts(text, order):
        excluded = set()
        for symbol_counts in filter(None, map(counts.get, backoff_contexts)):
            total = sum(
                n for symbol, n in symbol_counts.items() if symbol not in excluded
            ) + len(symbol_counts)
            bits += math.log2(total / symbol_counts.get(byte, len(symbol_counts)))
            if byte in symbol_counts:
                break
            excluded |= symbol_counts.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    rows = [
        (None, random_text_in_language(rng, lang, 20), lang)
        for lang in SYLLABLES
        for _ in range(15)
    ]
    return [*rows, rows[0], (1, "unlabelled", None), (2, None, "ka"), (3, "", "silent")]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_language_model(create_corpus(spark, training))


def test_predicts_language_and_exact_code_length_for_unseen_texts(
    spark, training, model
):
    rng = random.Random(2)
    cases = [
        (lang, random_text_in_language(rng, lang, n) + suffix)
        for lang in SYLLABLES
        for n in (4, 300)
        for suffix in ("", " q€k")
    ]
    expected = [
        (
            i,
            lang,
            brute_force_bits(
                [row[1] for row in training if row[1] and row[2] == lang], text, 4
            ),
        )
        for i, (lang, text) in enumerate(cases)
    ]
    docs = create_corpus(
        spark, [(i, text, "wrong") for i, (_, text) in enumerate(cases)]
    )
    predictions = identify_languages(docs, model).collect()
    assert_rows(
        [
            (i, lang, bits * len(cases[i][1].encode()))
            for i, lang, _, bits in predictions
        ],
        expected,
    )
    assert all(0.9 < row.score <= 1 for row in predictions)


def test_pruned_model_has_bounded_size_and_normalized_probabilities(spark, training):
    pruned_model = train_language_model(
        create_corpus(spark, training), order=3, max_nodes=150
    )
    assert pruned_model.trees.keys() == SYLLABLES.keys()
    for tree in pruned_model.trees.values():
        assert 10 < len(tree.nodes) <= 51
        for context in (b"kal", b"a k", b"???"):
            ngrams = (int.from_bytes(context) << 8) + np.arange(256)
            assert np.exp2(
                -compute_code_lengths(tree, ngrams, 3)
            ).sum() == pytest.approx(1)


def test_pruning_preserves_code_lengths_of_retained_nodes(spark, training, model):
    pruned_model = train_language_model(create_corpus(spark, training), max_nodes=300)
    for lang in SYLLABLES:
        pruned_tree = pruned_model.trees[lang]
        full_tree = model.trees[lang]
        assert 0 < len(pruned_tree.nodes) < len(full_tree.nodes)
        assert pruned_tree.symbol_bits == pytest.approx(
            full_tree.symbol_bits[np.isin(full_tree.nodes, pruned_tree.nodes)]
        )


def test_retains_rare_contexts_with_many_languages(spark):
    rng = random.Random(4)
    varied_text = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3000))
    rows = [
        (None, varied_text, "varied"),
        *((None, "x", f"other {i}") for i in range(199)),
    ]
    predictions = identify_languages(
        create_corpus(spark, [(1, varied_text[100:200])]),
        train_language_model(create_corpus(spark, rows)),
    )
    expected = brute_force_bits([varied_text], varied_text[100:200], 4) / 100
    assert_rows(
        predictions.select("lang_pred", "bits_per_byte"), [("varied", expected)]
    )


def test_texts_without_letters_are_undetermined(spark, model):
    rows = [*edge_case_rows(random.Random(3)), (1, "12 + 3 😀"), (2, "東")]
    predictions = identify_languages(create_corpus(spark, rows), model)
    assert_rows(predictions.select("doc_id"), [row[:1] for row in rows])
    undetermined = [
        (doc_id, "und", 0.0, None) for doc_id in (1, 9001, 9002, 9003, None)
    ]
    assert_rows(
        predictions.filter(~predictions.lang_pred.isin(*SYLLABLES)), undetermined
    )


def test_breaks_language_ties_alphabetically(spark):
    docs = create_corpus(spark, [(1, "same", "b"), (2, "same", "a")])
    assert_rows(
        identify_languages(docs, train_language_model(docs)).select(
            "lang_pred", "score"
        ),
        [("a", 0.5)] * 2,
    )


def test_handles_empty_input(spark, model):
    assert identify_languages(create_corpus(spark, []), model).isEmpty()
    empty_model = train_language_model(create_corpus(spark, []))
    assert_rows(
        identify_languages(create_corpus(spark, [(1, "text")]), empty_model),
        [(1, "und", 0.0, None)],
    )
