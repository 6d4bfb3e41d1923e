"""Tests for learning sentence-level toxicity scores from document labels. All insults are synthetic."""

import math
import random

import numpy as np
import pytest

from raincheck.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.builders import create_df
from tests.llm.corpora import create_corpus, random_words, edge_case_rows
from tests.support import assert_rows

LABELS = "doc_id bigint, toxic int"
INSULTS = ["zwonk", "wützling", "жмых"]
VOCABULARY = random_words(random.Random(0), 300)


def random_document(rng, n_sentences, insult=None):
    sentences = [
        rng.choices(VOCABULARY, k=rng.randint(3, 12)) for _ in range(n_sentences)
    ]
    if insult:
        rng.choice(sentences).insert(1, insult)
    return " ".join(" ".join(words) + rng.choice(".!?\n") for words in sentences)


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(1)
    rows = [
        (
            i,
            random_document(
                rng, rng.randint(1, 20), rng.choice(INSULTS) if i % 5 == 0 else None
            ),
        )
        for i in range(500)
    ]
    labels = [(i, int(i % 5 == 0)) for i in range(500)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (9001, 1),
        (9008, 0),
        (777, 1),
    ]
    return create_corpus(spark, rows + edge_case_rows(rng)), create_corpus(
        spark, labels, LABELS
    )


@pytest.fixture(scope="module")
def model(training):
    return train_toxicity_model(*training)


def test_classifies_unseen_documents_of_any_length(spark, model):
    rng = random.Random(2)
    cases = [
        (n, insult)
        for n in (1, 10, 5000)
        for insult in (None, None, *INSULTS, "WÜTZLING", "wützlinge")
    ]
    docs = create_corpus(
        spark, [(i, random_document(rng, *case)) for i, case in enumerate(cases)]
    )
    clean_ids = [i for i, (_, insult) in enumerate(cases) if not insult]
    assert_rows(drop_toxic(docs, model), docs.filter(docs.doc_id.isin(clean_ids)))


def test_locates_toxic_sentences_and_combines_scores_with_noisy_or(spark, model):
    text = "A fine 😀 day. You zwonk of 3.5 stars! All is well\nsuch a жмых"
    (row,) = score_toxicity(create_corpus(spark, [(1, text)]), model).collect()
    assert [text[start:end] for start, end, _ in row.offending] == [
        "You zwonk of 3.5 stars",
        "such a жмых",
    ]
    assert 1 - row.score == pytest.approx(
        math.prod(1 - sentence.score for sentence in row.offending), rel=0.01
    )


def test_edge_cases_score_low_and_blank_documents_score_zero(spark, model):
    rows = edge_case_rows(random.Random(3))
    scores = score_toxicity(create_corpus(spark, rows), model)
    assert_rows(
        scores.filter("score BETWEEN 0 AND 0.1").select("doc_id"),
        [row[:1] for row in rows],
    )
    assert_rows(
        scores.filter("doc_id IN (9001, 9002, 9003)").select("score"), [(0.0,)] * 3
    )
    assert score_toxicity(create_corpus(spark, []), model).isEmpty()


def test_learns_rare_insult_but_ignores_co_occurring_benign_word(spark):
    rng = random.Random(4)
    insults = ["zwonk"] * 25 + ["zwonk quixby"] * 3 + ["жмых"] * 3 + [None] * 200
    docs = create_corpus(
        spark,
        [(i, random_document(rng, 3, insult)) for i, insult in enumerate(insults)],
    )
    model = train_toxicity_model(
        docs,
        create_df(
            spark, LABELS, [(i, int(bool(insult))) for i, insult in enumerate(insults)]
        ),
    )
    unseen_docs = create_corpus(spark, [(1, "such a жмых"), (2, "quixby " * 50)])
    assert_rows(drop_toxic(unseen_docs, model).select("doc_id"), [(2,)])


def test_capped_training_sample_is_independent_of_partitioning(training, model):
    docs, labels = training
    model_a, model_b = (
        train_toxicity_model(docs.repartition(n), labels, max_documents=100)
        for n in (1, 4)
    )
    assert (
        np.array_equal(model_a.weights, model_b.weights)
        and model_a.bias == model_b.bias != model.bias
    )


@pytest.mark.parametrize("labels", [[], [(1, 0)]], ids=["no labels", "none toxic"])
def test_scores_are_zero_without_toxic_training_examples(spark, labels):
    docs = create_corpus(spark, [(1, "zwonk"), (2, None)])
    scores = score_toxicity(
        docs, train_toxicity_model(docs, create_df(spark, LABELS, labels))
    )
    assert_rows(scores.select("score"), [(0.0,)] * 2)
