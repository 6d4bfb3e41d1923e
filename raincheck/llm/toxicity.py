"""Toxicity classification with multiple-instance learning: score sentences using only document-level labels.

A logistic model over words and word stems gives the probability that a sentence is toxic. A document is toxic if any
of its sentences is (noisy-OR). Fitting this to the labels attributes toxicity to individual sentences, so a slur
counts as much in a long text as in a short one, and the model can locate it.

In a large vocabulary, some words correlate with toxic labels by chance. A word therefore gets a weight only if it is
significant after a multiple-testing correction, or if it covers toxic documents that stronger features miss.
"""

import math
import unicodedata
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from raincheck.llm.arrays import (
    Batches,
    lengths_to_bounds,
    find_equal_runs,
    find_first_occurrences,
    to_list_array,
    mix64,
    lengths_to_row_indices,
    chunk_text_batches,
    find_true_runs,
)
from raincheck.llm.corpus import (
    document_id,
    limit_arrow_batch_size,
    map_batches,
    stage_large_rows,
    text_bytes,
)
from raincheck.llm.words import hash_spans
from raincheck.sources.scratch import releasing_scratch, stage_as_parquet

# A full stop only terminates a sentence when it is not followed by a letter or digit.
_SENTENCE_TERMINATORS = ".!?\n。！？؟।"
_STEM_LENGTHS = (5, 6, 7, 8)
_GAP, _STOP = 0, 1
_NO_FEATURE = 0

_CHUNK_BYTES = 2**21
_MIN_ODDS_RATIO = 2
_FIT_STEPS = 400
_MAX_LOG_ODDS = 30.0
_PREDICTION_SCHEMA = (
    "score double, offending array<struct<start: bigint, end: bigint, score: double>>"
)


def _normalize_char(character: str) -> int:
    if unicodedata.category(character)[0] in "LMN":
        return ord(character.lower()[0])
    return _STOP if character in _SENTENCE_TERMINATORS else _GAP


_CHAR_NORMALIZATION_TABLE = np.array(
    [_normalize_char(chr(code_point)) for code_point in range(2**16)], np.uint16
)


class ToxicityModel(NamedTuple):
    """Hashes of the selected word and stem features, and their weights.

    ``bias`` is the log-odds that a sentence with none of these features is toxic. ``leak`` is the log-odds that a
    document is toxic for an unmodelled reason; without it, the model would attribute such labels to document length.
    """

    features: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float


class _Sentences(NamedTuple):
    """Tokenised sentences for a batch of texts. ``words`` indexes ``features``, which has one row per distinct word."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    n_words: np.ndarray
    words: np.ndarray
    features: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 40_000,
    max_features: int = 4096,
    min_bic_gain: float = 2.0,
    l2_penalty: float = 0.001,
) -> ToxicityModel:
    """Fit the sentence-level model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Label rows containing nulls are ignored, and an id with conflicting labels is treated as toxic. Documents are
    deduplicated by id, keeping the text that sorts first. Without toxic examples, the model predicts no toxicity.

    :param max_documents: maximum number of labelled documents, sampled by a hash of the id.
    :param max_features: maximum number of word and stem features.
    :param min_bic_gain: minimum reduction in the Bayesian information criterion (BIC) a candidate must achieve alone.
    :param l2_penalty: ridge penalty on the weights.
    """
    valid_labels = labels.select(
        document_id(labels), labels["toxic"].cast("boolean").alias("toxic")
    ).dropna()
    doc_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
    )
    labeled_docs = docs.select(document_id(docs), text_bytes(docs)).join(
        F.broadcast(doc_labels.limit(max_documents)), "doc_id"
    )
    with releasing_scratch(docs.sparkSession):
        sample = stage_large_rows(
            labeled_docs.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
        )
        partial_counts = map_batches(
            sample, _count_features, "feature bigint, toxic bigint, n bigint"
        )
        feature_counts = stage_as_parquet(
            partial_counts.groupBy("feature").agg(
                F.sum("toxic").alias("toxic"), F.sum("n").alias("n")
            )
        )
        features = _select_candidate_features(
            sample, feature_counts, max_features, min_bic_gain
        )
        schema = "doc_id bigint, toxic boolean, n_sentences bigint, sentences array<int>, features array<int>"
        bags = (
            map_batches(sample, partial(_build_feature_bags, features=features), schema)
            .where("n_sentences > 0")
            .toArrow()
        )
        is_selected = _select_significant_features(
            bags, len(features), feature_counts.count()
        )
    weights, bias, leak = _fit_noisy_or(bags.sort_by("doc_id"), is_selected, l2_penalty)
    return ToxicityModel(features[is_selected], weights[is_selected], bias, leak)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the document-level ``score`` and the ``offending`` sentences for each input row.

    Offending sentences score at least 0.5 and are given as character offsets spanning their first to last word.
    Null or wordless texts score 0. Ids do not affect scoring and may be null or duplicated. Empty input gives no rows.
    """
    return docs.select(
        document_id(docs), _prediction_column(docs, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep rows whose text scores below ``threshold``, preserving all columns. Null and empty texts are kept."""
    return docs.where(_prediction_column(docs, model)["score"] < threshold)


def _prediction_column(docs: DataFrame, model: ToxicityModel) -> Column:
    @F.arrow_udf(_PREDICTION_SCHEMA)
    def toxicity(texts: pa.Array) -> pa.Array:
        chunks = chunk_text_batches([pa.record_batch({"text": texts})], _CHUNK_BYTES)
        return pa.concat_arrays(
            [_score_texts(chunk["text"], model) for chunk in chunks]
        )

    limit_arrow_batch_size(docs.sparkSession)
    return toxicity(text_bytes(docs))


def _score_texts(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    sentences = _featurize_sentences(texts)
    word_weights = np.append(model.weights, 0.0)[
        _lookup_feature_indices(sentences.features, model.features)
    ].sum(axis=1)
    logits = model.bias + np.add.reduceat(
        word_weights[sentences.words], lengths_to_bounds(sentences.n_words)[:-1]
    )
    hazards = np.logaddexp(0, logits)
    leak_hazards = np.logaddexp(0, model.leak) * (
        np.bincount(sentences.text, minlength=len(texts)) > 0
    )
    scores = -np.expm1(-leak_hazards - np.bincount(sentences.text, hazards, len(texts)))
    offending_idx = np.flatnonzero(logits >= 0)
    fields = [
        sentences.starts[offending_idx],
        sentences.ends[offending_idx],
        -np.expm1(-hazards[offending_idx]),
    ]
    offending = to_list_array(
        pa.StructArray.from_arrays(fields, ["start", "end", "score"]),
        np.searchsorted(sentences.text[offending_idx], np.arange(len(texts) + 1)),
    )
    return pa.StructArray.from_arrays([scores, offending], ["score", "offending"])


def _featurize_sentences(texts: pa.Array) -> _Sentences:
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    bounds = lengths_to_bounds(list(map(len, decoded)))
    code_points = np.frombuffer(("".join(decoded) + " ").encode("utf-32-le"), np.uint32)
    normalized = _CHAR_NORMALIZATION_TABLE.take(code_points, mode="clip")
    starts, ends = find_true_runs(normalized > _STOP, bounds)

    terminators = np.flatnonzero(normalized == _STOP)
    terminators = terminators[
        (code_points[terminators] != ord(".")) | (normalized[terminators + 1] <= _STOP)
    ]
    first_word_idx, n_words = find_equal_runs(
        np.searchsorted(np.sort(np.concatenate([terminators, bounds])), starts, "right")
    )
    text_idx = np.searchsorted(bounds, starts[first_word_idx], "right") - 1
    spans = (
        starts[first_word_idx] - bounds[text_idx],
        ends[first_word_idx + n_words - 1] - bounds[text_idx],
    )

    data = normalized.view(np.uint8)
    word_ids, hashes = pd.factorize(hash_spans(data, 2 * starts, 2 * ends))
    first_occurrences = find_first_occurrences(word_ids)
    starts = starts[first_occurrences]
    ends = ends[first_occurrences]
    features = [hashes]
    for length in _STEM_LENGTHS:
        stems = mix64(
            hash_spans(data, 2 * starts, 2 * np.minimum(starts + length, ends))
        )
        features.append(np.where(ends - starts > length, stems, _NO_FEATURE))
    return _Sentences(
        text_idx, *spans, n_words, word_ids, np.stack(features, axis=1).view(np.int64)
    )


def _lookup_feature_indices(hashes: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Return the index of each hash in ``features``, or -1 if it is absent."""
    return pd.Index(features).get_indexer(hashes.ravel()).reshape(hashes.shape)


def _select_candidate_features(
    sample: DataFrame, feature_counts: DataFrame, max_features: int, min_bic_gain: float
) -> np.ndarray:
    """Return the word and stem features most strongly associated with toxic documents."""
    n_toxic, n_documents = sample.agg(F.count_if("toxic"), F.count("*")).first()
    base_rate = (n_toxic + 0.5) / (n_documents + 1)
    toxic, n = F.col("toxic"), F.col("n")
    log_likelihood_ratio = sum(
        observed * F.log(F.greatest(observed, F.lit(1)) / (n * expected_rate))
        for observed, expected_rate in ((toxic, base_rate), (n - toxic, 1 - base_rate))
    )
    bic_gain = 2 * log_likelihood_ratio - math.log1p(n_documents)
    exceeds_min_odds_ratio = toxic * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * (
        n - toxic
    )
    candidates = feature_counts.where(
        exceeds_min_odds_ratio & (bic_gain >= min_bic_gain)
    ).orderBy(bic_gain.desc(), "feature")
    return np.array([row.feature for row in candidates.take(max_features)], np.int64)


def _count_features(batches: Batches) -> Batches:
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        sentences = _featurize_sentences(chunk["text"])
        codes, features = pd.factorize(sentences.features.ravel())
        codes = codes.reshape(sentences.features.shape)[sentences.words]
        pairs = np.sort(
            codes * chunk.num_rows + sentences.text.repeat(sentences.n_words)[:, None],
            axis=None,
        )
        feature_idx, text_idx = np.divmod(
            pairs[find_equal_runs(pairs)[0]], chunk.num_rows
        )
        is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        toxic_counts, doc_counts = (
            np.bincount(indices, minlength=len(features))
            for indices in (feature_idx[is_toxic], feature_idx)
        )
        yield pa.record_batch(
            {"feature": features, "toxic": toxic_counts, "n": doc_counts}
        ).filter(features != _NO_FEATURE)


def _build_feature_bags(batches: Batches, features: np.ndarray) -> Batches:
    """Encode each document as its sentence count and the sentence and feature indices of every feature match."""
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        sentences = _featurize_sentences(chunk["text"])
        feature_idx = _lookup_feature_indices(sentences.features, features)[
            sentences.words
        ]
        word_idx, feature_type = np.nonzero(feature_idx >= 0)
        sentence_idx = lengths_to_row_indices(sentences.n_words)[word_idx]
        sentence_bounds = np.searchsorted(sentences.text, np.arange(chunk.num_rows + 1))
        match_bounds = np.searchsorted(sentence_idx, sentence_bounds)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "toxic": chunk["toxic"],
                "n_sentences": np.diff(sentence_bounds),
                "sentences": to_list_array(
                    (
                        sentence_idx - sentence_bounds[sentences.text[sentence_idx]]
                    ).astype(np.int32),
                    match_bounds,
                ),
                "features": to_list_array(
                    feature_idx[word_idx, feature_type].astype(np.int32), match_bounds
                ),
            }
        )


def _select_significant_features(
    bags: pa.Table, n_features: int, vocab_size: int
) -> np.ndarray:
    """Flag features that are significant after correcting for ``vocab_size`` tests, or needed to cover toxic documents.

    Coverage uses greedy set cover: select the best feature, remove its documents, and rescore on the remainder.
    """
    is_toxic = bags["toxic"].to_numpy()
    bag_features = bags["features"].combine_chunks()
    pairs = np.unique(
        lengths_to_row_indices(bag_features.value_lengths().to_numpy()) << 32
        | bag_features.flatten().to_numpy()
    )
    bag_idx, feature_idx = np.divmod(pairs, 2**32)

    def compute_log_likelihood_ratios(doc_mask: np.ndarray) -> np.ndarray:
        base_rate = (is_toxic[doc_mask].sum() + 0.5) / (doc_mask.sum() + 1)
        observed = np.array(
            [
                np.bincount(
                    feature_idx[(doc_mask & class_mask)[bag_idx]], minlength=n_features
                )
                for class_mask in (is_toxic, ~is_toxic)
            ]
        )
        expected = np.outer(
            [base_rate, 1 - base_rate], np.maximum(observed.sum(axis=0), 1)
        )
        exceeds_min_odds_ratio = (
            observed[0] * (1 - base_rate) > _MIN_ODDS_RATIO * base_rate * observed[1]
        )
        return exceeds_min_odds_ratio * (
            observed * np.log(np.maximum(observed, 1) / expected)
        ).sum(axis=0)

    threshold = math.log1p(vocab_size)
    is_uncovered = np.ones(len(is_toxic), bool)
    is_selected = compute_log_likelihood_ratios(is_uncovered) > threshold
    is_mostly_toxic = np.bincount(feature_idx, is_toxic[bag_idx] - 0.5, n_features) > 0
    while (gains := is_mostly_toxic * compute_log_likelihood_ratios(is_uncovered)).max(
        initial=0
    ) > threshold / 2:
        is_selected[gains.argmax()] = True
        is_uncovered[bag_idx[feature_idx == gains.argmax()]] = False
    return is_selected


def _fit_noisy_or(
    bags: pa.Table, is_selected: np.ndarray, l2_penalty: float
) -> tuple[np.ndarray, float, float]:
    """Fit the bias, leak and non-negative weights by maximising the penalised likelihood with Rprop.

    Defining a sentence's hazard as ``-log(1 - p)``, a document is non-toxic with probability ``exp(-sum of hazards)``.
    """
    is_toxic = bags["toxic"].to_numpy()
    n_sentences = bags["n_sentences"].to_numpy()
    n_features = len(is_selected)
    bag_sentences = bags["sentences"].combine_chunks()
    feature_idx = bags["features"].combine_chunks().flatten().to_numpy()
    match_bag_idx = lengths_to_row_indices(bag_sentences.value_lengths().to_numpy())
    run_starts, run_lengths = find_equal_runs(
        match_bag_idx << 32 | bag_sentences.flatten().to_numpy()
    )
    sentence_idx = lengths_to_row_indices(run_lengths)
    bag_idx = match_bag_idx[run_starts]
    n_featureless = n_sentences - np.bincount(bag_idx, minlength=len(is_toxic))

    def compute_gradient(weights: np.ndarray, bias: float, leak: float) -> np.ndarray:
        hazards = np.logaddexp(
            0, bias + np.bincount(sentence_idx, weights[feature_idx])
        )
        bias_hazard, leak_hazard = np.logaddexp(0, [bias, leak])
        total_hazards = (
            np.bincount(bag_idx, hazards, len(is_toxic))
            + n_featureless * bias_hazard
            + leak_hazard
        )
        grad_total = np.where(
            is_toxic, np.exp(-total_hazards) / np.expm1(-total_hazards), 1.0
        )
        grad_logit = grad_total[bag_idx] * -np.expm1(-hazards)
        grad_bias = grad_logit.sum() + grad_total @ n_featureless * -np.expm1(
            -bias_hazard
        )
        grad_leak = grad_total.sum() * -np.expm1(-leak_hazard)
        return np.append(
            np.bincount(feature_idx, grad_logit[sentence_idx], n_features)
            + l2_penalty * weights,
            [grad_bias, grad_leak],
        )

    if not is_toxic.any():
        return np.zeros(n_features), -np.inf, -np.inf
    params = np.append(
        np.zeros(n_features),
        np.log(is_toxic.sum() / np.array([n_sentences.sum(), 2 * len(is_toxic)])),
    )
    lower_bounds = np.append(np.zeros(n_features), [-_MAX_LOG_ODDS] * 2)
    upper_bounds = _MAX_LOG_ODDS * np.append(is_selected, [True, True])
    step_sizes = np.full(len(params), 0.05)
    prev_signs = np.zeros(len(params))
    for _ in range(_FIT_STEPS):
        signs = np.sign(compute_gradient(params[:-2], *params[-2:]))
        sign_agreement = signs * prev_signs
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_agreement > 0, sign_agreement < 0], [1.2, 0.5], 1.0),
            1e-6,
            0.25,
        )
        prev_signs = np.where(sign_agreement < 0, 0.0, signs)
        params = np.clip(params - prev_signs * step_sizes, lower_bounds, upper_bounds)
    return params[:-2], *params[-2:].tolist()
