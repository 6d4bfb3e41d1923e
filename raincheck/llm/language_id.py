"""Compression-based language identification: predict the language whose context tree gives the shortest encoding."""

from functools import partial
from itertools import batched
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from raincheck.llm.arrays import (
    Batches,
    find_equal_runs,
    chunk_text_batches,
    unpack_binary,
)
from raincheck.llm.context_tree import (
    MAX_ORDER,
    ContextTree,
    build_context_tree,
    extract_byte_ngrams,
    compute_code_lengths,
)
from raincheck.llm.corpus import document_id, map_batches, text_bytes
from raincheck.sources.scratch import releasing_scratch, stage_as_parquet

UNDETERMINED_LANG = "und"

_CHUNK_BYTES = 3 * 2**20
_MERGE_BATCH_SIZE = 24


class LanguageModel(NamedTuple):
    """A context tree for each language, with contexts of up to ``order`` bytes."""

    order: int
    trees: dict[str, ContextTree]


def train_language_model(
    docs: DataFrame, order: int = 4, max_nodes: int | None = None
) -> LanguageModel:
    """Train a context tree per language from byte n-gram counts.

    Rows with a null ``lang`` or ``text`` are ignored. Duplicate rows are counted each time they occur.

    :param max_nodes: node limit for models that would not fit in memory; by default nothing is pruned. The limit is
        split evenly across languages, and each is pruned at the lowest count threshold that meets its quota. Context
        totals are computed before pruning, so retained nodes have the same probabilities as in the full model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be between 0 and {MAX_ORDER}")
    texts = docs.select(
        docs["lang"].cast("string").alias("lang"), text_bytes(docs)
    ).where("lang IS NOT NULL")
    ngram_counts = map_batches(
        texts, partial(_count_ngrams, order=order), "lang string, gram bigint, n bigint"
    )
    suffixes = F.array(
        *(F.col("gram") % 256**length + 256**length for length in range(1, order + 2))
    )
    with releasing_scratch(docs.sparkSession):
        nodes = stage_as_parquet(
            ngram_counts.groupBy("lang", "gram")
            .agg(F.sum("n").alias("n"))
            .select("lang", F.explode(suffixes).alias("node"), "n")
            .groupBy("lang", "node")
            .agg(F.sum("n").alias("n"))
        )
        nodes = nodes.withColumn("context", F.shiftright("node", 8))
        context_totals = nodes.groupBy("lang", "context").agg(
            F.expr("sum(n) + count(*) AS total")
        )
        if max_nodes is not None:
            nodes = _keep_most_frequent_nodes(nodes, max_nodes)
        nodes_pdf = (
            nodes.join(context_totals, ["lang", "context"])
            .select("lang", "node", "n", "total")
            .toArrow()
            .to_pandas()
        )
    trees = {
        lang: build_context_tree(*group[["node", "n", "total"]].to_numpy().T)
        for lang, group in nodes_pdf.groupby("lang")
    }
    return LanguageModel(order, trees)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document.

    Returns one row per input row with ``doc_id``, ``lang_pred``, the posterior ``score`` and ``bits_per_byte``.
    The full text is scored under a uniform prior, and ties are broken by language name in ascending order.

    Null texts and texts without letters are labelled ``und`` with score 0 and null ``bits_per_byte``, as are all texts
    if the model has no languages. IDs do not affect predictions and may be null or duplicated. Empty input returns
    no rows.
    """
    has_letter = F.coalesce(docs["text"].rlike(r"\p{L}"), F.lit(False)).alias(
        "has_letter"
    )
    texts = docs.select(document_id(docs), text_bytes(docs), has_letter)
    schema = "doc_id bigint, lang_pred string, score double, bits_per_byte double"
    return map_batches(texts, partial(_predict_language_batches, model=model), schema)


def _keep_most_frequent_nodes(nodes: DataFrame, max_nodes: int) -> DataFrame:
    max_nodes_per_lang = max_nodes // max(nodes.select("lang").distinct().count(), 1)
    cumulative_nodes = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("n"))
    )
    within_quota = (
        nodes.groupBy("lang", "n")
        .count()
        .withColumn("fits", cumulative_nodes <= max_nodes_per_lang)
        .where("fits")
    )
    count_thresholds = stage_as_parquet(
        within_quota.groupBy("lang").agg(F.min("n").alias("floor"))
    )
    return nodes.join(count_thresholds, "lang").where("n >= floor")


def _count_ngrams(batches: Batches, order: int) -> Batches:
    for partial_counts in batched(
        _count_ngrams_per_chunk(batches, order), _MERGE_BATCH_SIZE
    ):
        merged = (
            pa.Table.from_batches(partial_counts)
            .group_by(["lang", "gram"], use_threads=False)
            .aggregate([("n", "sum")])
        )
        yield from merged.rename_columns({"n_sum": "n"}).to_batches()


def _count_ngrams_per_chunk(batches: Batches, order: int) -> Batches:
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        for lang_index, lang in enumerate(langs.dictionary):
            for chunk in chunk_text_batches(
                [batch.filter(langs.indices.to_numpy() == lang_index)], _CHUNK_BYTES
            ):
                ngrams = np.sort(
                    extract_byte_ngrams(*unpack_binary(chunk["text"]), order)
                )
                starts, counts = find_equal_runs(ngrams)
                yield pa.record_batch(
                    {
                        "lang": pa.repeat(lang, len(starts)),
                        "gram": ngrams[starts],
                        "n": counts,
                    }
                )


def _predict_language_batches(batches: Batches, model: LanguageModel) -> Batches:
    trees = model.trees or {
        UNDETERMINED_LANG: build_context_tree(*np.empty((3, 0), np.int64))
    }
    langs = np.array(sorted(trees))
    for chunk in chunk_text_batches(batches, _CHUNK_BYTES):
        data, offsets = unpack_binary(chunk["text"])
        ngram_indices, unique_ngrams = pd.factorize(
            extract_byte_ngrams(data, offsets, model.order), sort=True, size_hint=2**16
        )
        text_lengths = np.diff(offsets)
        bits = np.zeros((len(langs), len(text_lengths)))
        for lang_bits, lang in zip(bits, langs):
            code_lengths = compute_code_lengths(
                trees[lang], unique_ngrams, model.order
            )[ngram_indices]
            lang_bits[text_lengths > 0] = np.add.reduceat(
                code_lengths, offsets[:-1][text_lengths > 0]
            )

        min_bits = bits.min(axis=0)
        has_prediction = chunk["has_letter"].to_numpy(zero_copy_only=False) & bool(
            model.trees
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "lang_pred": np.where(
                    has_prediction, langs[bits.argmin(axis=0)], UNDETERMINED_LANG
                ),
                "score": has_prediction / np.exp2(min_bits - bits).sum(axis=0),
                "bits_per_byte": pa.array(
                    min_bits / np.maximum(text_lengths, 1), mask=~has_prediction
                ),
            }
        )
