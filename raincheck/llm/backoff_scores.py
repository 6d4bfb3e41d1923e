"""Stupid Backoff language model scoring, based on Brants et al., "Large language models in machine translation" (2007).

Each n-gram order uses a relational plan: explode the n-grams, hash-partition them, count each partition, join the
counts back to the exploded n-grams, and sum per document. No counts are pruned and no tables are broadcast.

One Spark row per n-gram would be many times larger than the input text. Instead, documents are packed into **blocks**
of a few megabytes, and each block emits one row of packed, distinct n-grams per partition. This also pre-aggregates
frequent n-grams before the shuffle: a partition receives each n-gram at most once per block.
"""

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.arrays import (
    Batches,
    partition_by_hash,
    to_list_array,
    mix64,
    pack_binary,
    lengths_to_row_indices,
    chunk_text_batches,
    unpack_binary,
    hash_windows,
)
from raincheck.llm.corpus import document_id, map_batches, stage_large_rows, text_bytes
from raincheck.llm.words import hash_words
from raincheck.primitives.rows import union_all
from raincheck.sources.scratch import keeps_only_result

_BLOCK_SCHEMA = "doc_ids array<bigint>, bounds binary, vocabulary binary, words binary, n_words bigint, n_texts bigint"
_NGRAMS_SCHEMA = "partition int, block bigint, counted boolean, scored boolean, ngrams binary, counts binary"
_COUNTS_SCHEMA = "block bigint, partition int, counts binary"


@keeps_only_result
def backoff_scores(
    docs: DataFrame,
    reference: DataFrame | None = None,
    order: int = 3,
    penalty: float = 0.4,
    block_bytes: int = 2**22,
    partition_words: int = 2**20,
) -> DataFrame:
    """Score each document using n-gram counts from all other documents, or from a ``reference`` corpus.

    A word's score is the relative frequency of the longest observed n-gram ending in it, multiplied by ``penalty`` for
    each backoff step. Out-of-vocabulary words take one extra penalty and a count of 1. ASCII letters are lowercased,
    documents are left-padded with start markers, and n-grams are identified by 64-bit hashes.

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_full`` (the number of words scored without backoff),
    ``log10_score`` (summed over all words) and ``perplexity``. Text that is null or has no words gets a score of 0 and
    a null perplexity. IDs do not affect scoring and may be null or duplicated; duplicate rows count as separate
    documents. Empty input returns no rows.

    :param block_bytes: like ``partition_words``, controls task size and does not affect the result.
    """
    blocks_df = _build_blocks(docs, block_bytes, counted=reference is None, scored=True)
    if reference is not None:
        blocks_df = blocks_df.union(
            _build_blocks(reference, block_bytes, counted=True, scored=False)
        )
    blocks_df = stage_large_rows(
        blocks_df.withColumn("block", F.monotonically_increasing_id())
    )
    totals = blocks_df.selectExpr(
        "sum(n_words)", "sum(if(counted, n_words, 0))", "sum(if(counted, n_texts, 0))"
    ).first()
    total_words, n_words, n_texts = (total or 0 for total in totals)
    n_partitions = max(
        total_words // partition_words + 1,
        docs.sparkSession.sparkContext.defaultParallelism,
    )

    # Stage one order at a time so that only one order's exploded n-grams are on disk at once.
    counts_df = union_all(
        stage_large_rows(_count_corpus_ngrams(blocks_df, n, n_partitions))
        for n in range(order, 0, -1)
    )

    def score(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _score_block(
            block, counts, order, penalty, n_partitions, n_words, n_texts
        )

    return (
        blocks_df.where("scored")
        .groupBy("block")
        .cogroup(counts_df.groupBy("block"))
        .applyInArrow(
            score, "doc_id bigint, n_words bigint, n_full bigint, log10_score double"
        )
        .withColumn(
            "perplexity", F.pow(10, F.try_divide(-F.col("log10_score"), "n_words"))
        )
    )


def _build_blocks(
    docs: DataFrame, block_bytes: int, counted: bool, scored: bool
) -> DataFrame:
    texts_df = docs.select(document_id(docs), text_bytes(docs))
    blocks_df = map_batches(
        texts_df, partial(_pack_blocks, block_bytes=block_bytes), _BLOCK_SCHEMA
    )
    return blocks_df.withColumns({"counted": F.lit(counted), "scored": F.lit(scored)})


def _pack_blocks(batches: Batches, block_bytes: int) -> Batches:
    for chunk in chunk_text_batches(batches, block_bytes):
        hashes, bounds = hash_words(chunk["text"], lower=True)
        word_ids, vocabulary = pd.factorize(hashes)
        arrays = {
            "bounds": bounds,
            "vocabulary": vocabulary,
            "words": word_ids.astype(np.int32),
        }
        yield pa.record_batch(
            {"doc_ids": to_list_array(chunk["doc_id"], [0, chunk.num_rows])}
            | {
                name: pack_binary(array, [0, len(array)])
                for name, array in arrays.items()
            }
            | {
                "n_words": [len(word_ids)],
                "n_texts": [np.count_nonzero(np.diff(bounds))],
            }
        )


def _extract_ngrams(
    block: pa.Table | pa.RecordBatch, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ID of the n-gram ending at each word in a block, and the distinct n-gram hashes indexed by ID."""
    word_hashes = unpack_binary(block["vocabulary"], np.uint64)[0][
        unpack_binary(block["words"], np.int32)[0]
    ]
    lengths = np.diff(unpack_binary(block["bounds"], np.int64)[0])
    starts = np.arange(len(word_hashes)) + (n - 1) * lengths_to_row_indices(lengths)
    padded = np.zeros(len(word_hashes) + (n - 1) * len(lengths), np.uint64)
    padded[starts + n - 1] = word_hashes
    return pd.factorize(mix64(hash_windows(padded, n)[starts]))


def _count_corpus_ngrams(blocks_df: DataFrame, n: int, n_partitions: int) -> DataFrame:
    """Compute corpus counts for the distinct n-grams of each scored block, in the order the block emitted them."""
    exploded_df = map_batches(
        blocks_df,
        partial(_explode_ngrams, n=n, n_partitions=n_partitions),
        _NGRAMS_SCHEMA,
    )
    return (
        exploded_df.groupBy("partition")
        .applyInArrow(_count_and_join, _COUNTS_SCHEMA)
        .withColumn("n", F.lit(n))
    )


def _explode_ngrams(batches: Batches, n: int, n_partitions: int) -> Batches:
    for batch in batches:
        for row_index in range(batch.num_rows):
            ngram_ids, ngrams = _extract_ngrams(batch.slice(row_index, 1), n)
            sort_indices, partitions, bounds = partition_by_hash(ngrams, n_partitions)
            counts = np.bincount(ngram_ids).astype(np.int32)
            yield pa.record_batch(
                {"partition": partitions}
                | {
                    name: pa.repeat(batch[name][row_index], len(partitions))
                    for name in ("block", "counted", "scored")
                }
                | {
                    "ngrams": pack_binary(ngrams[sort_indices], bounds),
                    "counts": pack_binary(counts[sort_indices], bounds),
                }
            )


def _count_and_join(partition: pa.Table) -> pa.Table:
    """Build one partition of the count table, and hash-join it to the exploded n-grams."""
    ngrams, bounds = unpack_binary(partition["ngrams"], np.int64)
    counts = unpack_binary(partition["counts"], np.int32)[0] * partition[
        "counted"
    ].to_numpy().repeat(np.diff(bounds))
    ngram_ids = pd.factorize(ngrams)[0]
    count_table = np.bincount(ngram_ids, counts).astype(np.int64)
    joined = partition.select(["block", "partition"]).append_column(
        "counts", pack_binary(count_table[ngram_ids], bounds)
    )
    return joined.filter(partition["scored"])


def _leave_one_out_counts(
    block: pa.Table,
    counts: pa.Table,
    n: int,
    n_partitions: int,
    doc_indices: np.ndarray,
) -> np.ndarray:
    """Return the corpus count of the n-gram ending at each word, excluding occurrences in the same document."""
    ngram_ids, ngrams = _extract_ngrams(block, n)
    order_counts = counts.filter(counts["n"].to_numpy() == n).sort_by("partition")
    corpus_counts = np.empty(len(ngrams), np.int64)
    corpus_counts[partition_by_hash(ngrams, n_partitions)[0]] = unpack_binary(
        order_counts["counts"], np.int64
    )[0]
    if not block["counted"][0].as_py():
        return corpus_counts[ngram_ids]
    in_doc_counts = np.bincount(ngram_ids)[ngram_ids]
    is_repeated = in_doc_counts > 1
    doc_ngram_ids = pd.factorize(
        doc_indices[is_repeated] * len(ngrams) + ngram_ids[is_repeated]
    )[0]
    in_doc_counts[is_repeated] = np.bincount(doc_ngram_ids)[doc_ngram_ids]
    return corpus_counts[ngram_ids] - in_doc_counts


def _score_block(
    block: pa.Table,
    counts: pa.Table,
    order: int,
    penalty: float,
    n_partitions: int,
    n_words: int,
    n_texts: int,
) -> pa.Table:
    bounds = unpack_binary(block["bounds"], np.int64)[0]
    lengths = np.diff(bounds)
    counted = block["counted"][0].as_py()
    doc_indices = lengths_to_row_indices(lengths)

    context_counts = (n_words - counted * lengths)[doc_indices]
    scores = 1 / np.maximum(context_counts, 1)
    for n in range(1, order + 1):
        ngram_counts = _leave_one_out_counts(
            block, counts, n, n_partitions, doc_indices
        )
        scores = np.divide(
            ngram_counts, context_counts, out=penalty * scores, where=ngram_counts > 0
        )
        # Each n-gram is the context of the next word's (n+1)-gram. The start context occurs once per document.
        context_counts = np.roll(ngram_counts, 1)
        context_counts[bounds[:-1][lengths > 0]] = n_texts - counted
    return pa.table(
        {
            "doc_id": block["doc_ids"].combine_chunks().flatten(),
            "n_words": lengths,
            "n_full": np.bincount(
                doc_indices[ngram_counts > 0], minlength=len(lengths)
            ),
            "log10_score": np.bincount(
                doc_indices, np.log10(scores), len(lengths)
            ).astype(np.float64),
        }
    )
