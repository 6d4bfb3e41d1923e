"""Queries that run each operator on a folder of tables with production settings.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text)
and ``embeddings`` (vec_id, embedding, label). If an operator outputs text or token ids, its query returns digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from raincheck.llm.backoff_scores import backoff_scores
from raincheck.llm.corpus import read_documents, read_table
from raincheck.llm.decontamination import flag_contaminated
from raincheck.llm.language_id import identify_languages, train_language_model
from raincheck.llm.mixing import assign_round_robin_weights, plan_mix
from raincheck.llm.near_duplicates import near_duplicate_groups
from raincheck.llm.near_vectors import near_vector_groups
from raincheck.llm.repeated_bytes import remove_repeated_bytes
from raincheck.llm.repeated_passages import remove_repeated_passages
from raincheck.llm.token_files import read_token_files, write_token_files
from raincheck.llm.toxicity import score_toxicity, train_toxicity_model
from raincheck.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (1, 2, 3)

# Matches any run of whitespace other than a single space.
_WIDE_GAP = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a row is in the given fold, based on the CRC-32 of its id. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's link count and group, using a cosine similarity threshold of 0.98 within each label."""
    return near_vector_groups(read_table(spark, folder, "embeddings"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% ``held_out`` split."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(0, 5)
    model = train_toxicity_model(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        F.expr("int(score >= 0.5) AS predicted"),
        F.size("offending").alias("n_offending"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words ``taken`` per document, with round-robin source weights 1, 2, 3 and at most 3 epochs per source."""
    weights = assign_round_robin_weights(
        read_table(spark, folder, "documents"), SOURCE_WEIGHTS
    )
    return plan_mix(read_documents(spark, folder), weights).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "rate",
        "copies",
    )


def fluency_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's trigram score and perplexity from leave-one-out corpus counts."""
    return backoff_scores(read_documents(spark, folder))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents, using a Jaccard similarity threshold of 0.75 on 5-word shingles."""
    return near_duplicate_groups(read_documents(spark, folder)).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )


def repeated_byte_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 400-byte substrings that occur more than once, and return each document's removal counts and digest."""
    return remove_repeated_bytes(read_documents(spark, folder)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def repeated_passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 13-grams seen in earlier documents, and return word counts and a digest of the whitespace-normalised text."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id",
        "n_words",
        F.expr(
            "aggregate(spans, 0L, (n, span) -> n + span.end - span.start) AS n_removed"
        ),
        F.sha2(F.trim(F.regexp_replace("kept", _WIDE_GAP, " ")), 256).alias(
            "kept_sha256"
        ),
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    docs = read_documents(spark, folder)
    held_out = _in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "bits_per_byte"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus to token files and return each document's offset, token count and checksum."""
    return write_and_verify_tokens(read_table(spark, folder, "documents"))


def write_and_verify_tokens(docs: DataFrame, output: str | None = None) -> DataFrame:
    """Write token files (to scratch space by default), then read them back and return a summary row per document."""
    output = output or new_scratch_path(docs.sparkSession, "tokens")
    write_token_files(docs, output)
    stored_tokens = read_token_files(docs.sparkSession, output)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
