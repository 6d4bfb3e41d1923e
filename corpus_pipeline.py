"""Build token files from raw documents: toxicity filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. Every stage except
the last preserves its input columns. See the individual operators for how edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from raincheck.llm.corpus import read_documents, read_table, stage_large_rows
from raincheck.llm.decontamination import drop_contaminated
from raincheck.llm.mixing import assign_round_robin_weights, mix_sources
from raincheck.llm.near_duplicates import drop_near_duplicates
from raincheck.llm.queries import SOURCE_WEIGHTS, write_and_verify_tokens
from raincheck.llm.toxicity import drop_toxic, train_toxicity_model
from raincheck.sources.scratch import releasing_scratch, new_scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labelled documents and drop the documents it flags.

    Rows with null text are kept. If there are no toxic labels, all rows are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate cluster, choosing the smallest id. Texts with no words are not clustered."""
    return drop_near_duplicates(docs)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing a verbatim or re-parameterised benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_by_source(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Texts with no words are dropped."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def as_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write all rows, including duplicates, to token files, then read back and return their positions and checksums."""
    return write_and_verify_tokens(docs, output)


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_leaks),
    ("mixing", mixed_by_source),
    ("token_files", as_token_files),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and write token files to ``output`` (default: the shared scratch space)."""
    output = output or new_scratch_path(spark, "tokens")
    docs = read_documents(spark, sf_dir)
    *transform_stages, (_, write) = STAGES
    with releasing_scratch(spark):
        for _, transform in transform_stages:
            docs = stage_large_rows(transform(spark, docs, sf_dir))
        return write(spark, docs, sf_dir, output)
