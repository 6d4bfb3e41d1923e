"""End-to-end tests for the corpus pipeline. The insult and the benchmark item are synthetic."""

import random
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from raincheck.llm.token_files import read_token_files
from tests.builders import write_file
from tests.llm.corpora import DOCUMENTS, edge_case_rows, random_text
from tests.llm.test_token_files import read_tokenizer_definition


def write_tables(directory, documents=(), labels=(), benchmark=()) -> str:
    write_file(
        directory / "documents.parquet",
        f"{DOCUMENTS}, key string, size int, row int",
        documents,
    )
    write_file(directory / "labels.parquet", "doc_id bigint, toxic int", labels)
    write_file(
        directory / "benchmark.parquet", "item_id bigint, text string", benchmark
    )
    return str(directory)


def test_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 20)
    clean_rows = [(i, random_text(rng, 50), None, "b") for i in range(40)]
    toxic_rows = [
        (100 + i, f"{random_text(rng, 9)}. You zwonk. {random_text(rng, 9)}", None, "b")
        for i in range(12)
    ]
    duplicate_rows = [
        (200, clean_rows[0][1], None, "b"),
        (201, f"{clean_rows[1][1]} again", None, "b"),
    ]
    contaminated_rows = [(300, f"{random_text(rng, 30)} {benchmark_text}", None, "b")]
    labels = [(i, 0) for i in range(30)] + [(100 + i, 1) for i in range(9)]
    input_dir = write_tables(
        tmp_path,
        clean_rows
        + toxic_rows
        + duplicate_rows
        + contaminated_rows
        + edge_case_rows(rng),
        labels,
        [(1, benchmark_text)],
    )

    output_dir = str(tmp_path / "tokens")
    output_counts = Counter(
        row.doc_id
        for row in corpus_pipeline.run(spark, input_dir, output_dir).collect()
    )
    # Source "b" is small enough to be upsampled at the maximum rate.
    assert {
        i: output_counts[i] for i in range(400) if output_counts[i]
    } == dict.fromkeys(range(40), 3)
    ids = np.frombuffer(
        read_token_files(spark, output_dir).filter("doc_id = 7").first().ids, "<u4"
    )
    assert (
        Tokenizer.from_str(read_tokenizer_definition()).decode(ids[:-1].tolist())
        == clean_rows[7][1]
    )


def test_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path)).isEmpty()
