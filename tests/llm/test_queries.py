"""Tests for corpus queries with production settings on sample tables, checked against SQL, brute force and labels."""

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from raincheck.llm import queries, queries_sql
from tests.llm.test_repeated_bytes import brute_force_deduplicate
from tests.llm.test_token_files import read_tokenizer_definition
from tests.support import assert_rows


def read(input_dir, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{input_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.mark.parametrize(
    "name", ["embedding_groups", "document_groups", "repeated_passage_digests"]
)
def test_results_match_reference_sql(spark, sample, name):
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample}/{table}.parquet'"
            )
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    actual = getattr(queries, name)(spark, sample).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(actual, expected)


def test_repeated_byte_digests_match_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    deduplicated_rows = brute_force_deduplicate(
        read(input_dir, "documents", "doc_id", "text"), 400
    )
    expected = [
        (i, size, size - len(kept_bytes), n_spans, sha256(kept_bytes).hexdigest())
        for i, size, n_spans, kept_bytes in deduplicated_rows
    ]
    assert any(0 < n_removed < size for _, size, n_removed, *_ in expected)
    assert_rows(queries.repeated_byte_digests(spark, input_dir), expected)


def test_token_digests_match_reference_tokenizer(spark, sample):
    doc_ids, texts = zip(*sorted(read(sample, "documents", "doc_id", "text")))
    encodings = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    ids = [np.array([*encoding.ids, 0], "<u4") for encoding in encodings]
    expected = zip(
        doc_ids,
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert_rows(queries.token_digests(spark, sample), expected)


def test_contamination_flags_match_13_gram_overlap(spark, sample):
    def extract_ngrams(text: str | None) -> set[tuple]:
        words = re.findall(r"\w+", (text or "").lower())
        return set(zip(*(words[i:] for i in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for (text,) in read(sample, "benchmark", "text"))
    )
    expected = [
        (i, bool(benchmark_ngrams & extract_ngrams(text)))
        for i, text in read(sample, "documents", "doc_id", "text")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        queries.benchmark_leaks(spark, sample).select("doc_id", "contaminated"),
        expected,
    )


def test_allocates_word_budget_by_weight_up_to_source_caps(spark, sample):
    mix_pdf = queries.source_mix(spark, sample).toPandas()
    sources = mix_pdf.groupby("source", dropna=False).agg(
        size=("size", "sum"),
        longest=("size", "max"),
        target=("target", "max"),
        taken=("taken", "sum"),
    )
    weights = np.resize(queries.SOURCE_WEIGHTS, len(sources))
    assert np.allclose(
        sources.target,
        np.minimum(weights * (sources.target / weights).max(), 3 * sources["size"]),
    )
    assert sources.target.sum() == pytest.approx(mix_pdf["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2).all()
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()


def test_language_accuracy_on_held_out_set(spark, sample):
    labels = dict(read(sample, "documents", "doc_id", "lang"))
    held_out = queries.predicted_languages(spark, sample).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        i for i in labels if zlib.crc32(b"%d" % i) % 4 == 2
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in held_out]) > 0.95


def test_toxicity_recall_and_false_positive_rate_on_held_out_set(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labels = {
        i: toxic
        for i, toxic in read(input_dir, "labels", "doc_id", "toxic")
        if zlib.crc32(b"%d" % i) % 5 == 0
    }
    predictions = dict(
        queries.toxicity_scores(spark, input_dir)
        .where("held_out")
        .select("doc_id", "predicted")
        .collect()
    )
    assert np.mean([predictions[i] for i, toxic in labels.items() if toxic]) > 0.85
    assert np.mean([predictions[i] for i, toxic in labels.items() if not toxic]) < 0.01
