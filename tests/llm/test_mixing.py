"""Tests for source mixing: target sizes, exponentially tilted sampling rates and rounding to copy counts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from raincheck.llm.mixing import assign_round_robin_weights, mix_sources, plan_mix
from tests.builders import create_df
from tests.llm.corpora import create_corpus, edge_case_rows, split_words
from tests.support import assert_rows, get_executed_plan

WEIGHTS = "source string, weight double"


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    docs = create_corpus(
        spark,
        [(1, "", None, source) for source in ["b", None, "a10", "B", "a2", "é", "b"]],
    )
    expected = [
        ("B", 1.0),
        ("a10", 2.0),
        ("a2", 3.0),
        ("b", 1.0),
        ("é", 2.0),
        (None, 3.0),
    ]
    assert_rows(assign_round_robin_weights(docs, (1, 2, 3)), expected)


def test_tilted_rates_meet_targets_with_bounded_rounding_error(spark, at_scale):
    rng = random.Random(1)
    n_documents = {"hot": 1200, "even": 400, "grows": 200, "tiny": 5}
    sources = [source for source, n in n_documents.items() for _ in range(n)]
    rows = [
        (i, "w " * int(rng.lognormvariate(4, 1)), None, source)
        for i, source in enumerate(sources)
    ] + edge_case_rows(rng)
    weights = create_df(
        spark, WEIGHTS, [(source, 1.0) for source in [*n_documents, None]]
    )
    plan_df = plan_mix(create_corpus(spark, rows), weights)
    assert "Python" not in get_executed_plan(plan_df)
    assert_rows(
        plan_df.select("doc_id", "size"),
        [(row[0], len(split_words(row[1]))) for row in rows],
    )

    plan_pdf = plan_df.toPandas()
    total_size = plan_pdf["size"].sum()
    tiny_size = plan_pdf["size"][plan_pdf.source == "tiny"].sum()
    assert not plan_pdf.copies[plan_pdf["size"] == 0].any()
    for source, group in plan_pdf.groupby("source", dropna=False):
        size, (target,) = group["size"], set(group.target)
        assert target == pytest.approx(
            3 * tiny_size if source == "tiny" else (total_size - 3 * tiny_size) / 4
        )
        assert set(group.source_size) == {size.sum()}
        assert size @ group.rate == pytest.approx(target, rel=1e-5)
        assert abs(size @ group.copies - target) <= size.max() / 2
        assert (
            group.copies.between(np.floor(group.rate), np.ceil(group.rate)).all()
            and group.rate.max() <= 3
        )
        is_uncapped = (size > 0) & (group.rate < 3)
        assert np.allclose(
            np.diff(np.log(group.rate[is_uncapped]) / size[is_uncapped]), 0
        )


def test_mix_replicates_full_rows_and_matches_plan(spark):
    sizes = {"a": [10], "b": [40], "c": [10] * 60, "unweighted": [350]}
    rows = [
        (100 * len(doc_sizes) + i, source, n)
        for source, doc_sizes in sizes.items()
        for i, n in enumerate(doc_sizes)
    ]
    docs = create_corpus(spark, rows, "doc_id int, source string, n_tokens int")
    weights = create_df(
        spark, WEIGHTS, [("a", 8.0), ("b", 1.0), ("c", 1.0), ("absent", 5.0)]
    )
    mixed_df = mix_sources(docs, weights, size=F.col("n_tokens"))
    assert mixed_df.dtypes == docs.dtypes
    # Source "b" hits its cap only after the excess from capped source "a" is redistributed.
    assert_rows(
        mixed_df.where("size = 'size'").groupBy("source").sum("n_tokens"),
        [("a", 30), ("b", 120), ("c", 850)],
    )
    plan_df = plan_mix(docs.repartition(2), weights, size=F.col("n_tokens")).where(
        "copies > 0"
    )
    assert_rows(
        mixed_df.groupBy("source", "doc_id").count(),
        plan_df.select("source", "doc_id", "copies"),
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]], ids=["empty", "no words"])
def test_plans_no_copies_for_empty_or_blank_input(spark, rows):
    docs = create_corpus(spark, rows)
    plan_df = plan_mix(docs, assign_round_robin_weights(docs, (1, 2, 3)))
    assert_rows(
        plan_df.select("doc_id", "target", "copies"),
        [(doc_id, 0.0, 0) for doc_id, _ in rows],
    )
