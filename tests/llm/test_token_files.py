"""Round-trip tests for the rANS codec and token files. ``TOKENIZER_DIR`` must point to the tokenizer directory."""

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from raincheck.llm.rans import RansCodec, CorruptBlockError, scale_counts
from raincheck.llm.token_files import (
    DEFAULT_TOKENIZER,
    read_token_files,
    write_token_files,
)
from raincheck.llm.tokenizing import TextEncoder
from tests.llm.corpora import create_corpus, edge_case_rows, random_text

FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0 　.,!?'aZ7éà東😀\x00",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


def read_tokenizer_definition(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


@pytest.fixture(scope="module", params=[DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def encoders(request):
    return (
        TextEncoder(read_tokenizer_definition(request.param)).encode,
        Tokenizer.from_str(read_tokenizer_definition(request.param)).encode,
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoders, texts):
    encode_piecewise, encode_full_text = encoders
    ids, bounds = encode_piecewise(pa.array(texts).cast(pa.binary()))
    expected = [encode_full_text(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == expected


@settings(deadline=None, database=None, max_examples=30)
@given(st.lists(st.integers(0, 70_000), max_size=50), st.integers(1, 40))
def test_short_blocks_round_trip(values, n_repeats):
    ids = np.array(values * n_repeats, np.int64)
    codec = RansCodec(scale_counts(np.bincount(ids, minlength=1)))
    assert codec.decode(codec.encode(ids)).tolist() == ids.tolist()


@pytest.fixture(scope="module")
def coded():
    ids = np.random.default_rng(0).zipf(1.3, 1_200_003) % 50_000
    codec = RansCodec(scale_counts(np.bincount(ids)))
    return ids, codec, codec.encode(ids)


def test_long_block_compresses_near_entropy_and_decodes_from_any_checkpoint(coded):
    ids, codec, block = coded
    assert 8 * len(block) < 1.03 * -np.log2(np.bincount(ids)[ids] / len(ids)).sum()
    for start, stop in [(0, None), (2**19 - 2, 2**19 + 2), (2**20, None), (5, 5)]:
        assert np.array_equal(codec.decode(block, start, stop), ids[start:stop])


def test_detects_corruption_and_decodes_unaffected_checkpoints(coded):
    ids, codec, block = coded
    # These blocks are corrupted on purpose.
    bit_flipped_block = block[:100_000] + bytes([block[100_000] ^ 1]) + block[100_001:]
    for corrupt_block in (
        bit_flipped_block,
        block[:-400],
        block[:10],
        b"x" + block[1:],
    ):
        with pytest.raises(CorruptBlockError):
            codec.decode(corrupt_block)
    assert np.array_equal(codec.decode(bit_flipped_block, 2**19), ids[2**19 :])


def test_documents_round_trip_in_doc_id_order(spark, tmp_path):
    rng = random.Random(1)
    rows = [
        (i, random_text(rng, rng.randint(0, 60))) for i in rng.sample(range(5000), 300)
    ] + edge_case_rows(rng)
    output_dir = str(tmp_path / "tokens [v1]")
    write_token_files(create_corpus(spark, rows), output_dir, block_bytes=2000)

    stored_rows = sorted(
        read_token_files(spark, output_dir).collect(), key=lambda row: row.start
    )
    tokenizer = Tokenizer.from_str(read_tokenizer_definition())
    expected = [
        (i, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        for i, text in rows
    ]
    actual = [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )

    sorted_doc_ids = sorted(
        (row[0] for row in rows), key=lambda doc_id: (doc_id is None, doc_id)
    )
    block_tables = [
        pq.ParquetFile(path).read()
        for path in sorted(Path(output_dir).glob("blocks/*/*.parquet"))
    ]
    assert (
        [row.doc_id for row in stored_rows]
        == sorted_doc_ids
        == sum(pa.concat_tables(block_tables)["doc_ids"].to_pylist(), [])
    )
    range_rows = read_token_files(
        spark, output_dir, stored_rows[100].start, stored_rows[150].start - 1
    ).collect()
    assert sorted(range_rows, key=lambda row: row.start) == [
        row for row in stored_rows[100:] if row.start < stored_rows[150].start - 1
    ]


def test_handles_empty_input(spark, tmp_path):
    write_token_files(create_corpus(spark, []), str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).isEmpty()
