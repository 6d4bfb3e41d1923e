"""Tests for suffix arrays and byte-level substring deduplication, checked against brute force."""

import random
from collections import Counter
from itertools import compress, groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from raincheck.llm import repeated_bytes
from raincheck.llm.arrays import unpack_binary
from raincheck.llm.repeated_bytes import remove_repeated_bytes
from raincheck.llm.spans import merge_spans
from raincheck.llm.suffix_array import suffix_array
from tests.llm.corpora import create_corpus, edge_case_rows, random_text
from tests.support import assert_rows

SMALL_ALPHABET_BYTES = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=40).map(bytes)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), SMALL_ALPHABET_BYTES), min_size=1, max_size=6)
)
def test_sorts_suffixes_within_each_family(texts):
    data, bounds = unpack_binary(pa.array([text for _, text in texts], pa.binary()))
    suffixes = [
        (family, text[i:], bounds[n] + i)
        for n, (family, text) in enumerate(texts)
        for i in range(len(text))
    ]
    families = np.array([family for family, _ in texts])
    assert suffix_array(data, bounds, families).tolist() == [
        position for *_, position in sorted(suffixes)
    ]


def brute_force_deduplicate(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        keep_mask = [True] * len(text)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                keep_mask[i : i + window] = [False] * window
        yield doc_id, len(text), sum(not keep for keep, _ in groupby(keep_mask)), bytes(
            compress(text, keep_mask)
        )


def assert_matches_brute_force(spark, rows, window, **options):
    result = remove_repeated_bytes(create_corpus(spark, rows), window, **options)
    assert_rows(
        result.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        brute_force_deduplicate(rows, window),
    )


def test_removes_injected_repeats_and_handles_edge_cases(spark):
    rng = random.Random(1)
    at_threshold, below_threshold = (
        "".join(rng.choices("abcdefgh", k=n)) for n in (400, 399)
    )
    intra_doc_repeat = random_text(rng, 80)
    multibyte_text = "".join(rng.choices("äöü東京", k=300))
    texts = [
        f"A{at_threshold}B",
        f"C{at_threshold}D",
        f"E{below_threshold}F",
        f"G{below_threshold}H",
        f"{intra_doc_repeat} - {intra_doc_repeat}",
    ]
    texts += [
        f"é{multibyte_text}è",
        f"ĩ{multibyte_text}é",
        below_threshold[:200],
        below_threshold[200:] + "F",
    ]
    texts += [
        (random_text(rng, 200)[:period] * 500)[: 400 + period + 9]
        for period in (1, 2, 7, 130, 268, 269, 390, 600)
    ]
    assert_matches_brute_force(spark, [*enumerate(texts), *edge_case_rows(rng)], 400)


def test_splits_skewed_families_using_longer_anchors(spark, at_scale):
    rng = random.Random(2)
    passage = random_text(rng, 20)
    affixes = ["".join(rng.choices("ab", k=rng.randint(0, 50))) for _ in range(300)]
    texts = [
        prefix + passage[rng.randint(0, 9) :] + suffix
        for prefix, suffix in zip(affixes, reversed(affixes))
    ]
    assert_matches_brute_force(spark, list(enumerate(texts)), 40, max_family=3)


def test_duplicate_skewed_segments_do_not_emit_a_span_per_window(spark, monkeypatch):
    span_counts = []
    monkeypatch.setattr(
        repeated_bytes,
        "merge_spans",
        lambda df: span_counts.append(df.count()) or merge_spans(df),
    )
    passage = random_text(random.Random(3), 120)
    variants = [f"{passage[:i]}#{passage[i:]}" for i in range(0, len(passage), 25)]
    rows = list(enumerate(variants + [passage] * 200))
    assert_matches_brute_force(spark, rows, 400, max_family=3)
    assert span_counts[-1] < 20 * len(rows)


def find_repeated_windows(
    texts: list[bytes], window: int, anchor_length: int
) -> set[tuple[int, int]]:
    """Return (text index, start offset) for each repeated window found by sorting all segments in a single shard."""
    batch = pa.record_batch(
        {"key": range(len(texts)), "text": texts, "copies": [1] * len(texts)}
    )
    segments = [
        row
        for segment_batch in repeated_bytes._segment_texts(
            [batch], window, anchor_length
        )
        for row in segment_batch.to_pylist()
    ]
    shard = [
        s | {"digest": n, "text": texts[s["key"]][s["start"] : s["end"]]}
        for n, s in enumerate(segments)
    ]
    return {
        (segments[span["digest"]]["key"], segments[span["digest"]]["start"] + start)
        for span in repeated_bytes._find_repeats_in_shard(
            pa.Table.from_pylist(shard), window
        ).to_pylist()
        for start in range(span["start"], span["end"] - window + 1)
    }


def brute_force_repeated_windows(
    texts: list[bytes], window: int
) -> set[tuple[int, int]]:
    contents = {
        (n, i): text[i : i + window]
        for n, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    }
    counts = Counter(contents.values())
    return {position for position, content in contents.items() if counts[content] > 1}


def test_repeated_windows_match_brute_force_on_concatenated_fragments():
    for seed in range(100):
        rng = random.Random(seed)
        fragments = [
            bytes(rng.choices(b"\x00ab\xff", k=rng.randint(1, 30))) for _ in range(4)
        ]
        texts = [
            b"".join(
                rng.choice(fragments) * rng.randint(1, 3)
                for _ in range(rng.randint(0, 6))
            )
            for _ in range(5)
        ]
        texts.append((fragments[0] * 50)[:50])
        window = rng.randint(8, 40)
        assert find_repeated_windows(
            texts, window, rng.randint(8, window)
        ) == brute_force_repeated_windows(texts, window)


def test_suffix_array_input_stays_bounded_with_overlapping_segments(monkeypatch):
    input_sizes = []
    monkeypatch.setattr(
        repeated_bytes,
        "suffix_array",
        lambda *args: input_sizes.append(len(args[0])) or suffix_array(*args),
    )
    text = random_text(random.Random(4), 2000).encode()
    texts = [text, b"#".join(text[i : i + 700] for i in range(0, len(text), 700))]
    assert find_repeated_windows(texts, 400, 133) == brute_force_repeated_windows(
        texts, 400
    )
    assert sum(input_sizes) < 2 * sum(map(len, texts))


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def test_rejects_window_below_minimum_length(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_bytes(create_corpus(spark, []), 7)
