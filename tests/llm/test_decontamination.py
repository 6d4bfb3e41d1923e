"""Tests for detecting verbatim and re-parameterised benchmark items. All items are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from raincheck.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
    tokenize_with_spaces,
    substitute_placeholders,
)
from tests.llm.corpora import create_corpus, edge_case_rows, random_text
from tests.support import assert_rows

BENCHMARK = "item_id bigint, text string"
WORD_PROBLEM_TEMPLATE = "{} walks {} {} to the market with {}, and then {} walks back {} {} alone. How far did {} walk in total?"
WORD_PROBLEM = WORD_PROBLEM_TEMPLATE.format(
    "Alice", 3, "miles", "Bob", "Alice", 2.5, "miles", "Alice"
)
FACT_QUESTION = "Which gas do green plants take in from the air when they make sugar with the help of light in Spring?"
SHORT_QUESTION = "name the longest river that flows through the continent"
NUMERIC_QUESTION = "sum 1 2 3 4 5 6 7 8 9 10 11 12 13 14"
ITEMS = [
    (1, WORD_PROBLEM),
    (2, FACT_QUESTION),
    (2, FACT_QUESTION),
    (None, SHORT_QUESTION),
    (4, NUMERIC_QUESTION),
    (5, "too short to tell"),
    (6, None),
    (7, ""),
]

# Each case is (text, expected contaminated flag, expected reparameterised flag).
CASES = [
    (f"Homework: {WORD_PROBLEM} Good luck!", True, False),
    (WORD_PROBLEM.upper(), True, False),
    (FACT_QUESTION.lower().replace(" ", " ,\n"), True, False),
    (
        WORD_PROBLEM_TEMPLATE.format(
            "Zoë", 12, "km", "Raj", "Zoë", "1,000", "km", "Zoë"
        ),
        True,
        True,
    ),
    (
        WORD_PROBLEM_TEMPLATE.format(
            "Bob", 3, "miles", "Alice", "Bob", 2.5, "miles", "Bob"
        ),
        True,
        True,
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Zoë", 12, "km", "Raj", "Tom", 7, "km", "Eve"),
        False,
        False,
    ),
    (
        WORD_PROBLEM_TEMPLATE.format("Zoë", 12, "km", "Zoë", "Zoë", 7, "km", "Zoë"),
        False,
        False,
    ),
    (" ".join(FACT_QUESTION.split()[2:15]), True, False),
    (" ".join(FACT_QUESTION.split()[2:14]), False, False),
    (f"Now {SHORT_QUESTION}.", True, False),
    (NUMERIC_QUESTION, True, False),
    ("sum 21 22 23 24 25 26 27 28 29 30 31 32 33 34", False, False),
    ("too short to tell", False, False),
]


def test_replaces_numbers_units_and_names_with_placeholders(spark):
    text = F.lit("If Ann pays $4.50 for 3 kg, The miles are 10% off in 2 Days.")
    (template,) = (
        spark.range(1)
        .select(substitute_placeholders(tokenize_with_spaces(text)))
        .first()
    )
    assert template == (
        " If <name> pays <unit> <number> for <number> <unit> The miles are <number> <unit> off in <number> <unit> "
    )


@pytest.mark.parametrize(
    "max_broadcast_windows", [1000, 30], ids=["one scan", "several scans"]
)
def test_flags_injected_items_and_handles_edge_cases(
    spark, at_scale, max_broadcast_windows
):
    rng = random.Random(1)
    cases = [*CASES, (f"{random_text(rng, 100_000)} {FACT_QUESTION}", True, False)]
    edge_rows = edge_case_rows(rng)
    docs = create_corpus(
        spark,
        [
            *((i, case[0]) for i, case in enumerate(cases)),
            *edge_rows,
            (None, FACT_QUESTION),
            (None, FACT_QUESTION),
        ],
    )
    flagged_df = flag_contaminated(
        docs,
        create_corpus(spark, ITEMS, BENCHMARK),
        max_broadcast_windows=max_broadcast_windows,
    )
    expected = [(i, *case[1:]) for i, case in enumerate(cases)] + [
        (row[0], False, False) for row in edge_rows
    ]
    assert_rows(
        flagged_df.select("doc_id", "contaminated", "reparameterised"),
        expected + [(None, True, False)] * 2,
    )


def test_slot_heavy_spans_count_towards_coverage_and_consistency(spark, at_scale):
    format_pens = "{} gives {} {} pens, and {} gives {} {}".format
    format_drive = "{0} drove {1} {2} in {3} hours and {4} {2} in 1 hour".format
    format_mean = "Find the mean of the marks {} and round it".format
    question = ". What was the average speed?"
    items = [
        (1, format_pens("Ann", "Bob", 3, "Bob", "Ann", 5)),
        (2, format_drive("Tom", 120, "miles", 2, 60)),
        (3, format_drive("Tom", 120, "miles", 2, 60) + question),
        (4, "What is 12% of $350 + $20?"),
        (5, NUMERIC_QUESTION),
        (None, format_mean([*range(30, 50), 40])),
    ]
    # Each case pairs a text with its expected leaks: (item ID, start, token count, changed slot count).
    cases = [
        (format_pens("Eve", "Tom", 4, "Tom", "Eve", 9), [(1, 0, 10, 6)]),
        (format_pens("Eve", "Tom", 4, "Raj", "Zoë", 9), []),
        (format_pens("Eve", "Tom", 4, "Tom", "Eve", 4), []),
        (format_drive("Eve", 90, "km", 3, 40), [(2, 0, 13, 6), (3, 0, 13, 6)]),
        (
            "so then " + format_drive("Eve", 90, "km", 3, 40) + question,
            [(2, 2, 13, 6), (3, 2, 18, 6)],
        ),
        (format_drive("Eve", 90, "km", 3, 90) + question, []),
        ("What is 5% of $80 + $7?", [(4, 0, 9, 3)]),
        (format_mean([*range(60, 80), 70]), [(None, 0, 30, 21)]),
        (format_mean([*range(60, 80), 99]), []),
        (f"the marks {[*range(60, 80)]}", []),
        (f"sum {[*range(1, 9), *range(20, 26)]}", []),
    ]
    docs = create_corpus(spark, [(i, text) for i, (text, _) in enumerate(cases)])
    expected = [(i, *leak) for i, (_, leaks) in enumerate(cases) for leak in leaks]
    assert_rows(
        find_leaks(docs, create_corpus(spark, items, BENCHMARK)).drop("key"), expected
    )


def test_locates_leaks_and_drops_only_contaminated_rows(spark):
    docs = create_corpus(
        spark, [(1, f"one two {FACT_QUESTION}"), (1, "clean"), (2, None)]
    )
    benchmark = create_corpus(spark, ITEMS, BENCHMARK)
    assert_rows(
        find_leaks(docs, benchmark).drop("key"),
        [(1, 2, 2, len(FACT_QUESTION.split()), 0)],
    )
    assert_rows(
        drop_contaminated(docs, benchmark),
        docs.filter("text IS NULL OR text = 'clean'"),
    )


@pytest.mark.parametrize(
    ("rows", "items"),
    [([], ITEMS), ([(1, FACT_QUESTION)], [])],
    ids=["no documents", "no items"],
)
def test_handles_empty_input(spark, rows, items):
    assert_rows(
        drop_contaminated(
            create_corpus(spark, rows), create_corpus(spark, items, BENCHMARK)
        ).select("doc_id", "text"),
        rows,
    )
