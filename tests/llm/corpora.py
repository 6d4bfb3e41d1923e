"""Builders for small test corpora. All texts in these tests are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.builders import create_df

DOCUMENTS = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "key",
    "size",
    "node",
    "row",
    "score",
    "copies",
    "spans",
    "hash",
    "origin",
    "block",
    "position",
    "kept",
]


def create_corpus(spark, rows, schema: str = DOCUMENTS) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with internal column names."""
    return (
        create_df(spark, schema, rows)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(
    rng: random.Random, n: int, alphabet: str = "abcdefghiklmnoprstuvé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n)]


def random_text(rng: random.Random, n: int) -> str:
    return " ".join(random_words(rng, n))


def edge_case_rows(rng: random.Random) -> list[tuple]:
    """Return rows covering nulls, blank and very long texts, duplicate rows, duplicate ids and unusual whitespace."""
    duplicate_text = random_text(rng, 90)
    null_id_text = random_text(rng, 90)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "one two three \x00 \x1f 東京 😀"),
        (9006, random_text(rng, 30_000)),
        (9007, "x" * 50_000),
        (9008, duplicate_text),
        (9008, duplicate_text),
        (9009, random_text(rng, 40)),
        (9009, random_text(rng, 40)),
        (None, null_id_text),
        (9010, null_id_text),
        (None, random_text(rng, 40)),
        (None, None),
        (-5, random_text(rng, 20)),
    ]


def min_component_ids(
    ids: list[int | None], edges: list[tuple[int, int]]
) -> list[int | None]:
    """Return the minimum id in each row's connected component. Edges are pairs of row indices."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]
