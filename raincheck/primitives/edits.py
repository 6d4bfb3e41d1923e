"""Fuzzy matching within edit distance 1, without pairwise comparison.

A text's fingerprint is the XOR of the 128-bit hashes of its (character, position) pairs. Omitting a character
costs one extra XOR, so all variants of a text are computed in time linear in its length. Two texts differ by a
substitution if they match with the same position masked, and by an insertion if one equals the other with a
character deleted. Candidates are aggregated by fingerprint before the join, so near-duplicates cause no fan-out.
Candidates that share neither a prefix nor a suffix with any input text are filtered out first.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.primitives.rows import disable_broadcast
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import stage_as_parquet

_HALVES = {"high": 1, "low": 2}


def match_within_one_edit(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Match ``(text)`` rows to ``(text, label)`` candidates at edit distance 0 or 1. Empty texts match nothing.

    Returns one row per matched ``text`` with the ``distance`` and ``label`` of the nearest candidate, and
    ``n_matches``, the number of candidate rows within one edit. Ties are broken by the smallest label.
    """
    queries = (
        texts.select("text")
        .distinct()
        .withColumn("digest", F.expr("unhex(sha2(text, 256))"))
    )
    deduplicated = candidates.groupBy("text").agg(
        F.min("label").alias("label"), F.count("*").alias("n")
    )
    affixes = _with_affix_hashes(texts).select("end").distinct()
    pruned = salted_join(
        _with_affix_hashes(deduplicated),
        stage_as_parquet(affixes),
        ["end"],
        "left_semi",
        spread_by=["text"],
        costly=True,
    )
    candidate_index = _compute_fingerprints(
        pruned.drop("end").distinct(), whole_as="shorter", dropped_as="longer"
    )
    candidate_index = candidate_index.groupBy("kind", *_HALVES).agg(
        F.min("label").alias("label"), F.sum("n").alias("n")
    )
    query_fingerprints = _compute_fingerprints(
        queries, whole_as="longer", dropped_as="shorter"
    )

    # An exact match also matches at every masked position, so subtract those to avoid double counting.
    exact_count_sql = "sum(if(kind = 'equal', n, 0))"
    matches = (
        query_fingerprints.join(disable_broadcast(candidate_index), ["kind", *_HALVES])
        .groupBy("digest")
        .agg(
            F.expr("min(struct(int(kind != 'equal') AS distance, label))").alias(
                "nearest"
            ),
            F.expr(f"sum(n) - {exact_count_sql} * count_if(kind = 'blanked')").alias(
                "n_matches"
            ),
        )
    )
    return queries.join(matches, "digest").select(
        "text", "nearest.distance", "nearest.label", "n_matches"
    )


def _with_affix_hashes(texts: DataFrame) -> DataFrame:
    """Explode each text into prefix and suffix hashes. One edit leaves at least one half of the shorter text intact."""
    affix_exprs = (
        f"xxhash64('{side}', {shorter_length}, {side}(text, int({shorter_length} div 2)))"
        for side in ("left", "right")
        for shorter_length in ("length(text)", "(length(text) - 1)")
    )
    return texts.selectExpr("*", f"explode(array({', '.join(affix_exprs)})) AS end")


def _compute_fingerprints(
    texts: DataFrame, whole_as: str, dropped_as: str
) -> DataFrame:
    """Fingerprint distinct texts, passing other columns through. ``kind`` is the candidate's match type."""
    passthrough_cols = [column for column in texts.columns if column != "text"]
    characters = texts.selectExpr("*", "unhex(sha2(text, 256)) AS owner").selectExpr(
        *passthrough_cols, "owner", "posexplode(split(text, '')) AS (i, letter)"
    )
    text_window = "PARTITION BY owner ORDER BY i"
    running_window = f"{text_window} ROWS UNBOUNDED PRECEDING"
    full_window = (
        f"{text_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    window_exprs = [f"letter <=> lag(letter) OVER ({text_window}) AS doubled"]
    for half, seed in _HALVES.items():
        char_hash = f"xxhash64({seed}, letter, i)"
        shifted_hash = f"xxhash64({seed}, letter, i - 1)"
        window_exprs += [
            f"bit_xor({char_hash}) OVER ({full_window}) AS whole_{half}",
            f"bit_xor({char_hash}) OVER ({full_window}) ^ {char_hash} AS blanked_{half}",
            f"bit_xor({shifted_hash}) OVER ({full_window}) ^ bit_xor({char_hash} ^ {shifted_hash}) OVER ({running_window}) ^ {char_hash}"
            f" AS dropped_{half}",
        ]
    # Deleting either of two identical adjacent characters gives the same text, so emit that variant only once.
    variants_sql = f"""stack(4,
        'equal', whole_high, whole_low, i = 0,
        '{whole_as}', whole_high, whole_low, i = 0,
        'blanked', blanked_high, blanked_low, true,
        '{dropped_as}', dropped_high, dropped_low, NOT doubled) AS (kind, high, low, needed)"""
    hashed = characters.filter("letter != ''").selectExpr(
        *passthrough_cols, "i", *window_exprs
    )
    return (
        hashed.selectExpr(*passthrough_cols, variants_sql)
        .filter("needed")
        .drop("needed")
    )
