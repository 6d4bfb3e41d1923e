"""Geocode new profile locations offline from stored geocoder responses.

The stored responses form a gazetteer that maps each place's phrases to a ``donor``: an already geocoded location
whose response can be reused. New locations are resolved to a donor by an exact phrase match, a fuzzy match within
one edit, or a place name that they mention.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.functions.text import normalize_words
from raincheck.primitives.edits import match_within_one_edit
from raincheck.primitives.rows import first_per_group
from raincheck.primitives.skew import salted_join
from raincheck.sources.scratch import checkpoint

PLACE_COLUMNS = ["shortname", "locality", "state", "country"]


def build_gazetteer(geocodes: DataFrame) -> DataFrame:
    """Build a lookup table with one ``(phrase, donor, is_name, is_region, n_places)`` row per known phrase.

    Phrases are the geocoded locations and each place's name, both alone and followed by a state or country. An
    ambiguous phrase resolves to the place the geocoder returned for that exact phrase, then to the place with the
    most profile locations. Names and codes of parent regions are included even if they have no donor.
    """
    name_expr = "coalesce(components[0].long_name, shortname)"
    name_variants_expr = f"array({name_expr} || ' ' || wider.long_name, {name_expr} || ' ' || wider.short_name)"
    qualified_names_expr = f"flatten(transform(slice(components, 2, n_components), wider -> {name_variants_expr}))"
    phrases_expr = f"array(location, {name_expr}) || {qualified_names_expr}"
    phrases = (
        geocodes.filter("n_components > 0")
        .selectExpr(
            "location", *PLACE_COLUMNS, f"posexplode({phrases_expr}) AS (i, wording)"
        )
        .withColumn("phrase", normalize_words("wording"))
    )
    candidates = phrases.groupBy("phrase", *PLACE_COLUMNS).agg(
        F.expr("count_if(i = 0) AS n_asked"),
        F.expr("count_if(i > 0) AS n_named"),
        F.min("location").alias("donor"),
    )
    candidates = checkpoint(candidates)
    top_candidates = first_per_group(
        candidates, ["phrase"], [F.desc("n_asked"), F.desc("n_named"), "donor"]
    )
    places = top_candidates.selectExpr(
        "phrase", "donor", "n_named > 0 AS is_name"
    ).join(candidates.groupBy("phrase").agg(F.count("*").alias("n_places")), "phrase")
    regions = (
        geocodes.filter("n_components > 1")
        .selectExpr("inline(slice(components, 2, n_components))")
        .selectExpr("explode(array(long_name, short_name)) AS wording")
        .distinct()
        .select(
            normalize_words("wording").alias("phrase"), F.lit(True).alias("is_region")
        )
        .distinct()
    )
    return checkpoint(places.join(regions, "phrase", "full").fillna(False)).filter(
        "phrase != ''"
    )


def resolve_texts(texts: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add a ``donor`` and match ``method`` (wording, typo, mention or none) for each ``location``.

    A typo match requires exactly one phrase within one edit and has no minimum text length. A mention directly after
    the first comma is rejected, since it only identifies the region around an unknown place.
    """
    names = gazetteer.filter("is_name OR is_region")
    gazetteer = gazetteer.filter("donor IS NOT NULL")
    n_words_before_comma = F.size(
        F.split(normalize_words(F.substring_index("location", ",", 1)), " ")
    )
    normalized = checkpoint(
        texts.withColumns(
            {"phrase": normalize_words("location"), "first_comma": n_words_before_comma}
        )
    )
    unmatched = checkpoint(
        normalized.select("phrase").distinct().join(gazetteer, "phrase", "left_anti")
    )
    fuzzy_matches = match_within_one_edit(
        unmatched.selectExpr("phrase AS text"),
        gazetteer.selectExpr("phrase AS text", "donor AS label"),
    ).filter("n_matches = 1")
    fallback_matches = fuzzy_matches.selectExpr(
        "text AS phrase", "label AS by_typo"
    ).join(_resolve_mentions(unmatched, names), "phrase", "full")
    matches = gazetteer.selectExpr(
        "phrase", "'wording' AS method", "donor", "int(NULL) AS start"
    ).unionByName(
        fallback_matches.selectExpr(
            "phrase",
            "if(by_typo IS NULL, 'mention', 'typo') AS method",
            "coalesce(by_typo, donor) AS donor",
            "start",
        )
    )
    resolved = salted_join(
        normalized, matches, ["phrase"], "left", spread_by=["location"]
    )
    is_valid_match = "method != 'mention' OR start != first_comma"
    return resolved.selectExpr(
        *texts.columns,
        f"if({is_valid_match}, method, 'none') AS method",
        f"if({is_valid_match}, donor, NULL) AS donor",
    )


def _resolve_mentions(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """Return the donor of the leftmost-longest name match in each phrase, excluding ambiguous matches.

    A match is ambiguous if several places share the name, if it is followed by a region not known to contain the
    place, or if the name is itself a region at the end of the phrase, where it most likely qualifies an unknown town.
    """
    mentions = checkpoint(
        _find_name_occurrences(phrases, names.withColumnRenamed("phrase", "name"))
    )
    first_mentions = first_per_group(
        mentions.filter("is_name"), ["digest"], ["start", F.desc("end")]
    )
    regions = mentions.filter("is_region").selectExpr("digest", "start AS end")
    unambiguous = first_mentions.filter(
        "n_places = 1 AND NOT (is_region AND is_last)"
    ).join(regions, ["digest", "end"], "left_anti")
    return unambiguous.join(
        phrases.withColumn("digest", F.sha2("phrase", 256)), "digest"
    ).select("phrase", "donor", "start")


def _find_name_occurrences(phrases: DataFrame, names: DataFrame) -> DataFrame:
    """Find all name occurrences, identified by the phrase's ``digest`` and the token offsets ``start`` and ``end``.

    Each token is joined to the lengths of the names that start with it, so only candidate n-grams are generated.
    They are sliced from a single tokenization of the phrase, so the work scales with phrase length.
    """
    name_lengths = names.groupBy(F.expr("substring_index(name, ' ', 1) AS word")).agg(
        F.expr("collect_set(size(split(name, ' '))) AS lengths")
    )
    tokenized = phrases.select(
        F.sha2("phrase", 256).alias("digest"), F.split("phrase", " ").alias("words")
    )
    tokens = tokenized.selectExpr("digest", "posexplode(words) AS (start, word)")
    ngrams = checkpoint(
        salted_join(tokens, name_lengths, ["word"], spread_by=["digest", "start"])
        .selectExpr("digest", "start", "explode(lengths) AS n_words")
        .groupBy("digest")
        .agg(F.expr("collect_list(struct(start, start + n_words AS end)) AS runs"))
        .join(tokenized, "digest")
        .selectExpr("digest", "words", "inline(runs)")
        .selectExpr("*", "end = size(words) AS is_last")
        .selectExpr(
            "*", "array_join(slice(words, start + 1, end - start), ' ') AS name"
        )
        .drop("words")
    )
    return salted_join(ngrams, names, ["name"], spread_by=["digest", "start"])


def build_inferred_locations(resolved: DataFrame, locations: DataFrame) -> DataFrame:
    """Build locations table rows that reuse the donor's response for each resolved location. ``fetched`` is null."""
    donor_responses = locations.selectExpr("location AS donor", "data")
    inferred = salted_join(
        resolved.filter("donor IS NOT NULL"),
        donor_responses,
        ["donor"],
        spread_by=["location"],
    )
    null_cols = (f"string(NULL) AS {column}" for column in ("city", "state", "country"))
    return inferred.selectExpr(
        "location", "cast(NULL AS timestamp_ntz) AS fetched", "data", *null_cols
    )
