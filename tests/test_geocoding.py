"""Tests for the geocoder response histogram and for geocoding from cached responses."""

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from raincheck.operators import gazetteer
from raincheck.plans.dataset import Dataset
from raincheck.queries import activity, places
from tests import builders as b
from tests.support import assert_rows, collect_sorted_rows, run_sql


def normalize_json(data: str | None) -> tuple:
    try:
        return "json", json.dumps(json.loads(data, parse_int=float), sort_keys=True)
    except (TypeError, ValueError):
        return "text", data


@pytest.mark.parametrize("dataset", ["sample", "odd"])
def test_histogram_groups_equivalent_json_responses(spark, request, at_scale, dataset):
    input_dir = request.getfixturevalue(dataset)
    groups = defaultdict(list)
    for location, data in collect_sorted_rows(
        run_sql(input_dir, "SELECT location, data FROM locations")
    ):
        groups[normalize_json(data)].append((location, data))
    sizes = [len(members) for members in groups.values()]
    expected = [
        (*members[0], len(members), 1 + sum(size > len(members) for size in sizes))
        for members in groups.values()
    ]
    histogram = places.geocode_histogram(spark, input_dir).collect()
    assert_rows(histogram, expected)
    assert [row.c for row in histogram] == sorted(sizes, reverse=True)


def test_new_locations_are_resolved_and_stored_once(
    spark, tmp_path, warehouse, at_scale
):
    expected = {
        "  PORT  ÁSH. ": ("wording", "Port Ash", "AA"),
        "Aldby (BB)": ("wording", "Aldby", "BB"),
        "Aldbby": ("typo", "Aldby", "AA"),
        "remote, mostly from Port Ash or Aldby": ("mention", "Port Ash", "AA"),
        "some words " * 2000 + "near Aldby BB": ("mention", "Aldby", "BB"),
        "living in Ulm": ("mention", "Ulm", "AA"),
        "Port Ash, BB": ("none", None, None),
        "the moon": ("none", None, None),
        "???": ("none", None, None),
    }
    input_dir = b.write_inputs(
        tmp_path / "inputs",
        users=[
            b.user(i, text) for i, text in enumerate([*expected, "Aldby", " ", None])
        ],
        locations=[
            b.city("Aldby", "Aldby"),
            b.city("my town", "Aldby", country="BB"),
            b.city("P.A.", "Port Ash"),
            b.city("Ulm", "Ulm"),
            {"location": "moon"},
        ],
    )
    resolved_df = places.geocode_profile_texts(spark, input_dir, warehouse.folder)
    assert_rows(
        resolved_df.select("location", "method", "locality", "country"),
        [(text, *row) for text, row in expected.items()],
    )
    dataset = Dataset(spark, input_dir, warehouse.folder)
    assert dataset.locations().count() == 5 + 6

    rerun_df = places.geocode_profile_texts(spark, input_dir, warehouse.folder)
    assert_rows(
        rerun_df.select("location"), [("Port Ash, BB",), ("the moon",), ("???",)]
    )
    assert dataset.locations().count() == 5 + 6


def test_geocoder_response_overrides_inferred_geocode(spark, tmp_path, warehouse):
    def get_country_for_typo(input_dir: str) -> list[tuple]:
        geocodes_df = Dataset(spark, input_dir, warehouse.folder).geocodes()
        return collect_sorted_rows(
            geocodes_df.where("location = 'Aldbby'").select("country")
        )

    known_locations = [b.city("Aldby", "Aldby")]
    before_dir = b.write_inputs(
        tmp_path / "before", users=[b.user(1, "Aldbby")], locations=known_locations
    )
    after_dir = b.write_inputs(
        tmp_path / "after",
        locations=[*known_locations, b.city("Aldbby", "Aldbby", country="BB")],
    )
    places.geocode_profile_texts(spark, before_dir, warehouse.folder)
    assert (get_country_for_typo(before_dir), get_country_for_typo(after_dir)) == (
        [("AA",)],
        [("BB",)],
    )


def test_inferred_geocode_keeps_existing_spelling_mapped_and_is_still_requested(
    spark, tmp_path, warehouse
):
    input_dir = b.write_inputs(
        tmp_path / "inputs",
        gh_events=[b.event(1, "1", b.january(6))],
        users=[b.user(1, "Aldby"), b.user(2, "  Aldby ")],
        locations=[b.city("Aldby", "Aldby")],
        city_records=[b.record("CITY:AA1", "Aldby, AA")],
    )
    places.geocode_profile_texts(spark, input_dir, warehouse.folder)
    assert_rows(
        activity.daily_geo_activity(spark, input_dir, warehouse.folder).select("count"),
        [(1,)],
    )
    assert_rows(
        places.geocode_requests(spark, input_dir, warehouse.folder).select("location"),
        [("  Aldby ",)],
    )


def test_gazetteer_accuracy_on_holdout_set(spark, data_dir):
    geocodes_df = (
        Dataset(spark, str(data_dir / "sf0.1"))
        .geocodes()
        .where("shortname IS NOT NULL")
    )
    is_holdout = F.pmod(F.hash("location"), 5) == 0
    geocodes_df = geocodes_df.withColumn(
        "place", F.concat_ws("/", "shortname", "state", "country")
    )
    reference_df = geocodes_df.where(~is_holdout)
    resolved_df = gazetteer.resolve_texts(
        geocodes_df.where(is_holdout).select("location", "shortname", "place"),
        gazetteer.build_gazetteer(reference_df),
    )
    lookup_df = reference_df.selectExpr(
        "location AS donor", "shortname AS guess", "place AS guessed_place"
    )
    predictions_pdf = resolved_df.join(lookup_df, "donor", "left").toPandas()
    resolvable_pdf = predictions_pdf[
        predictions_pdf.shortname.isin(reference_df.toPandas().shortname)
    ]
    matched_pdf = predictions_pdf.dropna(subset="guess")
    assert (resolvable_pdf.guess == resolvable_pdf.shortname).mean() > 0.85
    assert (matched_pdf.guess == matched_pdf.shortname).mean() > 0.85
    assert (matched_pdf.guessed_place == matched_pdf.place).groupby(
        matched_pdf.method
    ).mean().min() >= 0.9
