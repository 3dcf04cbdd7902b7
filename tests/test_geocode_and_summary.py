"""Endpoint geocoding, enriched points and the trip summary against brute-force Python."""

from __future__ import annotations

import pandas as pd
import pytest

import brute
from compare import assert_same_rows
from tabledirs import tables
from trailspark.plans import catalog

ADDRESS = brute.ADDRESS


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def case(request):
    d = tables(request.param)
    return d, brute.features(d)


def test_enrich_trip_endpoints(spark, case):
    d, features = case
    cols = ["trip", "seq", "time", "latitude", "longitude", "elevation", *ADDRESS]
    expected = pd.DataFrame([{c: f[c] for c in cols} for f in features]).astype(object)
    actual = catalog.enrich_trip_endpoints(spark, d).select(*cols)
    assert_same_rows(actual, expected, ["trip", "seq"])


def test_build_trip_summary(spark, case):
    d, features = case
    assert_same_rows(catalog.build_trip_summary(spark, d), brute.summary(features), ["trip"], rel=1e-6, abs_tol=1e-9)


def test_build_trip_summary_literal_origin(spark, case):
    d, features = case
    assert_same_rows(catalog.build_trip_summary_literal_origin(spark, d), brute.summary(features, True), ["trip"],
                     rel=1e-6, abs_tol=1e-9)


def test_summary_survives_database_round_trip(spark, case):
    d, features = case
    assert_same_rows(catalog.summary_from_published_features(spark, d), brute.summary(features), ["trip"],
                     rel=1e-6, abs_tol=1e-9)


def test_forward_fill_stays_within_trip(spark, case):
    d, features = case
    expected, last = [], {}
    for f in sorted(features, key=lambda f: (f["trip"], f["seq"])):
        carried = last.setdefault(f["trip"], dict.fromkeys(ADDRESS))
        for c in ADDRESS:
            if f[c] is not None:
                carried[c] = f[c]
        expected.append({"trip": f["trip"], "seq": f["seq"], **carried})
    actual = catalog.forward_fill_addresses(spark, d).select("trip", "seq", *ADDRESS)
    assert_same_rows(actual, pd.DataFrame(expected).astype(object), ["trip", "seq"])


def test_unmatched_endpoints_have_no_place_in_range(spark, case):
    d, _ = case
    gaz = pd.read_parquet(f"{d}/gazetteer.parquet")
    places = [(int(r.place_id), r.latitude, r.longitude, r.address) for r in gaz.itertuples(index=False)]
    ends = catalog.trip_endpoints(spark, d).collect()
    want = {(e.trip, e.endpoint) for e in ends if brute.nearest(e.latitude, e.longitude, places, 6.0) is None}
    got = {(r.trip, r.endpoint) for r in catalog.unmatched_endpoints(spark, d).collect()}
    assert got == want


def test_reverse_geocode_all_points_matches_brute_force(spark, case):
    d, _ = case
    gaz = pd.read_parquet(f"{d}/gazetteer.parquet")
    places = [(int(r.place_id), r.latitude, r.longitude, r.address) for r in gaz.itertuples(index=False)]
    rows = catalog.reverse_geocode_all_points(spark, d).collect()
    assert len(rows) == len({(r.trip, r.seq) for r in rows})
    for r in rows[::7]:  # every seventh point keeps the pure-Python search short
        best = brute.nearest(r.latitude, r.longitude, places, 6.0)
        if best is None:
            assert r.place_id is None and r.city is None
        else:
            assert r.place_id == best[1] and abs(r.distance_km - best[0]) <= 1e-6 * best[0] + 1e-9
            assert r.city == brute.address_fields(best[2])["city"]


def test_point_features(spark, case):
    d, features = case
    expected = pd.DataFrame(features).astype(object)
    actual = catalog.compute_point_features(spark, d).select(*expected.columns)
    assert_same_rows(actual, expected, ["trip", "seq"], rel=1e-6, abs_tol=1e-9)


def test_reverse_geocode_endpoints(spark, case):
    """Origins are located at the first point of a trip and destinations at the last."""
    d, features = case
    ends = {}
    for f in sorted(features, key=lambda f: (f["trip"], f["seq"])):
        ends.setdefault((f["trip"], "origin"), f)
        ends[(f["trip"], "destination")] = f
    expected = pd.DataFrame([{"trip": t, "endpoint": e, **{c: f[c] for c in ["seq", "latitude", "longitude", *ADDRESS]}}
                             for (t, e), f in ends.items()]).astype(object)
    actual = catalog.reverse_geocode_endpoints(spark, d).select(*expected.columns)
    assert_same_rows(actual, expected, ["trip", "endpoint"])
