from datetime import date, timedelta

import numpy as np
import pytest

from beatbook.operators import spatial
from beatbook.operators.proximity import count_prior_events, label_chains
from beatbook.operators.reshape import from_rows
from tests import brute_force


def generate_point_cloud(rng, count, spread, lat=34.0, lon=-118.0):
    lats = np.minimum(rng.normal(lat, spread, count), 90)
    lons = (rng.normal(lon, spread / np.cos(np.radians(lat)), count) + 180) % 360 - 180
    return list(zip(lats.tolist(), lons.tolist()))


def make_points_df(spark, id_col, points):
    rows = [(n, *point) for n, point in enumerate(points)]
    return from_rows(spark, rows, f"{id_col} int, lat double, lon double")


def generate_edge_case_points(rng, count, spread):
    """Generate points in a city, across the antimeridian and around the North Pole."""
    centres = [(34.0, -118.0), (-12.0, 180.0), (89.999, 0.0)]
    return [
        point
        for centre in centres
        for point in generate_point_cloud(rng, count, spread, *centre)
    ]


@pytest.mark.parametrize("few_sites", [0, 10_000], ids=["grid", "listed"])
def test_nearest_site_matches_brute_force(spark, few_sites):
    rng = np.random.default_rng(2)
    sites = generate_edge_case_points(rng, 40, 0.02) + generate_point_cloud(
        rng, 3000, 0.001
    )
    points = (
        generate_edge_case_points(rng, 80, 0.03)
        + generate_point_cloud(rng, 50, 0.001)
        + sites[:1]
    )
    result_df = spatial.nearest_site(
        make_points_df(spark, "n", points),
        make_points_df(spark, "site", sites),
        max_km=1.0,
        few_sites=few_sites,
    )
    rows = sorted(result_df.collect())
    distances = brute_force.distances_km(points, sites)
    assert len(rows) == len(points)
    for row, km in zip(rows, distances):
        nearest = (km.argmin(), pytest.approx(km.min(), abs=1e-9))
        assert (row.site, row.distance_km) == (
            nearest if km.min() <= 1 else (None, None)
        )


@pytest.mark.parametrize("few_sites", [0, 10], ids=["grid", "listed"])
def test_unbounded_nearest_site_breaks_near_ties_by_lowest_id(spark, few_sites):
    sites = [
        (3, 0.0, 1.0),
        (2, 0.0, -1.000000005),
        (1, 0.0, -1.00000002),
        (4, 60.0, 100.0),
    ]
    result_df = spatial.nearest_site(
        from_rows(spark, [(0.0, 0.0), (-10.0, 170.0)], "lat double, lon double"),
        from_rows(spark, sites, "site int, lat double, lon double"),
        tie_km=1e-6,
        few_sites=few_sites,
    )
    far_row, near_row = sorted(result_df.collect())
    assert (near_row.site, near_row.distance_km) == (
        2,
        pytest.approx(111.319490793, abs=2e-8),
    )
    assert far_row.site == 4


def test_nearest_site_returns_nulls_when_sites_are_empty(spark):
    points_df = make_points_df(spark, "n", [(34.0, -118.0)])
    result_df = spatial.nearest_site(points_df, make_points_df(spark, "site", []))
    assert result_df.collect() == [(0, 34.0, -118.0, None, None)]


@pytest.fixture(scope="module")
def events(spark):
    """Generate sparse events and dense clusters about one search radius apart.

    Some of the clusters are confined to two days.
    """
    rng = np.random.default_rng(4)
    points = generate_edge_case_points(rng, 150, 0.01) + generate_point_cloud(
        rng, 200, 0.0002, 35.0
    )
    points += generate_point_cloud(rng, 200, 0.0002, 35.0025)
    days = rng.integers(-20, 20, len(points))
    for day, lat in [(0, 36.0), (1, 36.0027), (1, 35.9981)]:
        points += generate_point_cloud(rng, 200, 0.00003, lat)
        days = np.append(days, [day] * 200)
    weights = rng.integers(1, 4, len(points))
    rows = [
        (*point, date(1970, 1, 1) + timedelta(int(day)), int(weight))
        for point, day, weight in zip(points, days, weights)
    ]
    events_df = from_rows(spark, rows, "lat double, lon double, day date, n bigint")
    return (
        events_df,
        rows,
        brute_force.distances_km(points, points),
        days[:, None] - days[None],
    )


def test_count_prior_events_matches_brute_force(events):
    events_df, rows, distances_km, day_diffs = events
    expected = {}
    for row, is_prior in zip(
        rows, (distances_km <= 0.3) & (day_diffs >= 1) & (day_diffs <= 14)
    ):
        if prior_rows := [rows[i] for i in np.flatnonzero(is_prior)]:
            _, _, days, weights = zip(*prior_rows)
            expected[row[:3]] = (sum(weights), max(days))
    actual = count_prior_events(events_df, "n", 0.3, 14).collect()
    assert {row[:3]: row[3:] for row in actual} == expected


@pytest.mark.parametrize("radius_km, days", [(0.2, 7), (0.02, 1)])
def test_label_chains_matches_brute_force(events, radius_km, days):
    events_df, rows, distances_km, day_diffs = events
    keys = [row[:3] for row in rows]
    edges = np.argwhere((distances_km <= radius_km) & (abs(day_diffs) <= days))
    expected = brute_force.connected_components(
        keys, ((keys[a], keys[b]) for a, b in edges)
    )
    actual = label_chains(events_df, radius_km, days).collect()
    assert (
        brute_force.partition_by_label((row[:3], row.chain) for row in actual)
        == expected
    )
