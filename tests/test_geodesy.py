import numpy as np
import pytest

from beatbook.operators.reshape import from_rows
from beatbook.operators.spatial import with_distance
from tests import brute_force

HALF_MERIDIAN_KM = 20003.931458625


def compute_distances_km(spark, pairs):
    df = from_rows(spark, list(pairs), "a double, b double, c double, d double")
    return [
        row.distance_km for row in with_distance(df, ("a", "b"), ("c", "d")).collect()
    ]


def test_known_distances(spark):
    cases = {
        (0, 0, 0, 1): 111.319490793,
        (0, 179.5, 0, -179.5): 111.319490793,
        (0, 0, 0, 179): 179 * 111.319490793274,
        (0, 0, 90, 0): HALF_MERIDIAN_KM / 2,
        (90, 0, -90, 0): HALF_MERIDIAN_KM,
        (34, -118, 34, -118): 0,
    }
    assert compute_distances_km(spark, cases) == pytest.approx(
        list(cases.values()), abs=2e-7
    )


def test_antipodal_points(spark):
    cases = {
        (0, 0, 0, 180): HALF_MERIDIAN_KM,
        (34, -118, -34, 62): HALF_MERIDIAN_KM,
        # The worked example in Karney, "Algorithms for geodesics".
        (-30, 0, 29.9, 179.8): 19989.83282761,
    }
    assert compute_distances_km(spark, cases) == pytest.approx(
        list(cases.values()), abs=2e-7
    )


def test_distances_match_numerical_geodesic_integration(spark):
    rng = np.random.default_rng(1)
    km = np.concatenate(
        [np.geomspace(1e-3, 19_900, 300), rng.uniform(19_000, 19_960, 100)]
    )
    lat = rng.choice([0, 1e-7, 89.9999, *rng.uniform(-90, 90, 12)], len(km))
    lon = rng.uniform(-180, 180, len(km))
    azimuth = rng.choice([0, 90, 89.999, *rng.uniform(0, 360, 12)], len(km))
    end_lat, end_lon = brute_force.integrate_geodesics(lat, lon, azimuth, km)

    forward_km = compute_distances_km(spark, zip(lat, lon, end_lat, end_lon))
    assert forward_km == pytest.approx(km, rel=2e-10, abs=2e-9)
    assert compute_distances_km(spark, zip(end_lat, end_lon, lat, lon)) == forward_km


def test_missing_or_invalid_coordinate_returns_null(spark):
    pairs = [(None, 0, 1, 1), (91, 0, 1, 1), (0, 0, 1, 181), (float("nan"), 0, 1, 1)]
    assert compute_distances_km(spark, pairs) == [None] * 4
