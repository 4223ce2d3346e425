from collections import Counter, defaultdict

import numpy as np
import pytest

from beatbook.operators import centres
from beatbook.plans import siting
from beatbook.plans.shared_sql import INCIDENTS
from beatbook.plans.station_reach_sql import POINT_STATION_DISTANCES
from tests.brute_force import flat_distances
from tests.builders import make_incident, station
from tests.comparison import assert_same_rows, duckdb_rows

LOCATED_INCIDENTS_SQL = (
    f"(SELECT * FROM {INCIDENTS} WHERE is_usable AND lat <> 0 AND lon <> 0)"
)


def test_relocation_matches_ten_kmeans_iterations(spark, folder):
    points = np.array(
        duckdb_rows(f"SELECT lat, lon FROM {LOCATED_INCIDENTS_SQL}", folder)
    )
    stations = duckdb_rows(
        "SELECT prec, station_lat, station_lon FROM stations ORDER BY 1", folder
    )
    centroids = np.array([row[1:] for row in stations])
    for _ in range(10):
        nearest = flat_distances(points, centroids).argmin(axis=1)
        for n in set(nearest):
            centroids[n] = points[nearest == n].mean(axis=0)
    expected = [
        (row[0], *centroids[n].tolist(), int((nearest == n).sum()))
        for n, row in enumerate(stations)
    ]
    assert_same_rows(siting.relocate_stations_kmeans(spark, folder).collect(), expected)


def grid_search_min_mean_km(points):
    """Return the minimum mean distance to the points in km, using a coarse-to-fine grid search."""
    best_point = points.mean(axis=0)
    radius = np.ptp(points, axis=0).max()
    offsets = np.stack(np.meshgrid(*[np.linspace(-1, 1, 9)] * 2), axis=-1).reshape(
        -1, 2
    )
    for _ in range(70):
        candidates = best_point + radius * offsets
        mean_distances = 111 * flat_distances(candidates, points).mean(axis=1)
        best_point = candidates[mean_distances.argmin()]
        radius = radius * 0.7
    return mean_distances.min()


def test_median_centres_minimise_mean_distance(spark, folder):
    query = f"SELECT area, list([lat, lon]) FROM {LOCATED_INCIDENTS_SQL} WHERE area NOT NULL GROUP BY 1"
    points_by_area = dict(duckdb_rows(query, folder))
    result = siting.area_median_centres(spark, folder).collect()
    assert {row.area: row.crime_total for row in result} == {
        a: len(p) for a, p in points_by_area.items()
    }
    for area, _, lat, lon, best_km in result:
        points = np.array(points_by_area[area])
        assert best_km == pytest.approx(
            111 * flat_distances([(lat, lon)], points).mean()
        )
        assert best_km <= grid_search_min_mean_km(points) * (1 + 1e-6)


def test_median_centres_handle_degenerate_areas(spark, tables):
    coincident = [
        make_incident(n, area=1, lat=34.1234, lon=-118.4321) for n in range(3)
    ]
    collinear = [
        make_incident(0, area=2, lat=lat) for lat in (34.0, 34.1, 34.1001, 34.2, 80.0)
    ]
    result = siting.area_median_centres(
        spark, tables(incidents_old=coincident + collinear)
    )
    coincident_median, collinear_median = sorted(result.collect())
    assert coincident_median == (1, 3, 34.1234, -118.4321, 0.0)
    assert collinear_median.best_mean_km == pytest.approx(111 * 46.1 / 5, rel=1e-9)


def test_new_sites_are_selected_greedily(spark, folder):
    uncovered_sql = f"(SELECT lat, lon FROM {POINT_STATION_DISTANCES} GROUP BY ALL HAVING min(km) > 5)"
    cell_exprs = "floor(lat * 100)::INTEGER, floor(lon * 100)::INTEGER"
    query = (
        f"SELECT {cell_exprs} FROM {INCIDENTS} JOIN {uncovered_sql} USING (lat, lon)"
    )
    uncovered = Counter(duckdb_rows(query, folder))

    def get_covered_cells(y, x):
        return [(y + dy, x + dx) for dy in range(-3, 4) for dx in range(-3, 4)]

    expected = []
    while uncovered and len(expected) < 5:
        site = min(
            uncovered,
            key=lambda c: (-sum(uncovered[cell] for cell in get_covered_cells(*c)), c),
        )
        covered = sum(uncovered.pop(cell, 0) for cell in get_covered_cells(*site))
        expected.append((len(expected) + 1, *site, covered, uncovered.total()))
    assert siting.new_site_greedy_coverage(spark, folder).collect() == expected


def test_site_selection_stops_at_full_coverage(spark, tables):
    rows = [make_incident(1), make_incident(2, lat=35.005, lon=-118.005)]
    source = tables(incidents_old=rows, stations=[station(1, 34.0, -118.0)])
    assert siting.new_site_greedy_coverage(spark, source).collect() == [
        (1, 3500, -11801, 1, 0)
    ]


def test_rebalancing_reduces_load_imbalance_and_keeps_territories_compact(spark, city):
    districts = siting.rebalance_precinct_boundaries(spark, city).collect()
    loads = duckdb_rows(
        f"SELECT rpt_dist_no, count(*) FROM {INCIDENTS} GROUP BY 1", city
    )
    assert Counter(row[:2] for row in districts) == Counter(
        row for row in loads if row[0]
    )

    old_loads = Counter()
    new_loads = Counter()
    territories = defaultdict(list)
    for row in districts:
        old_loads[row.current_prec] += row.crime_total
        new_loads[row.proposed_prec] += row.crime_total
        territories[row.proposed_prec].append((row.centre_lat, row.centre_lon))
    assert all(row.station_total == new_loads[row.proposed_prec] for row in districts)
    # Exclude the busiest station, since its single district can't be split.
    assert (
        np.std(sorted(new_loads.values())[:-1])
        < np.std(sorted(old_loads.values())[:-1]) / 3
    )
    weights = [row.crime_total for row in districts]
    assert np.average([row.distance_km for row in districts], weights=weights) < 10

    for row in districts:
        for prec, district_centres in territories.items():
            offsets = np.array(district_centres) - (row.centre_lat, row.centre_lon)
            bearings = np.sort(np.arctan2(*offsets.T))
            is_outside_hull = (
                np.diff(bearings, append=bearings[0] + 2 * np.pi).max() >= np.pi
            )
            assert is_outside_hull or prec == row.proposed_prec


def test_district_without_coordinates_keeps_its_station(spark, tables):
    rows = [
        make_incident(1, rpt_dist_no=1),
        make_incident(2, rpt_dist_no=2, area=2, lat=None),
    ]
    stations = [station(1, 34.0, -118.0), station(2, 35.0, -118.0)]
    source = tables(incidents_old=rows, stations=stations)
    result = siting.rebalance_precinct_boundaries(spark, source, max_steps=2)
    assert sorted(result.select("rpt_dist_no", "proposed_prec").collect()) == [
        (1, 1),
        (2, 2),
    ]


def test_plan_outside_tolerance_is_flagged_as_unbalanced(spark, tables):
    rows = [make_incident(1, rpt_dist_no=n, lat=34 + n / 100) for n in range(40)]
    stations = [station(1, 34.0, -118.0), station(2, 35.0, -118.0)]
    source = tables(incidents_old=rows, stations=stations)
    unconverged = siting.rebalance_precinct_boundaries(
        spark, source, max_steps=1
    ).first()
    assert (unconverged.imbalance, unconverged.is_balanced) == (1, False)
    converged = siting.rebalance_precinct_boundaries(spark, source).first()
    assert converged.is_balanced and converged.station_total == pytest.approx(20, abs=2)


def test_median_centres_raise_when_not_converged(spark, tables, monkeypatch):
    monkeypatch.setattr(centres, "_MAX_PASSES", 1)
    corners = [
        make_incident(1, lat=lat, lon=lon)
        for lat, lon in ((1.0, 1.0), (2.0, 1.0), (1.0, 2.0))
    ]
    with pytest.raises(RuntimeError, match="still moving"):
        siting.area_median_centres(spark, tables(incidents_old=corners))


def test_relocation_without_stations_returns_no_rows(spark, tables):
    assert (
        siting.relocate_stations_kmeans(
            spark, tables(incidents_old=[make_incident(1)])
        ).count()
        == 0
    )


def test_planned_precincts_are_balanced_and_connected(spark, city):
    plan = siting.connected_precinct_plan(spark, city).collect()
    loads_sql = f"""SELECT rpt_dist_no, count(dr_no)
                FROM districts LEFT JOIN {INCIDENTS} USING (rpt_dist_no) GROUP BY 1"""
    assert_same_rows([row[:2] for row in plan], duckdb_rows(loads_sql, city))

    borders = [set(pair) for pair in duckdb_rows("FROM district_borders", city)]
    totals = {row.proposed_prec: row.station_total for row in plan}
    for prec in totals:
        districts = {row.rpt_dist_no for row in plan if row.proposed_prec == prec}
        internal_edges, visited = [pair for pair in borders if pair <= districts], {
            min(districts)
        }
        for _ in districts:
            visited = visited.union(
                *(pair for pair in internal_edges if pair & visited)
            )
        assert visited == districts
    # Exclude the busiest station, since its single district can't be split.
    loads = sorted(totals.values())[:-1]
    assert np.std(loads) < 0.15 * np.mean(loads) and all(
        row.is_connected for row in plan
    )


def test_district_assignment_prefers_connectivity_over_distance(spark, tables):
    # Districts 3 and 4 are near station 1 but only reachable through 5. District 7 is isolated.
    lats = {1: 34.0, 2: 34.1, 3: 34.2, 4: 34.3, 5: 34.9, 6: 35.0, 7: 33.9}
    borders = [(1, 2), (2, 1), (2, 6), (3, 4), (5, 4), (5, 6), (3, 3), (2, 99), (99, 3)]
    source = tables(
        incidents_old=[
            make_incident(1, rpt_dist_no=n) for n in (1, 1, 1, 3, 5, 5, 6, 6, 99, None)
        ],
        stations=[station(1, 34.0, -118.0), station(2, 35.0, -118.0)],
        districts=[
            {"rpt_dist_no": n, "centre_lat": lat, "centre_lon": -118.0}
            for n, lat in lats.items()
        ],
        district_borders=[{"rpt_dist_no": a, "neighbour_no": b} for a, b in borders],
    )
    plan = sorted(siting.connected_precinct_plan(spark, source).collect())
    assert [row.proposed_prec for row in plan] == [1, 1, 2, 2, 2, 2, 1]
    assert [row.rpt_dist_no for row in plan if not row.is_connected] == [7]
    assert (plan[0].station_total, plan[0].imbalance, plan[0].is_balanced) == (
        3,
        0.25,
        False,
    )
