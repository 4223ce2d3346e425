"""Check that estimates are within their stated error bounds of the exact results."""

import math

import pytest

from beatbook.plans import estimates
from beatbook.plans.day_parts_sql import STREET_DAY_PARTS
from beatbook.plans.shared_sql import INCIDENTS
from beatbook.plans.station_distance_sql import INCIDENTS_AT_STATIONS
from tests.comparison import duckdb_rows


def test_distinct_locations(spark, folder):
    exact = duckdb_rows(
        f"""SELECT area, year, count(*), count(DISTINCT (lat + 0, lon + 0)) FROM {INCIDENTS}
            WHERE is_usable AND area IS NOT NULL AND year IS NOT NULL
            GROUP BY area, ROLLUP (year)""",
        folder,
    )
    actual = estimates.approx_distinct_locations(spark, folder).collect()
    assert {row[:2]: row[2:] for row in actual} == {
        (area, year): (row_count, pytest.approx(location_count, rel=0.05, abs=2))
        for area, year, row_count, location_count in exact
    }


def test_distance_quantiles(spark, folder):
    query = f"SELECT division, list(km ORDER BY km) FROM {INCIDENTS_AT_STATIONS}"
    exact = dict(duckdb_rows(f"{query} WHERE is_usable GROUP BY 1", folder))
    actual = estimates.approx_distance_quantiles(spark, folder).collect()
    assert {row[:2] for row in actual} == {
        (name, pct) for name in exact for pct in (50, 90, 99)
    }
    for division, pct, n, km in actual:
        distances = exact[division]
        lower_bound = distances[max(math.floor(n * (pct - 0.5) / 100), 1) - 1]
        upper_bound = distances[min(math.ceil(n * (pct + 0.5) / 100), n - 1)]
        assert n == len(distances) and lower_bound * (1 - 1e-6) <= km <= upper_bound * (
            1 + 1e-6
        )


def test_frequent_addresses(spark, folder):
    exact = {}
    raw_counts = duckdb_rows(
        f"SELECT address, count(*) FROM {INCIDENTS} GROUP BY 1", folder
    )
    for address, count in raw_counts:
        if normalised := " ".join(
            filter(None, (address or "").encode().upper().decode().split(" "))
        ):
            exact[normalised] = exact.get(normalised, 0) + count
    max_error = sum(exact.values()) / 10_000

    actual = dict(estimates.approx_frequent_addresses(spark, folder).collect())
    assert actual.keys() >= {
        address for address, count in exact.items() if count >= 2 * max_error
    }
    for address, count in actual.items():
        assert exact[address] >= max_error and abs(count - exact[address]) <= max_error


def test_empty_input_returns_no_frequent_addresses(spark, tables):
    assert estimates.approx_frequent_addresses(spark, tables()).collect() == []


def test_sampled_day_parts(spark, folder):
    exact = dict(duckdb_rows(STREET_DAY_PARTS, folder))
    actual = estimates.sampled_day_part_totals(spark, folder).collect()
    assert len(actual) == 4
    for day_part, sampled, estimate, margin in actual:
        assert estimate == 10 * sampled and margin == pytest.approx(
            1.96 * math.sqrt(90 * sampled)
        )
        assert abs(estimate - exact[day_part]) <= 15 * math.sqrt(exact[day_part]) + 30


def test_empty_sample_includes_all_day_parts(spark, tables):
    actual = estimates.sampled_day_part_totals(spark, tables()).collect()
    assert [row[1:] for row in actual] == [(0, 0, 0.0)] * 4
