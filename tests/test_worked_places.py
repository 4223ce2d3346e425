"""Tests for aggregations by ZIP code, division and grid cell, with hand-computed results."""

import math
import random

import pytest

from beatbook.operators.reshape import from_rows
from beatbook.operators.significance import binomial_tail, filter_significant
from beatbook.plans import descent, hotspots, offences, station_distance, zip_codes
from tests.builders import (
    KM_PER_EQUATOR_DEGREE,
    make_geocode_rows,
    make_incident,
    income,
    station,
)
from tests.comparison import assert_same_rows


def at(lat, count=1, year=2020, dr_no=1, **overrides):
    return [
        make_incident(
            dr_no, lat=lat and float(lat), date_occ=f"01/01/{year}", **overrides
        )
    ] * count


def test_geocode_keeps_min_zip_string_per_point_even_if_non_numeric(spark, tables):
    rows = [
        (1, "90001"),
        (1, " 90002; 7"),
        (1, "090001"),
        (1, None),
        (2, "-"),
        (2, "5"),
    ]
    source = tables(
        geocode=make_geocode_rows(*rows, (None, "99999999999"), (None, "99999999999"))
    )
    assert_same_rows(
        zip_codes.geocode_one_zip_per_point(spark, source).drop("lon").collect(),
        [
            (1.0, " 90002; 7", 90002, 4, 2),
            (2.0, "-", None, 2, 1),
            (None, "99999999999", None, 2, 0),
        ],
    )


def test_zip_income_joins_use_max_income_without_duplicating_rows(spark, tables):
    rows = at(1, 2, premis_desc="STREET") + at(
        2, premis_desc="STREET ", weapon_used_cd=199
    )
    source = tables(
        incidents_old=rows + at(3, year=2021) + at(3, year="?") + at(4) + at(None),
        geocode=make_geocode_rows(
            (1, "10"), (1, "10"), (1, "20"), (2, "10"), (3, "30"), (None, "10")
        ),
        income=[
            income(10, "$9,000"),
            income(10, "$10,000.50", "Elsewhere"),
            income(30, "n/a"),
        ],
    )
    assert_same_rows(
        zip_codes.incidents_with_zip_income(spark, source)
        .drop("dr_no", "lon")
        .collect(),
        [(lat, 10, 10_000.5) for lat in (1.0, 1.0, 2.0)]
        + [(3.0, 30, None), (3.0, 30, None), (4.0, None, None), (None, None, None)],
    )
    assert sorted(zip_codes.zip_year_profile(spark, source).collect()) == [
        (10, 2020, 3, 2, 1, 2, 10_000.5),
        (30, 2021, 1, 0, 0, 1, None),
    ]


def test_correlation_and_slope_are_null_only_for_zero_variance(spark, tables):
    rows = at(1, 1) + at(2, 3) + at(3, 2) + at(4, 9)
    rows += at(1, 2, 2021) + at(2, 2, 2021) + at(3, 5, 2022)
    source = tables(
        incidents_old=rows,
        geocode=make_geocode_rows(*((n, str(n)) for n in range(1, 5))),
        income=[*(income(n, f"${n}0,000") for n in (1, 2, 3)), income(4, None)],
    )
    assert_same_rows(
        zip_codes.income_incident_correlation(spark, source).collect(),
        [(2020, 3, 0.5, 0.5), (2021, 2, None, 0.0), (2022, 1, None, None)],
    )


def test_known_descent_excludes_only_null_and_uppercase_x(spark, tables):
    rows = [
        make_incident(1, vict_descent=code) for code in ("W", "W", "x", "O", "X", None)
    ]
    source = tables(incidents_old=rows, incidents_new=at(1, year="?", vict_descent="K"))
    assert_same_rows(
        descent.known_descent_by_year(spark, source).collect(),
        [
            (2020, "W", "White", 2, 4, 0.5),
            (2020, "x", "Other", 1, 4, 0.25),
            (2020, "O", "Other", 1, 4, 0.25),
            (None, "K", "Korean", 1, 1, 1.0),
        ],
    )


def test_income_quintiles_break_ties_by_zip_code(spark, tables):
    amounts = {1: "5", 2: "7", 3: "7", 4: "8", 5: "9", 6: "1", 7: None}
    rows = [row for n in range(1, 9) for row in at(n, vict_descent="BW"[n % 2])]
    source = tables(
        incidents_old=rows + at(1, 2, vict_descent="W") + at(1),
        geocode=make_geocode_rows(*((n, str(n)) for n in range(1, 9))),
        income=[
            *map(income, amounts, amounts.values()),
            income(6, "10"),
            income(8, "0", "Other"),
        ],
    )
    assert sorted(
        descent.descent_by_income_quintile(spark, source).drop("year").collect()
    ) == [
        (1, "B", 1, 0.25),
        (1, "W", 3, 0.75),
        *((quintile, code, 1, 1.0) for quintile, code in zip((2, 3, 4, 5), "WBWB")),
    ]


def test_running_mean_distance_is_weighted_by_incident_count(spark, tables):
    def make_row(lon_offset, year, weapon_code=100):
        return make_incident(
            1,
            lat=0.0,
            lon=10.0 + lon_offset,
            date_occ=f"1/1/{year}",
            weapon_used_cd=weapon_code,
        )

    rows = [
        make_row(1, 2018),
        make_row(1, 2018),
        make_row(4, 2020, 199),
        make_row(9, 2020, 200),
        make_row(9, "?"),
    ]
    source = tables(
        incidents_old=[*rows, make_row(-10, 2020)],
        stations=[station(1, 0.0, 10.0, "A")],
    )
    km = KM_PER_EQUATOR_DEGREE
    assert_same_rows(
        station_distance.gun_distance_by_division_year(spark, source).collect(),
        [("A", 2018, 2, 2 * km, km, 2, km), ("A", 2020, 1, 4 * km, 4 * km, 3, 2 * km)],
    )


def test_code_label_is_most_frequent_spelling_with_lexicographic_tiebreak(
    spark, tables
):
    spellings = ["theft", "theft", "Theft", "Theft", "THEFT", None, None, None]
    rows = [make_incident(1, crm_cd=1, crm_cd_desc=text) for text in spellings]
    rows += [make_incident(1, premis_cd=1, weapon_desc="KNIFE")]
    assert sorted(
        offences.code_dictionaries(spark, tables(incidents_old=rows)).collect()
    ) == [
        ("offence", 1, "Theft", 8, 3),
        ("premise", 1, None, 1, 0),
    ]


def test_top_offences_break_ties_by_code_and_compute_shares_before_limit(spark, tables):
    rows = [make_incident(1, crm_cd=code) for code in (40, 40, 30, 20, 10, None)]
    rows += at(1, crm_cd=5, area=9) + at(1, year="?", crm_cd=5)
    source = tables(incidents_old=rows, stations=[station(1, 34.0, -118.0, "A")])
    assert sorted(offences.top_offences_per_division_year(spark, source).collect()) == [
        ("A", 2020, 1, 40, 2, 0.4),
        ("A", 2020, 2, 10, 1, 0.2),
        ("A", 2020, 3, 20, 1, 0.2),
    ]


def test_grid_neighbours_include_diagonals_but_do_not_cross_antimeridian(spark, tables):
    rows = at(-0.005, 1, lon=1.005) + at(0.005, 2, lon=1.015) + at(0.025, 3, lon=1.015)
    rows += at(5.005, lon=179.995) + at(5.005, lon=-179.995) + at(0.0, 9, lon=0.0)
    result_df = hotspots.grid_hotspots_per_year(spark, tables(incidents_old=rows), n=4)
    assert sorted(result_df.drop("year").collect()) == [
        (1, 2, 101, 3, 3),
        (2, 0, 101, 2, 3),
        (3, -1, 100, 1, 3),
        (4, 500, -18000, 1, 1),
    ]


def test_repeat_locations_count_distinct_records_and_compute_shares_before_limit(
    spark, tables
):
    rows = (
        at(3, dr_no=1) + at(3, dr_no=2) + at(2, 9) + at(1) + at(1, area=None) + at(99)
    )
    result_df = hotspots.top_repeat_locations(spark, tables(incidents_old=rows), n=2)
    assert sorted(result_df.collect()) == [
        (1, 1, 3.0, -118.0, 2, 0.5),
        (1, 2, 1.0, -118.0, 1, 0.75),
    ]


def test_emerging_hotspots_ignore_uniform_growth_and_detect_small_new_cell(
    spark, tables
):
    rng = random.Random(0)
    cell_years = (
        (cell, rng.choice([2015] * 5 + [2023]))
        for cell in range(1500)
        for _ in range(40)
    )
    background = [at(10 + cell / 50, year=year)[0] for cell, year in cell_years]
    assert (
        hotspots.emerging_hotspots(spark, tables(incidents_old=background)).collect()
        == []
    )
    injected = at(5, 25, 2023) + [make_incident(1, lat=5.0, date_occ="1/8/23")] * 200
    (hotspot,) = hotspots.emerging_hotspots(
        spark, tables(incidents_old=background + injected)
    ).collect()
    assert hotspot[:4] == (500, -11800, 25, 25) and hotspot.p_value < 1e-15


def test_binomial_tail_matches_exact_probabilities(spark):
    def compute_exact_tail(k, n):
        return sum(math.comb(n, m) * 3 ** (n - m) for m in range(k, n + 1)) / 4**n

    counts = [(0, 5), (1, 1), (5, 5), (30, 100), (1, 1000), (240, 1000), (400, 1000)]
    result_df = from_rows(spark, counts, "k bigint, n bigint").select(
        binomial_tail("k", "n", 0.25)
    )
    expected = [compute_exact_tail(k, n) for k, n in counts]
    assert [p for (p,) in result_df.collect()] == pytest.approx(
        expected, rel=1e-10, abs=0
    )


def test_filter_significant_keeps_all_p_values_up_to_largest_significant(spark):
    p_values_df = from_rows(
        spark, [(0.02,), (0.03,), (0.03,), (0.045,), (0.9,)], "p_value double"
    )
    assert sorted(filter_significant(p_values_df, 0.05).collect()) == [
        (0.02,),
        (0.03,),
        (0.03,),
    ]
