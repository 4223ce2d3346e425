"""Small test cases with hand-computed results, independent of any SQL implementation."""

from datetime import date, datetime

import pytest

from beatbook.plans import (
    descent,
    hotspots,
    months,
    offences,
    station_distance,
    trends,
    updates,
)
from tests.builders import (
    KM_PER_EQUATOR_DEGREE,
    date_text,
    make_incident,
    station,
    update,
)


def test_top_months_breaks_ties_by_earliest_month_and_keeps_null_groups(spark, tables):
    dates = [
        "04/01/2020",
        "03/01/2020",
        "02/01/2020",
        "??/01/2020",
        "13/45/2021",
        "junk",
        None,
    ]
    source = tables(incidents_old=[make_incident(1, date_occ=text) for text in dates])
    assert months.top_months_per_year(spark, source).collect() == [
        (None, None, 2, 1),
        (2020, None, 1, 1),
        (2020, 2, 1, 2),
        (2020, 3, 1, 3),
        (2021, 13, 1, 1),
    ]


def test_lowest_income_rows_are_selected_before_joins(spark, tables):
    amounts = [(1, None), (2, "$5"), (2, "$5"), (3, "$6")]
    income = [
        {
            "zip_code": zip_code,
            "community": "Los Angeles",
            "estimated_median_income": text,
        }
        for zip_code, text in amounts
    ]
    geocode = [
        {"lat": 34.0, "lon": -118.0, "zipcode": text} for text in ("3", "2; 3", None)
    ]
    codes = ["O", "O", "-", None]
    incidents = [
        make_incident(1, date_occ="01/01/2015", vict_descent=code) for code in codes
    ]
    source = tables(
        incidents_old=incidents, incidents_new=incidents, geocode=geocode, income=income
    )
    # ZIP 1 is selected despite having no incidents. ZIP 2 is selected twice, doubling its counts.
    assert descent.descent_in_low_income(spark, source).collect() == [
        ("Other", 4),
        ("Other", 2),
    ]


def test_gun_distance_uses_assigned_station(spark, tables):
    gun_incidents = [
        make_incident(1, weapon_used_cd=100, lat=0.0, lon=lon)
        for lon in (11.0, 13.0, 0.0, None)
    ]
    excluded = [
        make_incident(2, weapon_used_cd=200),
        make_incident(3, weapon_used_cd=199, area=99),
    ]
    source = tables(
        incidents_new=gun_incidents + excluded,
        stations=[station(1, 0.0, 10.0), station(2, 0.0, 13.0)],
    )
    [row] = station_distance.gun_distance_by_division(spark, source).collect()
    assert row == ("DIVISION 1", pytest.approx(2 * KM_PER_EQUATOR_DEGREE, abs=1e-7), 2)
    [report_line] = station_distance.division_distance_report(spark, source).collect()
    assert report_line == (1, "DIVISION 1      \t      222.638982 \t               2")


def test_frequent_itemsets_include_all_subsets(spark, tables):
    rows = [make_incident(1, mocodes="c a  b a")] * 10 + [
        make_incident(2, mocodes="a d")
    ] * 9
    actual = offences.frequent_mo_code_sets(spark, tables(incidents_old=rows)).collect()
    other_itemsets = dict.fromkeys(["b", "c", "a b", "a c", "b c", "a b c"], 10)
    assert {row.codes: row.crime_total for row in actual} == {"a": 19, **other_itemsets}


def test_latest_month_count_is_adjusted_for_reporting_delay(spark, tables):
    def make_reports(occurred_month, reported_month, count):
        dates = [
            date_text(date(2024, month, 1))
            for month in (occurred_month, reported_month)
        ]
        return [make_incident(1, date_occ=dates[0], date_rptd=dates[1])] * count

    source = tables(
        incidents_new=make_reports(1, 1, 3)
        + make_reports(1, 2, 1)
        + make_reports(2, 2, 6)
    )
    assert sorted(trends.expected_final_counts(spark, source).collect()) == [
        (date(2024, 1, 1), 4, 1.0, 4.0),
        (date(2024, 2, 1), 6, 0.75, 8.0),
    ]


def test_emerging_hotspots_exclude_cells_following_citywide_trend(spark, tables):
    def make_cell_rows(lat, baseline_count, recent_count):
        years = [2015] * baseline_count + [2023] * recent_count
        return [make_incident(1, lat=lat, date_occ=f"01/01/{year}") for year in years]

    source = tables(
        incidents_old=make_cell_rows(34.0, 50, 50)
        + make_cell_rows(35.0, 0, 16)
        + make_cell_rows(36.0, 16, 0)
    )
    assert hotspots.emerging_hotspots(spark, source).collect() == [
        (3500, -11800, 16, 16, 8.0, pytest.approx(2**-16))
    ]


def test_status_history_resolves_timestamp_ties_and_deduplicates_updates(spark, tables):
    monday, tuesday, friday = (datetime(2024, 4, day) for day in (1, 2, 5))
    history = [
        (1, monday, "OP"),
        (2, tuesday, "CO"),
        (3, tuesday, "OP"),
        *[(4, friday, "AR")] * 2,
    ]
    source = tables(
        incident_updates=[update(n, 7, ts, status_cd=code) for n, ts, code in history]
    )
    assert sorted(updates.case_status_history(spark, source).collect()) == [
        (7, monday, friday, False, "OP", 2),
        (7, friday, None, False, "AR", 1),
    ]
    assert updates.status_transitions(spark, source).collect() == [
        (False, "OP", False, "AR", 1, 4)
    ]
