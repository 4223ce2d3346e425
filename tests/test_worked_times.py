"""Tests for aggregations by hour, day and month, with hand-computed results."""

from datetime import date, datetime

from beatbook.plans import cases, day_parts, offences, repeats, trends
from tests.builders import date_text, make_incident, station, update
from tests.comparison import assert_same_rows


def make_incidents_on_date(year, month, day=1, count=1, dr_no=1, **overrides):
    return [
        make_incident(dr_no, date_occ=date_text(date(year, month, day)), **overrides)
    ] * count


def test_subtotals_distinguish_data_nulls_from_rollup_nulls(spark, tables):
    rows = [
        make_incident(1, weapon_used_cd=100),
        make_incident(1, time_occ=500, weapon_used_cd=200),
    ]
    rows += [make_incident(2, date_occ=None, area=None, time_occ=None)]
    assert_same_rows(
        day_parts.incident_subtotals(spark, tables(incidents_old=rows)).collect(),
        [
            (0, None, None, None, 3, 1, 2),
            (1, 2020, None, None, 2, 1, 1),
            (2, 2020, 1, None, 2, 1, 1),
            (3, 2020, 1, "Απόγευμα", 1, 1, 1),
            (3, 2020, 1, "Πρωί", 1, 0, 1),
            *((depth, None, None, None, 1, 0, 1) for depth in (1, 2, 3)),
        ],
    )


def test_weekday_hour_profile_zero_fills_missing_hours_per_station(spark, tables):
    monday = make_incidents_on_date(2024, 4, 1, 3, time_occ=0)
    sunday = make_incidents_on_date(2024, 4, 7, time_occ=2359)
    invalid = (
        make_incidents_on_date(2024, 4, time_occ=2400)
        + make_incidents_on_date(2024, 4, time_occ=-1)
        + make_incidents_on_date(2024, 4, area=9)
    )
    stations = [station(1, 34.0, -118.0), station(2, 35.0, -118.0)]
    source = tables(incidents_old=monday + sunday + invalid, stations=stations)
    actual = day_parts.weekday_hour_profile(spark, source).collect()
    assert len({row[:3] for row in actual}) == len(actual) == 2 * 168
    assert {row for row in actual if row.crime_total} == {
        (1, 1, 0, 3, 0.75),
        (1, 7, 23, 1, 0.25),
    }
    assert {(row.prec, row.share) for row in actual if not row.crime_total} == {
        (1, 0),
        (2, None),
    }


def test_day_part_by_premise_buckets_times_at_hour_boundaries(spark, tables):
    times = [459, 500, 1159, 1200, 1659, 1700, 2059, 2100, -1, 9999, None]
    rows = [make_incident(1, time_occ=time, premis_desc="PARK") for time in times]
    rows += [make_incident(1, premis_desc="PARK "), make_incident(1, time_occ=None)]
    assert_same_rows(
        day_parts.day_part_by_premise(spark, tables(incidents_old=rows)).collect(),
        [
            ("PARK", 2, 2, 2, 4, 1, 11),
            ("PARK ", 0, 1, 0, 0, 0, 1),
            (None, 0, 0, 0, 0, 1, 1),
        ],
    )


def test_monthly_change_uses_calendar_offsets_not_row_offsets(spark, tables):
    rows = (
        make_incidents_on_date(2019, 1, 31, 2)
        + make_incidents_on_date(2019, 12, 31)
        + make_incidents_on_date(2020, 1, 1, 3)
        + make_incidents_on_date(2020, 3)
    )
    rows += [
        *make_incidents_on_date(2020, 2, area=None),
        make_incident(1, date_occ="13/01/2020"),
    ]
    assert_same_rows(
        trends.monthly_change_by_area(spark, tables(incidents_old=rows)).collect(),
        [
            (1, date(2019, 1, 1), 2, 0, 0, 2, None),
            (1, date(2019, 12, 1), 1, 0, 0, 3, None),
            (1, date(2020, 1, 1), 3, 1, 2, 3, 0.5),
            (1, date(2020, 3, 1), 1, 0, 0, 4, None),
            (None, date(2020, 2, 1), 1, 0, 0, 1, None),
        ],
    )


def test_daily_spikes_exceed_three_times_trailing_28_day_mean(spark, tables):
    rows = (
        make_incidents_on_date(2020, 3, 1, 28)
        + make_incidents_on_date(2020, 3, 29, 3)
        + make_incidents_on_date(2020, 3, 30, 2)
        + make_incidents_on_date(2021, 1)
    )
    source = tables(
        incidents_old=rows + make_incidents_on_date(2020, 3, 1, 9, area=None)
    )
    assert sorted(trends.daily_spikes_by_area(spark, source).collect()) == [
        (1, date(2020, 3, 1), 28, 0),
        (1, date(2020, 3, 30), 2, 3),
    ]


def test_report_delay_quantiles_use_nearest_rank(spark, tables):
    def make_report(day, code):
        return make_incident(1, crm_cd=code, date_rptd=f"01/{day:02}/2020")

    rows = [
        make_report(8 + delay, 110) for delay in (-1, 0, 1, 2, 3, 4, 5, 6, 7, 8, 20, 99)
    ]
    rows += [make_report(day, None) for day in (8, 9, 13)]
    assert_same_rows(
        offences.report_delay_by_offence(spark, tables(incidents_old=rows)).collect(),
        [(110, 10, 5.6, 4, 8, 20), (None, 3, 2.0, 1, 5, 5)],
    )


def test_repeat_gaps_deduplicate_records_per_point_and_day(spark, tables):
    point_a_rows = (
        make_incidents_on_date(2020, 2, 28, 3)
        + make_incidents_on_date(2020, 2, 28, dr_no=2)
        + make_incidents_on_date(2020, 3, 1)
        + make_incidents_on_date(2020, 3, 3)
    )
    point_b_rows = make_incidents_on_date(
        2020, 1, 1, lat=35.0
    ) + make_incidents_on_date(2020, 1, 3, lat=35.0)
    null_island_rows = make_incidents_on_date(
        2020, 1, 1, lat=0.0, lon=0.0
    ) + make_incidents_on_date(2020, 1, 2, lat=0.0, lon=0.0)
    result_df = repeats.repeat_gaps_at_point(
        spark, tables(incidents_old=point_a_rows + point_b_rows + null_island_rows)
    )
    assert sorted(result_df.collect()) == [(0, 1, 1, 0.25), (2, 3, 2, 1.0)]


def test_expected_final_counts_include_all_reports_and_tolerate_outlier_date(
    spark, tables
):
    def make_reports(year, reported_year, count):
        return make_incidents_on_date(
            year, 1, count=count, date_rptd=reported_year and f"01/20/{reported_year}"
        )

    def compute_totals(rows, **options):
        actual = trends.expected_final_counts(
            spark, tables(incidents_old=rows), **options
        ).collect()
        return [(row.crime_total, row.expected_total) for row in sorted(actual)]

    # A quarter of the first month's incidents were reported five years late.
    rows = (
        make_reports(2015, 2015, 30)
        + make_reports(2015, 2020, 10)
        + make_reports(2020, 2020, 28)
    )
    rows += make_reports(2020, None, 1) + make_reports(2020, 2015, 1)
    assert compute_totals(rows) == [(40, 40), (30, 40)]
    assert compute_totals(rows + make_reports(2020, 2042, 1)) == [(40, 40), (31, 40)]
    assert compute_totals(rows, as_of="2016-06-30") == [(40, 40), (30, 30)]


def test_open_case_backlog_uses_latest_revision_per_day(spark, tables):
    def make_revision(update_id, dr_no, day, hour=0, **overrides):
        return update(update_id, dr_no, datetime(2024, 3, day, hour), **overrides)

    initial_rows = [make_incident(1, status_cd="OP")] * 2 + [
        make_incident(1, status_cd="OP", area=None)
    ]
    initial_rows += [
        make_incident(2, status_cd="OP"),
        make_incident(3, status_cd="op", area=7),
    ]
    updates = [
        *[make_revision(1, 1, 1, status_cd="OP")] * 2,
        make_revision(2, 1, 3, status_cd="OP", withdrawn=True),
        make_revision(4, 1, 9, status_cd="OP", area=2),
        make_revision(3, 1, 9, status_cd="AR"),
        make_revision(6, 4, 3, status_cd="OP", area=8),
        make_revision(5, 4, 3, hour=23, status_cd="CO", area=8),
    ]
    result_df = cases.open_case_backlog(
        spark, tables(incidents_new=initial_rows, incident_updates=updates)
    )
    expected_by_area = {
        1: [(2, 0, 0), (1, 0, 1), (1, 0, 0)],
        2: [(0, 0, 0), (0, 0, 0), (1, 1, 0)],
        None: [(0, 0, 1), (0, 0, 0), (0, 0, 0)],
    }
    days = [date(2024, 3, day) for day in (1, 3, 9)]
    expected = [
        (area, day, *row)
        for area, rows in expected_by_area.items()
        for day, row in zip(days, rows)
    ]
    assert_same_rows(result_df.collect(), expected)
