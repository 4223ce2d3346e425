"""Test result ordering and the physical plan properties that matter at scale."""

import pytest

from beatbook.extracts import summaries
from beatbook.plans import (
    day_parts,
    descent,
    months,
    station_distance,
    station_reach,
    zip_codes,
)
from tests.comparison import get_physical_plan


@pytest.mark.parametrize(
    "job",
    [
        day_parts.street_incidents_by_day_part,
        day_parts.street_incidents_by_day_part_raw,
        descent.descent_in_high_income,
        station_distance.gun_distance_by_division,
        station_distance.gun_distance_by_division_raw,
        summaries.points_by_load,
    ],
)
def test_results_are_sorted_by_count_descending(spark, awkward, job):
    counts = [row[-1] for row in job(spark, awkward).collect()]
    assert len(counts) > 1 and counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    "job",
    [
        months.top_months_per_year,
        months.top_months_per_year_sql,
        summaries.months_by_load,
    ],
)
def test_months_are_sorted_by_year_then_count_descending(spark, awkward, job):
    rows = job(spark, awkward).collect()
    sort_keys = [(row.year is not None, row.year, -row.crime_total) for row in rows]
    assert sort_keys == sorted(sort_keys)


@pytest.mark.parametrize(
    "job, pushed_filter, columns",
    [
        (
            day_parts.street_incidents_by_day_part,
            "EqualTo(premis_desc,STREET)",
            "time_occ:int,premis_desc:string",
        ),
        (
            descent.descent_in_low_income,
            "StringContains(date_occ,2015)",
            "date_occ:string,vict_descent:string,lat:double,lon:double",
        ),
        (
            station_distance.gun_distance_by_division,
            "LessThanOrEqual(weapon_used_cd,199)",
            "area:bigint,weapon_used_cd:int,lat:double,lon:double",
        ),
    ],
)
def test_scan_uses_filter_pushdown_and_column_pruning(
    spark, awkward, job, pushed_filter, columns
):
    plan = get_physical_plan(job(spark, awkward))
    assert pushed_filter in plan and f"ReadSchema: struct<{columns}>" in plan


@pytest.mark.parametrize(
    "job",
    [
        months.top_months_per_year,
        descent.descent_in_both_bands,
        station_distance.incident_station_distances,
        station_reach.assigned_versus_nearest_station,
        station_reach.station_radius_coverage,
        zip_codes.nearest_zip_for_unmatched_points,
    ],
)
def test_plan_has_no_python_udfs_and_only_equi_joins(spark, city, job, as_on_a_cluster):
    plan = get_physical_plan(job(spark, city))
    assert not any(
        operator in plan for operator in ("Python", "Pandas", "Cartesian", "NestedLoop")
    )
