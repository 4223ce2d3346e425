"""Test validation of corrections and new reports against hand-calculated results."""

from datetime import datetime
from math import log2

import pytest

from beatbook.models.intake import intake_mismatch_scores
from beatbook.plans.corrections import review_point_corrections
from tests.builders import KM_PER_EQUATOR_DEGREE, make_incident
from tests.comparison import assert_same_rows


def make_correction(update_id, dr_no, lon, day=1, area=1):
    metadata = {"update_id": update_id, "revised_at": datetime(2024, 3, day)}
    return {**metadata, "dr_no": dr_no, "area": area, "lat": 0.0, "lon": lon}


def test_latest_correction_per_record_is_classified(spark, tables):
    existing = [
        (1, 10.0),
        (1, 10.0),
        (1, 10.5),
        (2, 179.9),
        (3, 10.0),
        (4, 10.0),
        (5, 0.0),
        (6, 10.0),
    ]
    corrections = [
        *[make_correction(2, 1, 10.5, day=2)] * 2,
        make_correction(1, 1, 50.0, day=2),
        make_correction(3, 1, 60.0),
        make_correction(4, 2, -179.9, area=None),
        make_correction(5, 3, 12.0, area=2),
        make_correction(6, 4, None),
        make_correction(7, 5, 10.0),
        make_correction(8, 6, 0.0),
        make_correction(9, 7, 10.0),
    ]
    incidents = [
        make_incident(dr_no, lat=0.0, lon=lon) for dr_no, lon in [*existing, (8, 10.0)]
    ]
    source = tables(incidents_new=incidents, point_corrections=corrections)
    result = review_point_corrections(spark, source)
    assert_same_rows(
        result.select(
            "dr_no", "row_count", "distance_km", "changes_area", "verdict"
        ).collect(),
        [
            (1, 2, 0.5 * KM_PER_EQUATOR_DEGREE, False, "moved"),
            (1, 1, 0.0, False, "unmoved"),
            (2, 1, 0.2 * KM_PER_EQUATOR_DEGREE, True, "moved"),
            (3, 1, 2 * KM_PER_EQUATOR_DEGREE, True, "too_far"),
            (4, 1, None, False, "unusable"),
            (5, 1, None, False, "first_point"),
            (6, 1, None, False, "unusable"),
            (7, 0, None, False, "unknown_record"),
        ],
    )


def test_values_typical_of_another_offence_score_high_but_unseen_values_do_not(
    spark, tables
):
    fraud = {"crm_cd": 110, "premis_cd": 1, "time_occ": 1400, "mocodes": "01"}
    robbery = {"premis_cd": 2, "time_occ": 300, "mocodes": "02", "weapon_used_cd": 102}
    intake = [
        *[make_incident(1, **fraud)] * 2,
        make_incident(2, **fraud | robbery),
        make_incident(3, **fraud | {"premis_cd": 77, "mocodes": None}),
        make_incident(4, **fraud | {"mocodes": "01 02"}),
        make_incident(5, crm_cd=None, **robbery),
    ]
    existing = [make_incident(0, **fraud), make_incident(0, crm_cd=220, **robbery)] * 30
    result = intake_mismatch_scores(
        spark, tables(incidents_old=existing, incidents_intake=intake)
    )
    # Each value occurs in half of all incidents. Its smoothed frequency within an offence is
    # (30 + 5) / (30 + 10) for a match and (0 + 5) / (30 + 10) for a mismatch.
    match_score = log2(0.5 / (35 / 40))
    mismatch_score = log2(0.5 / (5 / 40))
    assert_same_rows(
        result.select("dr_no", "row_count", "score").collect(),
        [
            (1, 2, 4 * match_score),
            (2, 1, 4 * mismatch_score),
            (3, 1, 2 * match_score),
            (4, 1, 3.5 * match_score + 0.5 * mismatch_score),
            (5, 1, 0.0),
        ],
    )


@pytest.mark.parametrize("job", [review_point_corrections, intake_mismatch_scores])
def test_empty_input_returns_no_rows(spark, tables, job):
    assert job(spark, tables()).collect() == []
