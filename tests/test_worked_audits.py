"""Tests for data quality audits and repairs on small tables, with hand-computed results."""

import math
from datetime import date

import pyarrow.parquet as pq

from beatbook import schemas
from beatbook.plans import addresses, quality
from tests.builders import make_geocode_rows, make_incident, income, station
from tests.comparison import assert_same_rows


def test_quality_checks_count_violations_at_boundary_values(spark, tables):
    rows = [
        make_incident(
            1,
            time_occ=0,
            lat=90.0,
            lon=-180.0,
            vict_descent="Z",
            date_rptd="01/08/2020",
        ),
        make_incident(
            2, time_occ=2359, lat=0.0, date_occ="02/29/2020", date_rptd="02/28/2020"
        ),
        make_incident(
            3, time_occ=1160, lat=0.0, lon=0.0, date_occ="02/29/2021", area=99
        ),
        make_incident(3, time_occ=2400, lat=math.nan, vict_descent="w", area=None),
        make_incident(
            4, time_occ=None, lon=180.1, date_occ=None, date_rptd="01/01/1900"
        ),
    ]
    source = tables(incidents_old=rows, stations=[station(1, 34.0, -118.0)])
    failures = {
        "date": 2,
        "report_order": 1,
        "time": 3,
        "area": 2,
        "descent": 1,
        "null_island": 1,
    }
    failures |= {"coordinates": 2, "repeated_record": 2}
    expected = [("old", rule, 5, count) for rule, count in failures.items()]
    expected += [("new", rule, 0, 0) for rule in failures]
    assert_same_rows(quality.incident_quality_checks(spark, source).collect(), expected)


def test_column_profile_normalizes_zeros_and_nans_but_not_strings(spark, tables):
    lats = [0.0, -0.0, math.nan, math.nan, math.nan, None]
    texts = ["a", "A", "a ", "", "", None]
    source = tables(
        incidents_new=[make_incident(1, lat=x, address=t) for x, t in zip(lats, texts)]
    )
    profile = {
        row[:2]: row[2:]
        for row in quality.incident_column_profile(spark, source).collect()
    }
    assert len(profile) == 2 * 28
    assert profile["new", "lat"] == (6, 1, 2, 3)
    assert profile["new", "address"] == (6, 1, 4, 2)
    assert profile["new", "mocodes"] == (6, 6, 0, 0)
    assert profile["old", "dr_no"] == (0, 0, 0, 0)


def test_shard_overlap_audit_compares_distinct_values_per_record(spark, tables):
    shared = [make_incident(1, area=None, lat=math.nan), make_incident(1, area=2)]
    old = [
        *shared,
        make_incident(2, status_cd="OP"),
        make_incident(2, area=None, status_cd="OP"),
        make_incident(3),
    ]
    new = [*shared, shared[0], make_incident(2, status_cd="op"), make_incident(4)]
    result_df = quality.shard_overlap_audit(
        spark, tables(incidents_old=old, incidents_new=new)
    )
    assert sorted(result_df.collect()) == [(1, 2, 3, ""), (2, 2, 1, "area,status_cd")]


def test_join_coverage_counts_matched_rows_once_per_step(spark, tables):
    rows = [make_incident(1, lat=float(lat)) for lat in range(1, 6)]
    source = tables(
        incidents_old=[*rows, make_incident(2, lat=None, area=None, date_occ="soon")],
        geocode=make_geocode_rows(
            (1, "1"), (1, "9"), (2, "2"), (3, "3"), (4, "n/a"), (None, "1")
        ),
        income=[
            income(1),
            income(1),
            income(1, community="X"),
            income(2, community="los angeles"),
        ],
        stations=[station(1, 34.0, -118.0)],
    )
    assert_same_rows(
        quality.join_coverage_by_year(spark, source).collect(),
        [(2020, 5, 5, 4, 3, 2, 1), (None, 1, 0, 0, 0, 0, 0)],
    )


def test_duplicate_event_requires_distinct_record_ids_with_same_event_key(
    spark, tables
):
    old = [make_incident(n, crm_cd=110) for n in (7, 7, 3)] + [
        make_incident(4, crm_cd=110, time_occ=1)
    ] * 2
    old += [make_incident(n, crm_cd=None) for n in (5, 6)]
    old += [make_incident(n, crm_cd=110, lat=0.0, lon=0.0) for n in (5, 6)]
    source = tables(incidents_old=old, incidents_new=[make_incident(9, crm_cd=110)])
    assert quality.same_event_records(spark, source).collect() == [
        (date(2020, 1, 8), 1200, 34.0, -118.0, 110, 3, 3, 9)
    ]


def test_imputes_coordinates_from_address_mode_over_distinct_records(
    spark, tables, tmp_path
):
    record_lats = [(1, 36.0)] * 5 + [(2, 35.0), (3, 35.0), (4, 34.0), (5, 34.0)]
    with_coords = [
        make_incident(n, lat=lat, address="1 ÉLM ST") for n, lat in record_lats
    ]
    with_coords += [make_incident(6, address=""), make_incident(6, address=None)]
    missing_coords = [make_incident(7, lat=0.0, address=" 1  Élm st")] * 2
    missing_coords += [
        make_incident(8, lat=None, address=text) for text in ("1 élm st", " ", None)
    ]
    source = tables(incidents_old=with_coords, incidents_new=missing_coords)
    result_df = addresses.recover_points_from_address(
        spark, source, str(tmp_path / "out")
    )
    assert_same_rows(
        result_df.collect(),
        [(7, " 1  Élm st", 34.0, -118.0, 2, 0.4)] * 2
        + [(8, text, None, None, 0, None) for text in ("1 élm st", " ", None)],
    )
    output_table = pq.read_table(
        tmp_path / "out", columns=[*schemas.INCIDENTS, "point_source"]
    )
    expected = [row | {"point_source": "record"} for row in with_coords]
    expected += [
        row | {"lat": 34.0, "point_source": "address"} for row in missing_coords[:2]
    ]
    expected += [row | {"point_source": "none"} for row in missing_coords[2:]]
    null_row = dict.fromkeys(schemas.INCIDENTS)
    assert_same_rows(output_table.to_pylist(), [null_row | row for row in expected])
