"""Tests for intermediate streaming output. Final results are covered by the cross-check tests."""

import os
from datetime import date, datetime
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from beatbook.streaming.incident_streams import (
    AreaSlidingCounts,
    GunBursts,
    StreetDayParts,
    TopMonths,
)
from beatbook.streaming.job import LARGE_STATE_SETTINGS
from beatbook.streaming.scheduled import process_new_files
from beatbook.streaming.update_streams import LatestRecords, UpdateLateness
from tests.builders import (
    INCIDENT_HEADER,
    to_csv_line,
    date_text,
    make_incident,
    update,
    write_table,
)


@pytest.fixture
def inbox(tmp_path_factory):
    return tmp_path_factory.mktemp("inbox")


@pytest.fixture
def deliver(inbox):
    """Return a helper that writes an input file, runs a job and returns its sorted result."""
    file_ids = count()

    def run(job, rows, table="incidents_new"):
        write_table(inbox / f"{next(file_ids)}.parquet", table, rows)
        job.start(inbox).awaitTermination()
        return sorted(job.result().collect())

    return run


def crash_after_publishing(job, inbox, monkeypatch):
    """Run a job and fail it after it publishes a micro-batch, before the checkpoint commit."""
    original_publish = job._publish

    def publish_and_fail(batch_df, batch_id):
        original_publish(batch_df, batch_id)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(job, "_publish", publish_and_fail)
        job.start(inbox).awaitTermination()


def test_top_months_drops_outranked_month(spark, tmp_path, inbox, deliver, monkeypatch):
    def make_monthly_incidents(*months):
        return [
            make_incident(1, date_occ=date_text(date(2020, month, 1)))
            for month in months
        ]

    job = TopMonths(spark, tmp_path)
    assert [row.month for row in deliver(job, make_monthly_incidents(1, 2, 3))] == [
        1,
        2,
        3,
    ]
    write_table(inbox / "in_flight.parquet", "incidents_new", make_monthly_incidents(4))
    crash_after_publishing(job, inbox, monkeypatch)
    assert deliver(job, make_monthly_incidents(4)) == [
        (2020, 1, 1, 2),
        (2020, 2, 1, 3),
        (2020, 4, 2, 1),
    ]


def test_replayed_csv_batch_is_counted_once(spark, tmp_path, inbox, monkeypatch):
    street_line = to_csv_line(make_incident(1, premis_desc="STREET", time_occ=600))
    (inbox / "a.csv").write_text(f"{INCIDENT_HEADER}\n{street_line}\n")
    crash_after_publishing(StreetDayParts(spark, tmp_path), inbox, monkeypatch)

    (inbox / "b.csv").write_text(f"{INCIDENT_HEADER}\n{street_line}\n")
    (inbox / "odd_header.csv").write_text(f"{street_line}\n{street_line}\n")
    assert process_new_files(spark, "street_day_parts", inbox, tmp_path).collect() == [
        ("Πρωί", 2)
    ]


def test_late_event_merges_two_bursts(spark, tmp_path, deliver):
    def make_gun_incidents(*days):
        return [
            make_incident(1, date_occ=date_text(date(2020, 3, d)), weapon_used_cd=102)
            for d in days
        ]

    def summarize(bursts):
        return [
            (row.first_day.day, row.last_day.day, row.crime_total) for row in bursts
        ]

    job = GunBursts(spark, tmp_path)
    assert summarize(deliver(job, make_gun_incidents(1, 8, 22, 22, 30))) == [
        (1, 8, 2),
        (22, 22, 2),
    ]
    assert summarize(deliver(job, make_gun_incidents(15))) == [(1, 22, 5)]


def test_unchanged_burst_buckets_are_not_rewritten(
    spark, tmp_path, inbox, deliver, monkeypatch
):
    gun_incidents = [
        make_incident(1, lat=float(lat), weapon_used_cd=102) for lat in range(1, 41)
    ]
    job = GunBursts(spark, tmp_path)
    deliver(job, gun_incidents * 2)
    write_table(inbox / "in_flight.parquet", "incidents_new", gun_incidents[:1])
    crash_after_publishing(job, inbox, monkeypatch)
    job.start(inbox).awaitTermination()
    initial_buckets, updated_buckets = (
        list(v.glob("rows/bucket=*")) for v in sorted(tmp_path.glob("result/v*"))
    )
    assert len(initial_buckets) > 4 and len(updated_buckets) == 1
    assert [row.crime_total for row in sorted(job.result().collect())] == [3] + [2] * 39


def test_late_event_updates_published_windows(
    spark, tmp_path, inbox, deliver, monkeypatch
):
    job = AreaSlidingCounts(spark, tmp_path)
    assert [row.crime_total for row in deliver(job, [make_incident(1)])] == [1] * 7

    late_incident = make_incident(
        2, date_occ=date_text(date(2020, 1, 3)), weapon_used_cd=102
    )
    write_table(inbox / "long_delayed.parquet", "incidents_new", [late_incident])
    os.utime(inbox / "long_delayed.parquet", (1, 1))
    crash_after_publishing(job, inbox, monkeypatch)
    assert [row[2:] for row in deliver(job, [])] == [(1, 1)] * 5 + [(2, 1)] * 2 + [
        (1, 0)
    ] * 5


def test_updates_are_deduplicated_across_batches(spark, tmp_path, deliver):
    late_update = update(
        1, 1, datetime(2024, 3, 1), published_at=datetime(2024, 3, 2, 0, 0, 1)
    )
    job = UpdateLateness(spark, tmp_path)
    for _ in range(2):
        assert deliver(job, [late_update], "incident_updates") == [
            (date(2024, 3, 1), 1, 0, 1, 86_401)
        ]
    # Expect two state stores: one for deduplication by ID and one for the aggregation.
    assert len(list(tmp_path.glob("checkpoint/state/*"))) == 2
    assert all(spark.conf.get(key, None) is None for key in LARGE_STATE_SETTINGS)


def test_withdrawal_is_superseded_only_by_newer_revision(spark, tmp_path, deliver):
    def apply_updates(*batch):
        return {
            row.dr_no: row.withdrawn
            for row in deliver(job, list(batch), "incident_updates")
        }

    job = LatestRecords(spark, tmp_path)
    withdrawal = update(2, 1, datetime(2024, 3, 2), withdrawn=True)
    assert apply_updates(withdrawal, update(5, 7, datetime(2024, 3, 1))) == {
        1: True,
        7: False,
    }
    assert apply_updates(update(9, 1, datetime(2024, 3, 1))) == {1: True, 7: False}
    assert apply_updates(update(3, 1, datetime(2024, 3, 2))) == {1: False, 7: False}
    assert apply_updates(withdrawal) == {1: False, 7: False}
    assert job.stored().count() == 2


def test_replayed_update_batch_writes_no_new_files(spark, tmp_path, inbox, monkeypatch):
    write_table(
        inbox / "a.parquet",
        "incident_updates",
        [update(1, 1, datetime(2024, 3, 1))] * 2,
    )
    crash_after_publishing(LatestRecords(spark, tmp_path), inbox, monkeypatch)
    paths_before_replay = set(tmp_path.glob("result/**/*"))
    assert process_new_files(spark, "latest_records", inbox, tmp_path).count() == 1
    assert set(tmp_path.glob("result/**/*")) == paths_before_replay
