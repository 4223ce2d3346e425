"""Tests for the output of ingest, export and update jobs, including interrupted runs."""

import random
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.plans import (
    exports,
    ingest,
    months,
    station_distance,
    updates,
    updates_sql,
)
from beatbook.sources import filesystem
from beatbook.sources.tables import read_incidents, read_table
from tests.builders import (
    INCIDENT_HEADER,
    make_archive_rows,
    to_csv_line,
    make_incident,
    update,
)
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    measure_shuffle_writes,
)


@pytest.fixture
def delivery(tmp_path):
    input_dir = tmp_path / "delivery"
    input_dir.mkdir()
    for n in range(3):
        lines = [INCIDENT_HEADER, *[to_csv_line(make_incident(n))] * (n + 1)]
        (input_dir / f"reports.{n}.csv").write_text("\n".join(lines))
    return str(input_dir)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that runs a job and interrupts its final write, the commit marker."""
    original_write_text = filesystem.write_text

    def fail_on_commit_marker(spark, path, text):
        if path.endswith("_COMMITTED"):
            raise InterruptedError
        original_write_text(spark, path, text)

    def run(job, *args):
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(filesystem, "write_text", fail_on_commit_marker)
            job(*args)

    return run


def test_converted_files_are_readable_by_analysis_queries(spark, delivery, tmp_path):
    file_names = ["reports.0.csv", "reports.2.csv"]
    target = str(tmp_path / "parquet")
    ingest.convert_files(spark, file_names, delivery, target)
    with pytest.raises(FileExistsError):
        ingest.convert_files(spark, file_names, delivery, target)

    source = {
        "incidents_old": f"{target}/reports.parquet",
        "incidents_new": f"{delivery}/*.1.csv",
    }
    assert months.top_months_per_year_sql(spark, source).collect() == [(2020, 1, 6, 1)]


def test_conversion_summary_uses_original_header_names(spark, tmp_path):
    (tmp_path / "odd.csv").write_text("Lat,LAT,,z\n1,2,3,4")
    summary_df = ingest.convert_files(
        spark, ["odd.csv"], str(tmp_path), str(tmp_path / "out")
    )
    assert [row.column_name for row in sorted(summary_df.collect())] == [
        "Lat",
        "LAT",
        "",
        "z",
    ]


def test_mixed_sources_share_schema_and_are_counted_separately(spark, tables):
    gun_incident = make_incident(1, premis_desc="STREET", weapon_used_cd=100)
    padded_line = to_csv_line(
        gun_incident | {"area": " 01\t", "premis_desc": "STREET ", "lat": 0, "lon": 0}
    )
    files = {
        "a": [INCIDENT_HEADER, padded_line, " ", INCIDENT_HEADER],
        "b.txt": ["H", "x,cut short"],
    }
    source = tables(
        incidents_old=[gun_incident, gun_incident],
        incident_lines=make_archive_rows(files),
    )
    assert_same_rows(
        ingest.append_mixed_sources(spark, source).collect(),
        [
            ("old", 1, 2, 1, 2, 2, 2),
            ("delivery", 1, 1, 1, 0, 1, 0),
            ("delivery", None, 1, 0, 0, 0, 0),
        ],
    )


def test_loaded_and_quarantined_rows_match_reported_counts(spark, awkward, tmp_path):
    counts_df = ingest.load_csv_with_quarantine(spark, awkward, str(tmp_path / "out"))
    totals = dict(counts_df.groupBy("outcome").sum("line_count").collect())
    loaded_df = spark.read.parquet(str(tmp_path / "out/loaded"))
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine"))

    assert loaded_df.dtypes == list(schemas.INCIDENTS.items())
    assert loaded_df.count() == totals.pop("loaded")
    assert dict(quarantine_df.groupBy("reason").count().collect()) == totals
    raw_lines_df = read_table(spark, awkward, "incident_lines")
    assert quarantine_df.drop("reason").exceptAll(raw_lines_df).isEmpty()


def test_interrupted_load_resumes_without_duplicates(
    spark, delivery, tmp_path, stop_before_commit
):
    loader = ingest.IncidentFileLoader(spark, str(tmp_path / "table"))
    assert loader.run(delivery, max_files=1) == 1
    stop_before_commit(loader.run, delivery)
    assert loader.finished_files().collect() == [("reports.0.csv",)]
    assert loader.read().count() == 1

    assert loader.run(delivery, files_per_commit=1) == 2
    assert loader.run(delivery) == 0
    counts = dict(loader.read().groupBy("file_name").count().collect())
    assert counts == {"reports.0.csv": 1, "reports.1.csv": 2, "reports.2.csv": 3}


def test_sorted_export_writes_full_rows_in_order_across_files(
    spark, awkward, tmp_path, as_on_a_cluster
):
    exports.incidents_sorted_export(spark, awkward, str(tmp_path / "out"))
    parts = [pq.read_table(path) for path in sorted(tmp_path.glob("out/*.parquet"))]
    row_numbers = [row_no for part in parts for row_no in part["row_no"].to_pylist()]
    assert len(parts) > 1 and row_numbers == list(range(1, len(row_numbers) + 1))
    output_rows = [
        row
        for part in parts
        for row in part.select(list(schemas.INCIDENTS)).to_pylist()
    ]
    assert_same_rows(output_rows, read_incidents(spark, awkward).collect())


def test_unified_table_prunes_by_year_and_requires_replace_to_overwrite(
    spark, tables, tmp_path
):
    target = str(tmp_path / "out")
    exports.unify_shards_by_year(
        spark, tables(incidents_old=[make_incident(1)]), target
    )
    assert "PartitionFilters" in get_physical_plan(
        exports.read_unified(spark, target).filter("year = 2020")
    )

    new_source = tables(incidents_new=[make_incident(2, date_occ=None)])
    with pytest.raises(FileExistsError):
        exports.unify_shards_by_year(spark, new_source, target)
    summary_df = exports.unify_shards_by_year(
        spark, new_source, target, replace=True, compact=True
    )
    assert summary_df.collect() == [(None, "new", 1, 1, 2, 2)]


def test_spark_and_pyarrow_read_only_current_unified_table(
    spark, tables, tmp_path, monkeypatch
):
    def overwrite_table(dr_no, year):
        source = tables(incidents_old=[make_incident(dr_no, date_occ=f"01/01/{year}")])
        exports.unify_shards_by_year(spark, source, str(tmp_path / "out"), replace=True)

    def read_record_ids():
        spark_ids = [
            row.dr_no for row in spark.read.parquet(str(tmp_path / "out")).collect()
        ]
        assert pq.read_table(tmp_path / "out")["dr_no"].to_pylist() == spark_ids
        return spark_ids

    def interrupt(*args):
        raise InterruptedError

    overwrite_table(1, 2019)
    overwrite_table(2, 2020)
    assert read_record_ids() == [2]
    monkeypatch.setattr(filesystem, "move", interrupt)
    with pytest.raises(InterruptedError):
        overwrite_table(3, 2021)
    assert read_record_ids() == [2]
    assert len(list(tmp_path.glob("_out.superseded-*/year=2019"))) == 1


def test_deduplicated_records_match_full_input_rows(spark, awkward, tmp_path):
    exports.dedup_incident_records(spark, awkward, str(tmp_path / "out"))
    deduplicated_df = spark.read.parquet(str(tmp_path / "out")).select(
        *schemas.INCIDENTS, "shard"
    )
    assert deduplicated_df.exceptAll(
        read_incidents(spark, awkward, with_shard=True)
    ).isEmpty()


def test_deduplication_avoids_shuffling_full_rows_for_unique_keys(spark, tables):
    # Use random synthetic payloads so compression doesn't mask the shuffle size.
    payloads = [random.Random(n).randbytes(500).hex() for n in range(2000)]
    rows = [make_incident(n, address=payload) for n, payload in enumerate(payloads)]
    source = tables(incidents_old=rows, incidents_new=rows[:20])
    shuffle_metrics = measure_shuffle_writes(
        spark, lambda: exports.dedup_incident_records(spark, source).collect()
    )
    assert 0 < shuffle_metrics.size < sum(map(len, payloads)) / 10


def test_deduplication_counts_rows_with_unique_duplicate_and_null_keys(
    spark, tables, tmp_path
):
    old_rows = [
        make_incident(1),
        make_incident(2, date_rptd="01/02/2020"),
        make_incident(None),
        *[make_incident(3)] * 50,
    ]
    new_rows = [
        make_incident(2, date_rptd="soon"),
        make_incident(None, status_cd="AR"),
        make_incident(3),
        {"dr_no": 4},
    ]
    source = tables(incidents_old=old_rows, incidents_new=new_rows)
    target = str(tmp_path / "out")
    assert Counter(
        map(tuple, exports.dedup_incident_records(spark, source, target).collect())
    ) == {
        (1, "old", None, None, 1): 1,
        (2, "old", date(2020, 1, 2), None, 2): 1,
        (3, "new", None, None, 51): 1,
        (4, "new", None, None, 1): 1,
        (None, "new", None, "AR", 2): 1,
    }
    output_df = spark.read.parquet(target)
    assert output_df.columns == [*schemas.INCIDENTS, "shard", "report_day", "copies"]
    assert exports.dedup_incident_records(spark, tables()).collect() == []


def test_report_file_contains_returned_lines_in_order(spark, awkward, tmp_path):
    report_df = station_distance.division_distance_report(
        spark, awkward, str(tmp_path / "out")
    )
    report_text = "".join(
        path.read_text("utf-8") for path in sorted(tmp_path.glob("out/*.txt"))
    )
    assert report_text.splitlines() == [
        row.report_line for row in sorted(report_df.collect())
    ]


def test_upsert_is_atomic_and_retains_tombstones(
    spark, tables, tmp_path, stop_before_commit
):
    def upsert(*batch):
        source = tables(
            incidents_new=[make_incident(1), make_incident(2)],
            incident_updates=list(batch),
        )
        return updates.upsert_incident_updates(spark, source, str(tmp_path))

    def read_active_records():
        return set(
            updates.read_merged(spark, str(tmp_path))
            .select("dr_no", "update_id")
            .collect()
        )

    upsert(update(20, 1, datetime(2024, 3, 2), withdrawn=True))
    upsert(update(30, 1, datetime(2024, 3, 1)))
    assert read_active_records() == {(2, None)}
    reinsert_update = update(10, 1, datetime(2024, 3, 3))
    stop_before_commit(upsert, reinsert_update)
    assert read_active_records() == {(2, None)}
    for _ in range(2):
        upsert(reinsert_update)
        assert read_active_records() == {(1, 10), (2, None)}


def test_incremental_counts_handle_out_of_order_and_replayed_batches(
    spark, awkward, tmp_path, stop_before_commit
):
    counts = updates.IncrementalMonthlyCounts(spark, str(tmp_path))
    counts.initialise(
        *(read_table(spark, awkward, name) for name in schemas.SHARDS.values())
    )
    updates_df = read_table(spark, awkward, "incident_updates")
    batches = [updates_df.filter(F.col("update_id") % 3 == n) for n in range(3)]
    stop_before_commit(counts.apply, batches[1])
    for n in (2, 0, 2, 1):
        counts.apply(batches[n])
    ranked_df = months.rank_top_months(counts.read())
    assert_matches_sql(ranked_df, updates_sql.TOP_MONTHS_AFTER_UPDATES, awkward)


def test_update_batch_pushes_down_month_filter_and_rewrites_only_affected_bucket(
    spark, tables, tmp_path
):
    date_update = update(1, 5000, datetime(2024, 3, 31, 23, 59), date_occ="02/01/2020")
    records = [make_incident(5000 * n) for n in range(40)]
    source = tables(incidents_new=records, incident_updates=[date_update])
    (batch_df,) = updates.monthly_batches(read_table(spark, source, "incident_updates"))
    assert (
        "GreaterThanOrEqual(published_at,2024-03-01T00:00), LessThan(pub"
        in get_physical_plan(batch_df)
    )

    counts = updates.IncrementalMonthlyCounts(spark, str(tmp_path))
    counts.initialise(
        *(read_table(spark, source, name) for name in schemas.SHARDS.values())
    )
    counts.apply(batch_df)
    initial_buckets, rewritten_buckets = (
        list(version.glob("rows/bucket=*")) for version in sorted(tmp_path.iterdir())
    )
    assert len(initial_buckets) > 4 and len(rewritten_buckets) == 1
    assert sorted(counts.read().collect()) == [(2020, 1, 39), (2020, 2, 1)]
