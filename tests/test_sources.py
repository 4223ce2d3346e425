"""Tests for file readers and writers. The malformed lines are synthetic test data."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from beatbook import schemas
from beatbook.operators.reshape import from_rows
from beatbook.plans import months
from beatbook.sources import csv_files, filesystem, scratch
from beatbook.sources.csv_files import read_csv, read_data_lines
from beatbook.sources.line_archive import archive_files, restore_files
from beatbook.sources.tables import Input, read_incidents, read_parquet, read_table
from beatbook.sources.versions import VersionedTable
from tests.builders import (
    INCIDENT_HEADER,
    make_archive_rows,
    to_csv_line,
    make_incident,
    write_table,
)
from tests.comparison import get_physical_plan


@pytest.mark.parametrize("few_files, broadcast_headers", [(9, 9), (0, 9), (0, 0)])
def test_read_data_lines_drops_all_header_copies_per_file(
    spark,
    tmp_path,
    configure,
    monkeypatch,
    as_on_a_cluster,
    few_files,
    broadcast_headers,
):
    monkeypatch.setattr(csv_files, "FEW_FILES", few_files)
    monkeypatch.setattr(csv_files, "MAX_BROADCAST_HEADERS", broadcast_headers)
    configure("spark.sql.files.maxPartitionBytes", "8")
    (tmp_path / "a.csv").write_text(
        "\N{BYTE ORDER MARK}A ,B\r\n1,2\r\n \t\r\nA ,B\r\nA,B\r\n1,2"
    )
    (tmp_path / "b [1].csv.gz").write_bytes(gzip.compress(b"A,B\n\nA ,B\nA,B\n3,4\n"))
    (tmp_path / "empty.csv").touch()
    lines = sorted(
        row.line_text for row in read_data_lines(spark, str(tmp_path)).collect()
    )
    assert lines == ["1,2", "1,2", "3,4", "A ,B", "A,B"]


def test_headers_are_read_on_executors_for_many_files(spark, tmp_path, monkeypatch):
    for n in range(2000):
        (tmp_path / f"{n}.csv").write_text(f"h{n}\nh{n + 1}\nh{n}\n")
    monkeypatch.delattr(filesystem, "first_line")
    lines_df = read_data_lines(spark, str(tmp_path))
    # Expect two file scans: one for the data lines and one for the headers.
    assert get_physical_plan(lines_df).count("Location:") == 2
    assert sorted(int(row.line_text[1:]) for row in lines_df.collect()) == list(
        range(1, 2001)
    )


def test_explicit_format_overrides_file_extension(spark, tmp_path):
    (tmp_path / "plain").mkdir()
    (tmp_path / "plain/x.parquet").write_text(
        f"{INCIDENT_HEADER}\n{to_csv_line(make_incident(1))}"
    )
    write_table(tmp_path / "misnamed.csv", "incidents_old", [make_incident(2)])
    inputs = [
        Input(f"{tmp_path}/plain", "csv"),
        Input(f"{tmp_path}/misnamed.csv", "parquet"),
    ]
    source = {"incidents": inputs}
    assert sorted(row.dr_no for row in read_incidents(spark, source).collect()) == [
        1,
        2,
    ]
    assert months.top_months_per_year_sql(spark, source).collect() == [(2020, 1, 2, 1)]
    with pytest.raises(ValueError, match="Unknown format"):
        Input(f"{tmp_path}/plain", "json")


def test_schema_is_inferred_from_all_rows(spark, tmp_path):
    header = 'whole,padded ,huge,"a.b, c",unused,x,X,'
    lines = [
        header,
        "007,1,1,1,,,,",
        '-2, 2,99999999999999999999,"one, ""1""",,,,,surplus',
        "+3",
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    df = read_csv(spark, str(tmp_path))
    assert df.columns == [
        "whole",
        "padded ",
        "huge",
        "a.b, c",
        "unused",
        "x_c5",
        "X_c6",
        "_c7",
    ]
    dtypes = [dtype for _, dtype in df.dtypes]
    assert dtypes[:5] == ["bigint", "double", "double", "string", "string"]
    expected = [(7, 1.0, 1.0, "1"), (-2, 2.0, 1e20, 'one, "1"'), (3, None, None, None)]
    assert [row[:4] for row in df.collect()] == expected


def test_last_row_widens_inferred_types(spark, tmp_path):
    lines = ["a,b,c,d,e", *["1,2,3.5,,4"] * 5000, '" 1",2,3.5.1,7,"+4"']
    (tmp_path / "a.csv").write_text("\n".join(lines))
    dtypes = [dtype for _, dtype in read_csv(spark, str(tmp_path)).dtypes]
    assert dtypes == ["double", "bigint", "string", "bigint", "bigint"]


def test_archive_round_trips_across_part_files_and_input_splits(
    spark, tmp_path, configure
):
    long_lines = [f"{n:01000}" for n in range(60)]
    files = {"a b+%=.csv": ["H", *long_lines, "", "H", " x "], "b.csv": ["only ñ"]}
    rows = [tuple(line.values()) for line in make_archive_rows(files)]
    folder = str(tmp_path / "restored")
    lines_df = from_rows(spark, rows[::-1], schemas.to_ddl(schemas.LINES))

    assert restore_files(lines_df, folder, lines_per_part=5) == sorted(files)
    parts = list(Path(folder, "a b+%=.csv").glob("*/*.txt"))
    assert len(parts) == 13 and all(
        part.read_text().startswith("H\n") for part in parts
    )
    configure("spark.sql.files.maxPartitionBytes", "2000")
    assert sorted(archive_files(spark, folder).collect()) == rows


def test_csv_and_parquet_shards_are_unioned_by_position(spark, tmp_path):
    row = make_incident(1, premis_desc='LOT, "OPEN" ')
    header = INCIDENT_HEADER.replace("AREA,", "AREA ,")
    (tmp_path / "old.csv").write_text(f"{header}\n{to_csv_line(row)}")
    read_csv(spark, str(tmp_path / "old.csv")).write.parquet(str(tmp_path / "new"))

    source = {
        "incidents_old": str(tmp_path / "old.csv"),
        "incidents_new": str(tmp_path / "new"),
    }
    incidents_df = read_incidents(spark, source)
    assert incidents_df.dtypes == list(schemas.INCIDENTS.items())
    assert incidents_df.collect() == [tuple(map(row.get, schemas.INCIDENTS))] * 2


def test_overwritten_file_is_read_with_new_schema(spark, tmp_path):
    path = str(tmp_path / "table.parquet")
    for name in ("first", "second"):
        pq.write_table(pa.table({name: [1]}), path)
        for _ in range(2):
            assert read_parquet(spark, path).first().asDict() == {name: 1}


def test_read_table_raises_on_missing_path_or_schema_mismatch(spark, awkward):
    with pytest.raises(ValueError, match="No path"):
        read_table(spark, {}, "income")
    with pytest.raises(ValueError, match="Expected the columns"):
        read_table(spark, {"income": f"{awkward}/stations.parquet"}, "income")


def test_materialize_raises_if_target_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="already exists"):
        scratch.materialize(spark.range(1), str(tmp_path))


def test_versioned_table_ignores_uncommitted_versions(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert table.read("id bigint").collect() == []
    table.publish(spark.range(1))
    with pytest.raises(InterruptedError), table.new_version() as folder:
        spark.range(5, 6).write.parquet(folder)
        raise InterruptedError
    assert table.read("id bigint").collect() == [(0,)]

    table.publish(spark.range(9, 10))
    assert table.read("id bigint").collect() == [(9,)]
    assert sorted(table.read("id bigint", since=0).collect()) == [(0,), (9,)]


def test_scratch_folder_is_under_configured_checkpoint_folder(spark):
    checkpoint_folder = scratch.get_checkpoint_folder(spark)
    assert checkpoint_folder == (
        spark.conf.get(scratch.CHECKPOINT_SETTING, None) or checkpoint_folder
    )
    assert scratch.create_scratch_folder(spark).startswith(checkpoint_folder)


def test_cluster_requires_configured_checkpoint_folder():
    for master in ("yarn", "local-cluster[2,1,1024]"):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_folder(
                SimpleNamespace(conf={}, sparkContext=context)
            )
