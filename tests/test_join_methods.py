"""Check that jobs use the requested join strategy or report the fallback they used."""

import inspect
import re

import pytest

from beatbook import cli
from beatbook.operators import joins
from beatbook.operators.reshape import from_rows
from beatbook.plans import join_methods, station_distance
from tests.builders import (
    KM_PER_EQUATOR_DEGREE,
    make_geocode_rows,
    make_incident,
    station,
)
from tests.comparison import get_physical_plan

JOBS_WITH_METHODS = [
    job
    for job in cli.discover_jobs().values()
    if "method" in inspect.signature(job).parameters
]


def find_join_operators(join_key, df):
    """Return the physical operator names of the inner joins whose keys include ``join_key``."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(re.findall(rf"(\w+Join) \[[^\]]*\b{join_key}#.*Inner", plan))


@pytest.mark.parametrize(
    "job, key, operator",
    [
        (join_methods.descent_by_merge_join, "lat", "SortMergeJoin"),
        (join_methods.descent_by_shuffled_hash_join, "lat", "ShuffledHashJoin"),
        (join_methods.distances_by_repartition_join, "area", "ShuffledHashJoin"),
    ],
)
def test_shuffle_join_is_used_even_for_small_tables(spark, awkward, job, key, operator):
    assert find_join_operators(key, job(spark, awkward)) == {operator}


def test_only_fixed_size_tables_are_broadcast(
    spark, city, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(joins, "REPLICATION_LIMIT_BYTES", 5000)
    descent_df = join_methods.descent_by_broadcast_join(spark, city)
    assert find_join_operators("zip_code", descent_df) == {"BroadcastHashJoin"}
    assert find_join_operators("lat", descent_df) == {"SortMergeJoin"}
    distances_df = join_methods.distances_by_broadcast_join(spark, city)
    assert find_join_operators("area", distances_df) == {"BroadcastHashJoin"}


@pytest.mark.parametrize(
    "requested, limit, method, operator",
    [
        ("broadcast", 2**20, "broadcast", "BroadcastHashJoin"),
        ("broadcast", 10, "merge", "SortMergeJoin"),
        ("merge", 2**20, "merge", "SortMergeJoin"),
        ("shuffle_hash", 2**20, "shuffle_hash", "ShuffledHashJoin"),
    ],
)
def test_comparison_reports_executed_join_method(
    spark, awkward, monkeypatch, requested, limit, method, operator
):
    monkeypatch.setattr(joins, "REPLICATION_LIMIT_BYTES", limit)
    comparison_df = join_methods.compare_join_methods(spark, awkward, [requested])
    assert find_join_operators("lat", comparison_df) == {operator}
    assert comparison_df.first()[:2] == (requested, method)


def test_all_join_methods_produce_same_row_count_and_checksum(spark, tables):
    source = tables(
        incidents_old=[make_incident(1)] * 2,
        geocode=make_geocode_rows((34, "1"), (34, None)),
    )
    actual = join_methods.compare_join_methods(spark, source).collect()
    assert len(actual) == 5 and len({row[2:] for row in actual}) == 1
    assert actual[0].row_count == 4 and actual[0].checksum != 0


def test_checksum_detects_modified_or_duplicate_rows(spark):
    row = (1, 2.0, None, "a")
    modified = [
        (2, 2.0, None, "a"),
        (1, 3.0, None, "a"),
        (1, None, 2.0, "a"),
        (1, 2.0, None, "b"),
    ]
    variants = [
        [],
        [row],
        [row] * 2,
        [row] * 4,
        *([modified_row] * 2 for modified_row in modified),
    ]
    schema = "dr_no bigint, lat double, lon double, zipcode string"
    checksum_dfs = [
        from_rows(spark, rows, schema).agg(join_methods.table_checksum())
        for rows in variants
    ]
    assert len({df.first() for df in checksum_dfs}) == len(variants)


def test_explain_reports_join_plan_for_each_run(spark, tables):
    incidents = [make_incident(1, lat=0.0, lon=11.0, weapon_used_cd=102)] * 2 + [
        make_incident(2)
    ]
    source = tables(incidents_old=incidents, stations=[station(1, 0.0, 10.0)])
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    runs = {
        row[:2]: row
        for row in join_methods.explain_station_join(spark, source).collect()
    }
    assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
    expected_totals = 2, pytest.approx(2 * KM_PER_EQUATOR_DEGREE)
    assert [run[2:4] for run in runs.values()] == [expected_totals] * 4
    assert "Join" in runs["default", None].plan_text
    assert "BroadcastHashJoin" in runs["broadcast", None].plan_text
    for num_partitions in (4, 16):
        plan = runs["repartition", num_partitions].plan_text
        assert (
            "ShuffledHashJoin" in plan
            and f", {num_partitions}), REPARTITION_BY_NUM" in plan
        )
    empty_run = join_methods.station_join_run(spark, tables()).first()
    assert (
        empty_run[:4] == ("repartition", 4, 0, 0.0)
        and "ShuffledHashJoin" in empty_run.plan_text
    )


@pytest.mark.parametrize("job", JOBS_WITH_METHODS)
def test_jobs_with_join_method_accept_partition_count(spark, awkward, job):
    parameters = inspect.signature(job).parameters
    assert "partitions" in parameters
    if "source" in parameters and job is not join_methods.station_join_run:
        plan = get_physical_plan(
            job(spark, awkward, method="repartition", partitions=7)
        )
        assert ", 7), REPARTITION_BY_NUM" in plan


def test_report_writing_job_retains_join_in_physical_plan(spark, awkward):
    result_df = station_distance.gun_distance_by_division_raw(spark, awkward, "merge")
    assert "SortMergeJoin" in get_physical_plan(result_df)
