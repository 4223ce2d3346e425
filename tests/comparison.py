"""Test helpers for comparing job results with DuckDB and inspecting Spark plans and metrics."""

import io
import math
import uuid
from collections.abc import Callable
from contextlib import redirect_stdout
from typing import NamedTuple

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from beatbook import schemas


def duckdb_result(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def duckdb_rows(sql: str, data_dir: str) -> list[tuple]:
    """Run a DuckDB query and return its rows as tuples."""
    return list(
        zip(*(column.to_pylist() for column in duckdb_result(sql, data_dir).columns))
    )


def _flatten(value) -> list:
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return [len(value), *(leaf for item in value for leaf in _flatten(item))]
    return [value]


def _sort_key(row: list) -> tuple:
    """Build a sort key with non-float values first, so rounding errors rarely affect the order."""
    exact = [repr(value) if not isinstance(value, float) else "" for value in row]
    floats = [value for value in row if isinstance(value, float)]
    return exact, [math.inf if math.isnan(value) else value for value in floats]


def _values_match(found, expected) -> bool:
    if isinstance(found, float) and isinstance(expected, float):
        both_nan = math.isnan(found) and math.isnan(expected)
        return both_nan or math.isclose(found, expected, rel_tol=1e-9, abs_tol=1e-10)
    return found == expected


def assert_same_rows(found, expected) -> None:
    """Assert that two collections hold the same rows, ignoring order and rounding errors."""
    found, expected = (
        sorted(map(_flatten, rows), key=_sort_key) for rows in (found, expected)
    )
    for found_row, expected_row in zip(found, expected):
        rows_match = len(found_row) == len(expected_row) and all(
            map(_values_match, found_row, expected_row)
        )
        assert rows_match, f"found {found_row[1:]}, expected {expected_row[1:]}"
    assert len(found) == len(
        expected
    ), f"found {len(found)} rows, expected {len(expected)}"


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, "nested" if pa.types.is_nested(field.type) else str(field.type))
        for field in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    found = result_df.toArrow()
    expected = duckdb_result(sql, data_dir)
    assert _column_types(found) == _column_types(
        expected
    ), f"{_column_types(found)} != {_column_types(expected)}"
    assert_same_rows(found.to_pylist(), expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's formatted physical plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def max_operator_output_rows(collected_df: DataFrame) -> int:
    """Return the largest output row count of any operator in an already collected DataFrame."""

    def iter_row_counts(node):
        metric = node.metrics().get("numOutputRows")
        if metric.isDefined():
            yield metric.get().value()
        if node.nodeName() == "AdaptiveSparkPlan":
            yield from iter_row_counts(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(index))

    return max(iter_row_counts(collected_df._jdf.queryExecution().executedPlan()))


class ShuffleMetrics(NamedTuple):
    """Shuffle write totals: row count and compressed size in bytes."""

    rows: int
    size: int


def measure_shuffle_writes(
    spark: SparkSession, job: Callable[[], object]
) -> ShuffleMetrics:
    """Run `job` and sum the shuffle writes of all its stages, including materialised steps."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        job()
    finally:
        sc.removeJobTag(tag)
    jvm_sc = sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(
        sc.statusTracker().getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(tag)
    )
    stage_ids = {stage_id for info in job_infos for stage_id in info.stageIds}
    attempts = [
        jvm_sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
    return ShuffleMetrics(
        sum(attempt.shuffleWriteRecords() for attempt in attempts),
        sum(attempt.shuffleWriteBytes() for attempt in attempts),
    )
