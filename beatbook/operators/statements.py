"""Execution of user-supplied SQL against named DataFrames."""

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    statements: str | Mapping[str, str],
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run one SQL statement, or several named ones in order, and return the last result.

    Reference a table or an earlier statement's result as ``{name}``, and a parameter as ``:name``.
    Escape literal braces by doubling them. The statements form a single lazy plan and leave no
    temporary views in the session.
    """
    steps = {"result": statements} if isinstance(statements, str) else statements
    if not steps:
        raise ValueError("There is no statement to run")
    relations = dict(tables)
    for name, query in steps.items():
        referenced = {
            table_name: df
            for table_name, df in relations.items()
            if f"{{{table_name}}}" in query
        }
        relations[name] = spark.sql(
            query, args=dict(parameters or {}) or None, **referenced
        )
    return relations[name]
