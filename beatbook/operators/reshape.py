"""Helpers for building and reshaping DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from beatbook.functions.once import evaluate_once

VALUE_COLUMNS = {
    "whole_value": "bigint",
    "real_value": "double",
    "text_value": "string",
}

_VALUE_COLUMN_BY_TYPE = {
    "int": "whole_value",
    "bigint": "whole_value",
    "double": "real_value",
}


def move_to_front(df: DataFrame, *leading_cols: str) -> DataFrame:
    """Move the given columns to the front, preserving the order of the rest."""
    return df.select(
        *leading_cols, *(name for name in df.columns if name not in leading_cols)
    )


def unused_name(name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that is not a case-insensitive prefix of any input column."""
    existing_cols = [column.lower() for df in dfs for column in df.columns]
    while any(column.startswith(name.lower()) for column in existing_cols):
        name += "_"
    return name


def quoted_names(df: DataFrame) -> list[str]:
    """Return backtick-quoted column names, so that names containing dots can be selected."""
    return [f"`{name.replace('`', '``')}`" for name in df.columns]


def with_non_null_columns(df: DataFrame, **columns: Column) -> DataFrame:
    """Add derived columns, evaluating each once, and drop rows where any of them is null."""
    for name, expr in columns.items():
        df = df.withColumn(name, evaluate_once(expr)).filter(f"{name} IS NOT NULL")
    return df


def from_rows(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so that reading it does not start a Python worker."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def from_values(spark: SparkSession, name: str, values: Sequence) -> DataFrame:
    """Create a single-column DataFrame that reports can join to so that every value appears."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(name)
    )


def unpivot_exact(
    df: DataFrame, id_cols: Sequence[str], unpivot_cols: Sequence[str]
) -> DataFrame:
    """Unpivot ``unpivot_cols`` into rows of ``id_cols``, ``column_no`` and the value.

    Each value goes in the :data:`VALUE_COLUMNS` column that matches its type; the others are null.
    This lets numbers be compared numerically, without formatting them as strings.
    """
    dtypes = dict(df.dtypes)
    stack_args = []
    for column_no, name in enumerate(unpivot_cols):
        target_col = _VALUE_COLUMN_BY_TYPE.get(dtypes[name], "text_value")
        stack_args.append(str(column_no))
        stack_args += [
            f"CAST({name if value_col == target_col else 'NULL'} AS {value_type})"
            for value_col, value_type in VALUE_COLUMNS.items()
        ]
    aliases = ", ".join(["column_no", *VALUE_COLUMNS])
    return df.selectExpr(
        *id_cols, f"stack({len(unpivot_cols)}, {', '.join(stack_args)}) AS ({aliases})"
    )
