"""Ranking, top-k selection and group totals."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from beatbook.functions.text import ColumnOrName


def rank_within(
    table: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[ColumnOrName],
    output_col: str = "ranking",
) -> DataFrame:
    """Number each group's rows from 1. Use on aggregated tables, as each group runs in one task."""
    return table.withColumn(
        output_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
    )


def top_n_per_group(
    table: DataFrame, group_cols: Sequence[str], order: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their ``ranking``.

    Spark limits each partition to ``n`` rows per group before the shuffle, so groups may be large.
    """
    return rank_within(table, group_cols, order).filter(F.col("ranking") <= n)


def bottom_k(
    table: DataFrame, measure: str, k: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the bottom ``k`` rows by ``measure``, nulls first, with ``ties`` as tie-breakers."""
    return table.orderBy(F.asc_nulls_first(measure), *ties).limit(k)


def top_k(
    table: DataFrame, measure: str, k: int, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows by ``measure``, nulls last, with ``ties`` as tie-breakers."""
    return table.orderBy(F.desc_nulls_last(measure), *ties).limit(k)


def group_total(measure: str, *group_cols: str) -> Column:
    """Return the window sum of ``measure`` over each row's group. Use on aggregated tables."""
    return F.sum(measure).over(Window.partitionBy(*group_cols))
