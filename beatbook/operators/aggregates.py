"""Aggregations that pre-aggregate each partition before the shuffle to avoid hot key skew."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Median search buckets have a relative width of about 1 / _BUCKET_RESOLUTION.
_BUCKET_RESOLUTION = 2000
# A sketch with n counters has an error of at most 3.5 / n of the total row count.
_COUNTERS_PER_SHARE = 8
_SKETCH_GROUPS = 512


def count_as(name: str) -> Column:
    """Return the group's row count, aliased as ``name``."""
    return F.count("*").alias(name)


def sum_of(measure: str) -> Column:
    """Return the sum of a measure, keeping its column name."""
    return F.sum(measure).alias(measure)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return the last row per key when sorted by ``order``, followed by any extra aggregates.

    Nulls sort first. The remaining columns break ties, so the result is deterministic.
    """
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    agg_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order, *other_cols)).alias("_last"), *extra_aggs
    )
    output_cols = [name if name in keys else f"_last.{name}" for name in df.columns]
    return agg_df.selectExpr(*output_cols, *agg_df.columns[len(keys) + 1 :])


def merged_mean(partial_sum: str, partial_count: str) -> Column:
    """Combine partial sums and counts into a mean that weights every original row equally."""
    return F.try_divide(F.sum(partial_sum), F.sum(partial_count))


def histogram_quantiles(
    histogram_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    fractions: Mapping[str, Fraction],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute exact quantiles and any extra aggregates per group, from one row per group and value.

    A quantile is the value at rank ``ceil(fraction * n)``. Each group's histogram is processed by a
    single task, so this suits measures with bounded cardinality, such as day counts.
    """
    window = Window.partitionBy(*group_cols)
    cumulative_df = histogram_df.withColumns(
        {
            "_so_far": F.sum(weight_col).over(window.orderBy(value_col)),
            "_total": F.sum(weight_col).over(window),
        }
    )
    cumulative_weight = F.col("_so_far")
    total_weight = F.col("_total")
    reached = {
        name: cumulative_weight * fraction.denominator
        >= total_weight * fraction.numerator
        for name, fraction in fractions.items()
    }
    quantiles = [
        F.min(F.when(reached[name], F.col(value_col))).alias(name) for name in fractions
    ]
    return cumulative_df.groupBy(*group_cols).agg(*quantiles, *extra_aggs)


def weighted_median(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    weight_col: str,
    output_col: str,
) -> DataFrame:
    """Compute the exact weighted lower median of a non-negative measure per non-null group.

    To avoid sorting whole groups, a log-scale histogram locates the narrow bucket containing the
    median, and only that bucket's distinct values are sorted.
    """
    bucketed_df = df.withColumn(
        "_bucket", F.floor(F.log1p(value_col) * _BUCKET_RESOLUTION)
    )
    window = Window.partitionBy(*group_cols)
    median_buckets_df = (
        bucketed_df.groupBy(*group_cols, "_bucket")
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn("_total", F.sum("_weight").over(window))
        .withColumn(
            "_below",
            F.sum("_weight").over(window.orderBy("_bucket")) - F.col("_weight"),
        )
        .filter("2 * _below < _total AND _total <= 2 * (_below + _weight)")
        .drop("_weight")
    )
    return (
        bucketed_df.join(median_buckets_df, [*group_cols, "_bucket"])
        .groupBy(*group_cols, "_total", "_below", value_col)
        .agg(F.sum(weight_col).alias("_weight"))
        .withColumn(
            "_so_far",
            F.col("_below") + F.sum("_weight").over(window.orderBy(value_col)),
        )
        .filter("2 * _so_far >= _total")
        .groupBy(*group_cols)
        .agg(F.min(value_col).alias(output_col))
    )


def frequent_values(df: DataFrame, value_col: str, one_in: int) -> DataFrame:
    """Return every value with a frequency of at least ``1 / one_in``, and its estimated ``count``.

    The Misra-Gries sketch never undercounts, and here overcounts by at most half the threshold, so
    some values just below it are returned too. Sketches are merged in two stages so that no single
    task has to merge them all.
    """
    num_counters = _COUNTERS_PER_SHARE * one_in
    return (
        df.withColumn("lot", F.spark_partition_id() % _SKETCH_GROUPS)
        .groupBy("lot")
        .agg(
            F.expr(f"approx_top_k_accumulate({value_col}, {num_counters}) AS sketch"),
            count_as("rows"),
        )
        .groupBy(F.lit("all lots"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
            sum_of("rows"),
        )
        .selectExpr("rows", f"inline(approx_top_k_estimate(sketch, {2 * one_in}))")
        .filter(f"count * {one_in} >= rows")
        .selectExpr(f"item AS {value_col}", "count")
    )
