"""Run the join-based analyses with explicit join methods so the methods can be compared.

The best method depends on the cluster and table sizes, but every method returns the same rows.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import is_gun
from beatbook.functions.points import POINT_COLUMNS, is_usable
from beatbook.operators.aggregates import count_as
from beatbook.operators.joins import check_join_method, resolve_join_method
from beatbook.operators.reshape import from_rows
from beatbook.plans.descent import descent_in_both_bands
from beatbook.plans.station_distance import (
    busiest_first,
    mean_distance_by_division,
    with_station_distance,
)
from beatbook.plans.zip_codes import coordinate_join_all_matches
from beatbook.sources.tables import Source, read_incidents, read_table

# The nested loop join is excluded because its cost is the product of the two table sizes.
COMPARED_METHODS = ("default", "broadcast", "merge", "shuffle_hash", "repartition")

_EXPLAIN_SCHEMA = "method string, partition_count int, pair_count bigint, distance_sum double, plan_text string"


def table_checksum() -> Column:
    """Return the sum of row hashes, used to detect changed, missing or duplicated rows."""
    row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(28, 0)")
    return F.zeroifnull(F.sum(row_hash)).alias("checksum")


def compare_join_methods(
    spark: SparkSession,
    source: Source,
    methods: Sequence[str] = COMPARED_METHODS,
    partitions: int | None = None,
) -> DataFrame:
    """Join incidents to the geocode table with each method and return row counts and checksums.

    ``method`` is the join method actually used. It differs from ``requested`` when the geocode
    table is too large to broadcast.
    """
    geocode = read_table(spark, source, "geocode")

    def summarize_join(requested_method: str) -> DataFrame:
        method = resolve_join_method(geocode, requested_method)
        return coordinate_join_all_matches(spark, source, method, partitions).agg(
            F.lit(requested_method).alias("requested"),
            F.lit(method).alias("method"),
            count_as("row_count"),
            table_checksum(),
        )

    return reduce(DataFrame.union, map(summarize_join, methods))


def explain_station_join(
    spark: SparkSession,
    source: Source,
    methods: Sequence[str] = ("default", "broadcast", "repartition"),
    partitions: Sequence[int] = (4, 16),
) -> DataFrame:
    """Run :func:`station_join_run` once per method, or per partition count for ``repartition``."""
    runs = [
        station_join_run(spark, source, method, partition_count)
        for method in methods
        for partition_count in (
            partitions if method == "repartition" else partitions[:1]
        )
    ]
    return reduce(DataFrame.union, runs)


def station_join_run(
    spark: SparkSession,
    source: Source,
    method: str = "repartition",
    partitions: int = 4,
) -> DataFrame:
    """Join gun incidents to their stations and return the totals with the executed physical plan.

    ``partitions`` applies only to the ``repartition`` method and affects only this join.
    """
    check_join_method(method)
    partition_count = partitions if method == "repartition" else None
    gun_incidents = (
        read_incidents(spark, source)
        .filter(is_gun() & is_usable())
        .select("area", *POINT_COLUMNS)
    )
    joined = with_station_distance(
        gun_incidents, read_table(spark, source, "stations"), method, partition_count
    )
    totals = joined.agg(F.count("*"), F.zeroifnull(F.sum("distance_km")))
    (totals_row,) = totals.collect()
    plan = totals._jdf.queryExecution().executedPlan().toString()
    return from_rows(
        spark, [(method, partition_count, *totals_row, plan)], _EXPLAIN_SCHEMA
    )


def descent_by_broadcast_join(spark: SparkSession, source: Source) -> DataFrame:
    """Count victims by descent in both income bands, with a broadcast hash join.

    Only the bands' small set of ZIP codes is explicitly broadcast. The number of points in those
    ZIP codes grows with the data, so Spark chooses the method for that join.
    """
    return descent_in_both_bands(spark, source, "default")


def descent_by_merge_join(spark: SparkSession, source: Source) -> DataFrame:
    """Count victims by descent in both income bands, with a sort-merge join."""
    return descent_in_both_bands(spark, source, "merge")


def descent_by_shuffled_hash_join(spark: SparkSession, source: Source) -> DataFrame:
    """Count victims by descent in both income bands, with a shuffled hash join."""
    return descent_in_both_bands(spark, source, "shuffle_hash")


def _division_distance_report(
    spark: SparkSession, source: Source, method: str, partitions: int | None = None
) -> DataFrame:
    incidents = read_incidents(spark, source)
    stations = read_table(spark, source, "stations")
    return busiest_first(
        mean_distance_by_division(incidents, stations, method, partitions)
    )


def distances_by_broadcast_join(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each division's mean station distance over all incidents, with a broadcast join.

    Broadcasting the stations avoids shuffling the incidents.
    """
    return _division_distance_report(spark, source, "broadcast")


def distances_by_repartition_join(
    spark: SparkSession, source: Source, partitions: int | None = None
) -> DataFrame:
    """Compute each division's mean station distance over all incidents, with a repartition join.

    Both sides are partitioned by the join key.
    """
    return _division_distance_report(spark, source, "repartition", partitions)
