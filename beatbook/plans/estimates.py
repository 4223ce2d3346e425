"""Approximate aggregations with known error, for queries whose exact result needs a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import STREET
from beatbook.functions.dates import GREEK_DAY_PARTS, extract_year
from beatbook.functions.points import is_usable, normalise_signed_zeros
from beatbook.functions.text import normalise_address
from beatbook.operators.aggregates import count_as, frequent_values, sum_of
from beatbook.operators.reshape import from_values, with_non_null_columns
from beatbook.plans.day_parts import day_part_counts
from beatbook.plans.station_distance import with_station_distance
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table

# 2^14 registers give a standard error of 0.8%.
_SKETCH_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
_Z_95 = 1.96


def build_location_sketches(incidents: DataFrame) -> DataFrame:
    """Compute ``crime_total`` and a HyperLogLog ``sketch`` of the points in each area and year."""
    point_hash = F.xxhash64(*normalise_signed_zeros())
    return (
        with_non_null_columns(incidents, year=extract_year())
        .filter(F.col("area").isNotNull() & is_usable())
        .groupBy("area", "year")
        .agg(
            count_as("crime_total"),
            F.hll_sketch_agg(point_hash, _SKETCH_REGISTER_BITS).alias("sketch"),
        )
    )


def estimate_locations(sketches: DataFrame) -> DataFrame:
    """Estimate distinct points per area and year from sketches. Area subtotals have a null year."""
    return sketches.groupingSets([["area", "year"], ["area"]], "area", "year").agg(
        sum_of("crime_total"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_points"),
    )


def approx_distinct_locations(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Materialize a location sketch per area and year, and estimate the distinct point counts."""
    sketches = scratch.materialize(
        build_location_sketches(read_incidents(spark, source)), target
    )
    return estimate_locations(sketches)


def approx_distance_quantiles(
    spark: SparkSession, source: Source, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the distance from incidents to their station, per division."""
    incidents = read_incidents(spark, source).filter(is_usable())
    quantiles = F.percentile_approx(
        "distance_km", [pct / 100 for pct in percentiles], _RANK_ACCURACY
    )
    distance_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "quantiles")
    return (
        with_station_distance(incidents, read_table(spark, source, "stations"))
        .groupBy("division")
        .agg(count_as("crime_total"), quantiles.alias("quantiles"))
        .select("*", F.explode(distance_by_percentile).alias("pct", "distance_km"))
        .select("division", "pct", "crime_total", "distance_km")
    )


def approx_frequent_addresses(
    spark: SparkSession, source: Source, inverse_support: int = 5000
) -> DataFrame:
    """Use a sketch to find addresses with roughly ``1 / inverse_support`` or more of all incidents.

    Case and extra spaces are ignored, and incidents without an address are excluded.
    """
    addresses = read_incidents(spark, source).filter("trim(address) <> ''")
    normalised = addresses.select(normalise_address("address").alias("address"))
    return frequent_values(normalised, "address", inverse_support).toDF(
        "address", "approx_total"
    )


def sampled_day_part_totals(
    spark: SparkSession, source: Source, inverse_fraction: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the street day-part counts from a random sample, with a 95% margin of error."""
    street_incidents = read_incidents(spark, source).filter(
        F.col("premis_desc") == STREET
    )
    sample_counts = day_part_counts(street_incidents.sample(1 / inverse_fraction, seed))
    count = F.coalesce("crime_total", F.lit(0))
    return (
        from_values(spark, "day_part", GREEK_DAY_PARTS)
        .join(sample_counts, "day_part", "left")
        .select(
            "day_part",
            count.alias("sample_count"),
            (count * inverse_fraction).alias("estimated_total"),
            (_Z_95 * F.sqrt(count * inverse_fraction * (inverse_fraction - 1))).alias(
                "margin"
            ),
        )
    )
