"""Validation of the incident location corrections feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.points import POINT_COLUMNS, is_usable
from beatbook.operators.aggregates import count_as
from beatbook.operators.spatial import with_distance
from beatbook.plans.updates import get_latest_updates
from beatbook.sources.tables import Source, read_table

_OLD_POINT = ("old_lat", "old_lon")


def review_point_corrections(
    spark: SparkSession, source: Source, far_km: float = 100.0
) -> DataFrame:
    """Compute how far each record's latest correction moves it, and classify the correction.

    Returns one row per corrected record and distinct location in the newer shard, with the shard's
    ``row_count``. ``distance_km`` is null unless both points are usable. The ``verdict`` is the
    first match among ``unknown_record``, ``unusable`` (the new point is unusable),
    ``first_point`` (the old point was unusable), ``too_far`` (beyond ``far_km``), ``unmoved`` and
    ``moved``.
    """
    corrections = get_latest_updates(read_table(spark, source, "point_corrections"))
    original_locations = (
        read_table(spark, source, "incidents_new")
        .groupBy("dr_no", "area", *POINT_COLUMNS)
        .agg(count_as("row_count"))
        .toDF("dr_no", "old_area", *_OLD_POINT, "row_count")
    )
    is_known = F.isnotnull("row_count")
    is_new_usable, is_old_usable = (
        is_usable(*point).eqNullSafe(True) for point in (POINT_COLUMNS, _OLD_POINT)
    )
    verdict = (
        F.when(~is_known, "unknown_record")
        .when(~is_new_usable, "unusable")
        .when(~is_old_usable, "first_point")
        .when(F.col("distance_km") > far_km, "too_far")
        .when(F.col("distance_km") == 0, "unmoved")
        .otherwise("moved")
    )
    return with_distance(
        corrections.join(original_locations, "dr_no", "left"), _OLD_POINT, POINT_COLUMNS
    ).select(
        "dr_no",
        "update_id",
        F.zeroifnull("row_count").alias("row_count"),
        "old_area",
        *_OLD_POINT,
        "area",
        *POINT_COLUMNS,
        F.when(is_new_usable & is_old_usable, F.col("distance_km")).alias(
            "distance_km"
        ),
        (is_known & ~F.col("area").eqNullSafe(F.col("old_area"))).alias("changes_area"),
        verdict.alias("verdict"),
    )
