"""Repeat and near-repeat analyses of successive incidents at the same or nearby locations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.codes import is_gun
from beatbook.functions.dates import parse_date
from beatbook.functions.points import POINT_COLUMNS, is_usable
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.joins import join_with
from beatbook.operators.proximity import EVENT_COLUMNS, count_prior_events, label_chains
from beatbook.operators.reshape import with_non_null_columns
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents


def dated_incidents(incidents: DataFrame) -> DataFrame:
    """Return distinct ``(dr_no, lat, lon, day)`` rows that have a valid date and a usable point."""
    valid_incidents = with_non_null_columns(
        incidents.filter(is_usable()), day=parse_date()
    )
    return valid_incidents.select("dr_no", *EVENT_COLUMNS).distinct()


def repeat_gaps_at_point(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the distribution of days between consecutive incidents at the same point.

    Incidents are pre-aggregated by point and day to limit skew, so even a hot key has at most one
    row per day. The running share's unpartitioned window has one row per gap length, so its size
    is also bounded by the date range.
    """
    previous_day = F.lag("day").over(Window.partitionBy(*POINT_COLUMNS).orderBy("day"))
    running_window = Window.orderBy("gap_days")
    total_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gap_count_sum = F.sum("gap_count")
    return (
        dated_incidents(read_incidents(spark, source))
        .groupBy(*EVENT_COLUMNS)
        .agg(count_as("that_day"))
        .withColumn("since_last", F.datediff("day", previous_day))
        .selectExpr(
            *POINT_COLUMNS,
            "stack(2, since_last, 1L, 0, that_day - 1) AS (gap_days, gap_count)",
        )
        .filter("gap_days IS NOT NULL AND gap_count > 0")
        .groupBy("gap_days")
        .agg(sum_of("gap_count"), F.count_distinct(*POINT_COLUMNS).alias("point_count"))
        .withColumn(
            "running_share",
            gap_count_sum.over(running_window) / gap_count_sum.over(total_window),
        )
    )


def near_repeat_gun_incidents(
    spark: SparkSession, source: Source, radius_km: float = 0.5, days: int = 14
) -> DataFrame:
    """For each gun incident, count those within ``radius_km`` in the preceding ``days`` days.

    Also returns the number of days since the most recent of those prior incidents.
    """
    gun_incidents = scratch.materialize(
        dated_incidents(read_incidents(spark, source).filter(is_gun()))
    )
    events = gun_incidents.groupBy(*EVENT_COLUMNS).agg(count_as("incidents"))
    prior_counts = scratch.materialize(
        count_prior_events(events, "incidents", radius_km, days)
    )
    return join_with(gun_incidents, prior_counts, EVENT_COLUMNS, how="left").selectExpr(
        "dr_no",
        "day AS occ_day",
        *POINT_COLUMNS,
        "coalesce(prior_count, 0) AS prior_count",
        "datediff(day, latest_day) AS days_since",
    )


def gun_incident_chains(
    spark: SparkSession, source: Source, radius_km: float = 0.2, days: int = 7
) -> DataFrame:
    """Group gun incidents close in space and time into chains (connected components) of any length.

    Returns one row per chain of at least two records, with the date and point of its first incident.
    """
    gun_incidents = scratch.materialize(
        dated_incidents(read_incidents(spark, source).filter(is_gun()))
    )
    chains = scratch.materialize(
        label_chains(gun_incidents.select(*EVENT_COLUMNS).distinct(), radius_km, days)
    )
    return (
        join_with(gun_incidents, chains, EVENT_COLUMNS)
        .groupBy("chain")
        .agg(
            F.min(F.struct(F.col("day").alias("first_day"), *POINT_COLUMNS)).alias(
                "start"
            ),
            F.max("day").alias("last_day"),
            F.count_distinct("dr_no").alias("record_count"),
            F.count_distinct(*POINT_COLUMNS).alias("point_count"),
        )
        .filter("record_count >= 2")
        .select("start.*", "last_day", "record_count", "point_count")
    )
