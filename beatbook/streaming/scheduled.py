"""Run a streaming job from a scheduler instead of as a long-running query."""

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources.tables import read_table
from beatbook.streaming import incident_streams, update_streams

STREAMS = {
    "top_months": incident_streams.TopMonths,
    "street_day_parts": incident_streams.StreetDayParts,
    "gun_distances": incident_streams.GunDistances,
    "area_sliding_counts": incident_streams.AreaSlidingCounts,
    "gun_bursts": incident_streams.GunBursts,
    "latest_records": update_streams.LatestRecords,
    "update_lateness": update_streams.UpdateLateness,
}


def process_new_files(
    spark: SparkSession,
    stream: str,
    inbox: str,
    folder: str,
    stations: str | None = None,
) -> DataFrame:
    """Run the named stream on the new files in ``inbox`` and return its current result.

    ``folder`` stores the checkpoint and results between runs. ``stations`` is the path to the
    station table, which only ``gun_distances`` needs.
    """
    if stream not in STREAMS:
        raise ValueError(f"Unknown stream {stream!r}; choose from {', '.join(STREAMS)}")
    if (stream == "gun_distances") != (stations is not None):
        raise ValueError(
            "The gun_distances stream, and no other, needs the station table"
        )
    lookups = (
        [read_table(spark, {"stations": stations}, "stations")] if stations else []
    )
    job = STREAMS[stream](spark, folder, *lookups)
    job.start(inbox).awaitTermination()
    return job.result()
