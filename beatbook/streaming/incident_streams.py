"""Streaming aggregations over incoming incident files."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from beatbook import schemas
from beatbook.functions.codes import is_gun
from beatbook.functions.dates import parse_date
from beatbook.functions.points import POINT_COLUMNS, is_usable, normalise_signed_zeros
from beatbook.operators.aggregates import count_as, latest_per_key, sum_of
from beatbook.operators.reshape import with_non_null_columns
from beatbook.plans import day_parts, months, station_distance
from beatbook.sources import scratch
from beatbook.sources.csv_files import drop_headers, scan_lines
from beatbook.sources.tables import Source, read_incidents, read_table
from beatbook.streaming.job import SMALL_STATE_SETTINGS, MergingStreamJob, StreamJob
from beatbook.streaming.replay import replay_archive, replay_table

WINDOW_DAYS = 7
BURST_GAP_DAYS = 7


class TopMonths(StreamJob):
    """Ranks each year's top months by incident count. The state is one count per month."""

    input_columns = schemas.select_columns(schemas.INCIDENTS, "date_occ")
    result_schema = "year int, month int, crime_total bigint, ranking int"
    settings = SMALL_STATE_SETTINGS

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return months.monthly_counts(stream_df)

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._published.publish(months.rank_top_months(batch_df))


class StreetDayParts(StreamJob):
    """Counts street incidents per day part from raw CSV files.

    A file is never split across micro-batches, so headers can be detected within each batch. The
    batch's counts are then added to the previously published totals.
    """

    result_schema = "day_part string, crime_total bigint"
    output_mode = "append"

    def _watch(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return scan_lines(reader, input_path)

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < self._published.next_number():
            return
        times = day_parts.parse_times_at_premise(
            drop_headers(batch_df, self._files_per_batch)
        )
        counts = self.result().union(day_parts.day_part_counts(times))
        self._published.publish(
            counts.groupBy("day_part").agg(sum_of("crime_total")), batch_id
        )


class GunDistances(StreamJob):
    """Computes the gun incident count and mean distance to the station for each division.

    The state is one sum per division.
    """

    input_columns = schemas.select_columns(
        schemas.INCIDENTS, "area", "weapon_used_cd", *POINT_COLUMNS
    )
    result_schema = "division string, average_distance double, crime_total bigint"
    settings = SMALL_STATE_SETTINGS

    def __init__(self, spark: SparkSession, folder: str, stations: DataFrame):
        super().__init__(spark, folder)
        self._stations = stations

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        gun_incidents = stream_df.filter(is_gun())
        return station_distance.mean_distance_by_division(
            gun_incidents, self._stations, "default"
        )


class AreaSlidingCounts(MergingStreamJob):
    """Counts incidents and gun incidents per area over seven-day windows that slide by one day.

    A micro-batch contains only the windows it updated. Counts never decrease, so the row with the
    highest count is the latest.
    """

    input_columns = schemas.select_columns(
        schemas.INCIDENTS, "date_occ", "area", "weapon_used_cd"
    )
    result_schema = (
        "area bigint, window_start date, crime_total bigint, gun_total bigint"
    )
    output_mode = "update"

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            with_non_null_columns(stream_df, day=parse_date())
            .withColumn("days_in", F.explode(F.lit(list(range(WINDOW_DAYS)))))
            .groupBy("area", F.date_sub("day", "days_in").alias("window_start"))
            .agg(count_as("crime_total"), F.count_if(is_gun()).alias("gun_total"))
        )

    def _neighbourhood(self) -> Column:
        return F.year("window_start")

    def _merge(self, df: DataFrame) -> DataFrame:
        return latest_per_key(df, ["area", "window_start"], ["crime_total"])


class GunBursts(MergingStreamJob):
    """Detects bursts: sessions of two or more gun incidents at one point, with gaps of up to a week.

    Single-incident sessions are stored too, so a late-arriving report can still merge two sessions.
    The number of sessions per point is bounded by the number of calendar days.
    """

    input_columns = schemas.select_columns(
        schemas.INCIDENTS, "date_occ", "weapon_used_cd", *POINT_COLUMNS
    )
    result_schema = (
        "lat double, lon double, first_day date, last_day date, crime_total bigint"
    )

    def result(self) -> DataFrame:
        """Return the bursts detected so far."""
        return self.stored().filter("crime_total >= 2")

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        gun_incidents = with_non_null_columns(
            stream_df.filter(is_gun() & is_usable()), day=parse_date()
        )
        return gun_incidents.select(*normalise_signed_zeros(), "day").selectExpr(
            *POINT_COLUMNS, "day AS first_day", "day AS last_day", "1L AS crime_total"
        )

    def _neighbourhood(self) -> Column:
        return F.struct(*POINT_COLUMNS)

    def _merge(self, df: DataFrame) -> DataFrame:
        window = Window.partitionBy(*POINT_COLUMNS).orderBy("first_day", "last_day")
        previous_end = F.max("last_day").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            df.groupBy(*POINT_COLUMNS, "first_day", "last_day")
            .agg(sum_of("crime_total"))
            .withColumn(
                "follows_gap", F.date_diff("first_day", previous_end) > BURST_GAP_DAYS
            )
            .withColumn("run", F.count_if("follows_gap").over(window))
            .groupBy(*POINT_COLUMNS, "run")
            .agg(
                F.min("first_day").alias("first_day"),
                F.max("last_day").alias("last_day"),
                sum_of("crime_total"),
            )
            .drop("run")
        )


def stream_top_months_per_year(spark: SparkSession, source: Source) -> DataFrame:
    """Replay both shards as a stream and return each year's top months by incident count."""
    job = TopMonths(spark, scratch.create_scratch_folder(spark))
    return replay_table(job, read_incidents(spark, source)).orderBy("year", "ranking")


def stream_street_day_parts_raw(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the archived CSV files as a stream and return street incident counts per day part."""
    job = StreetDayParts(spark, scratch.create_scratch_folder(spark))
    return day_parts.sort_by_crime_total(
        replay_archive(job, read_table(spark, source, "incident_lines"))
    )


def stream_gun_distance_by_division(spark: SparkSession, source: Source) -> DataFrame:
    """Replay both shards as a stream and return the mean gun incident distance per division."""
    job = GunDistances(
        spark,
        scratch.create_scratch_folder(spark),
        read_table(spark, source, "stations"),
    )
    return station_distance.busiest_first(
        replay_table(job, read_incidents(spark, source))
    )


def stream_area_sliding_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the new shard as a stream and return seven-day sliding window counts per area."""
    job = AreaSlidingCounts(spark, scratch.create_scratch_folder(spark))
    return replay_table(job, read_table(spark, source, "incidents_new"))


def stream_gun_bursts(spark: SparkSession, source: Source) -> DataFrame:
    """Replay both shards as a stream and return the bursts of gun incidents at each point."""
    job = GunBursts(spark, scratch.create_scratch_folder(spark))
    return replay_table(job, read_incidents(spark, source))
