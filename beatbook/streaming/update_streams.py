"""Streaming jobs over incident updates, which can arrive out of order and with duplicates."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.operators.aggregates import count_as
from beatbook.plans.updates import record_bucket_key, get_latest_updates
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_table
from beatbook.streaming.job import LARGE_STATE_SETTINGS, MergingStreamJob, StreamJob
from beatbook.streaming.replay import replay_table

LATE_AFTER_SECONDS = 86_400


class LatestRecords(MergingStreamJob):
    """Upserts the latest update for each record, keeping all columns.

    Withdrawals are kept as tombstones, so a late-arriving older revision can't restore the record.
    """

    input_columns = schemas.UPDATES
    result_schema = schemas.to_ddl(schemas.UPDATES)

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df

    def _neighbourhood(self) -> Column:
        return record_bucket_key()

    def _merge(self, df: DataFrame) -> DataFrame:
        return get_latest_updates(df)


class UpdateLateness(StreamJob):
    """Counts deduplicated updates, withdrawals and late arrivals per revision date.

    Streaming deduplication happens only after the shuffle, so a stateless map-side deduplication
    runs first. Otherwise a heavily duplicated update would skew the shuffle and overload one task.
    """

    input_columns = schemas.select_columns(
        schemas.UPDATES, "update_id", "revised_at", "published_at", "withdrawn"
    )
    result_schema = (
        "revised_day date, update_count bigint, withdrawal_count bigint, late_count bigint,"
        " max_delay_seconds bigint"
    )
    settings = LARGE_STATE_SETTINGS

    def _transform(self, stream_df: DataFrame) -> DataFrame:
        def deduplicate_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from pa.table(batch).group_by(batch.column_names).aggregate(
                    []
                ).to_batches()

        delay = F.expr(
            "bigint(floor(CAST(published_at - revised_at AS DECIMAL(24, 6))))"
        )
        return (
            stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
            .dropDuplicates(["update_id"])
            .groupBy(F.col("revised_at").cast("date").alias("revised_day"))
            .agg(
                count_as("update_count"),
                F.count_if("withdrawn").alias("withdrawal_count"),
                F.count_if(delay > LATE_AFTER_SECONDS).alias("late_count"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )


def stream_upsert_incident_updates(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the updates as a stream, upserting them into a table of each record's latest state."""
    job = LatestRecords(spark, scratch.create_scratch_folder(spark))
    return replay_table(job, read_table(spark, source, "incident_updates")).select(
        "dr_no", "update_id", "revised_at", "withdrawn", "date_occ", "area", "status_cd"
    )


def stream_update_lateness(spark: SparkSession, source: Source) -> DataFrame:
    """Replay the updates as a stream, deduplicating them and counting late arrivals per day."""
    job = UpdateLateness(spark, scratch.create_scratch_folder(spark))
    return replay_table(job, read_table(spark, source, "incident_updates"))
