"""Incremental processing of incident updates: inserts, revisions and withdrawals.

Updates can be late, out of order or duplicated. For each record, the update with the latest
``revised_at`` is kept, with ties broken by the highest ``update_id``. That update is always stored
(as a tombstone for withdrawals), so results do not depend on update order or batching.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.operators.aggregates import count_as, latest_per_key, sum_of
from beatbook.operators.joins import join_with
from beatbook.operators.periods import state_periods
from beatbook.plans.months import rank_top_months, monthly_counts, year_and_month
from beatbook.sources import filesystem, scratch
from beatbook.sources.buckets import BucketedTable
from beatbook.sources.tables import Source, read_table
from beatbook.sources.versions import VersionedTable

UPDATE_ORDER_COLUMNS = ("revised_at", "update_id")


def record_bucket_key() -> Column:
    """Return a bucket key that groups consecutive record numbers.

    Consecutive records were filed together and tend to be updated together.
    """
    return F.shiftright("dr_no", 10)


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each record."""
    return latest_per_key(updates, ["dr_no"], UPDATE_ORDER_COLUMNS)


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Replace all rows of each updated record with its latest update, including withdrawals.

    ``current`` is a shard or a previous result of this function. The result has the update schema,
    with null update metadata for rows that were never updated.
    """
    combined = updates.unionByName(current, allowMissingColumns=True)
    latest_updates = get_latest_updates(combined.filter("update_id IS NOT NULL"))
    unchanged = join_with(
        combined.filter("update_id IS NULL"),
        updates.select("dr_no").distinct(),
        ["dr_no"],
        how="left_anti",
    )
    return latest_updates.unionByName(unchanged)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the non-withdrawn records from the table written by :func:`upsert_incident_updates`."""
    stored = VersionedTable(spark, path).read(schemas.to_ddl(schemas.UPDATES))
    return stored.filter("withdrawn IS NOT TRUE").select(
        *schemas.INCIDENTS, "update_id"
    )


def upsert_incident_updates(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Upsert the updates into the target table, initialising it from the newer shard if empty."""
    table = VersionedTable(spark, scratch.resolve_output_path(spark, target))
    if table.is_empty():
        current = read_table(spark, source, "incidents_new")
    else:
        current = table.read(schemas.to_ddl(schemas.UPDATES))
    table.publish(merge_updates(current, read_table(spark, source, "incident_updates")))
    return read_merged(spark, table.path).select(
        "dr_no",
        "date_occ",
        "area",
        "weapon_used_cd",
        "status_cd",
        "lat",
        "lon",
        "update_id",
    )


class IncrementalMonthlyCounts:
    """Monthly incident counts, maintained incrementally without rescanning the shards.

    A narrow state table (the ledger) has one row per mutable record, listing the months it is
    counted in. A newer update retracts the record's previous counts and adds its own. Each batch
    reads and rewrites only the affected buckets, and commits them together with the new counts.
    """

    _COUNTS = "year int, month int, crime_total bigint"
    _LEDGER = (
        "dr_no bigint, revised_at timestamp_ntz, update_id bigint,"
        f" months array<struct<{_COUNTS}>>"
    )

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self._ledger = BucketedTable(
            spark, path, self._LEDGER, record_bucket_key(), buckets
        )

    def exist(self) -> bool:
        """Return whether the counts have been initialised."""
        return not self._ledger.versions.is_empty()

    def initialise(self, immutable_shard: DataFrame, mutable_shard: DataFrame) -> None:
        """Compute initial counts from both shards. Only ``mutable_shard`` can receive updates."""
        if self.exist():
            raise FileExistsError(self._ledger.versions.path)
        initial_state = (
            mutable_shard.groupBy("dr_no", *year_and_month())
            .agg(count_as("crime_total"))
            .groupBy("dr_no")
            .agg(F.expr("collect_list(struct(year, month, crime_total)) AS months"))
        )
        counts = monthly_counts(immutable_shard.union(mutable_shard))
        with self._ledger.rewriting((), initial_state) as version_dir:
            counts.write.parquet(filesystem.join(version_dir, "counts"))

    def apply(self, updates: DataFrame) -> None:
        """Apply a batch of updates to the counts. This operation is idempotent."""
        crime_total = F.expr("if(withdrawn, 0L, 1L) AS crime_total")
        months = F.array(F.struct(*year_and_month(), crime_total)).alias("months")
        changes = updates.select("dr_no", *UPDATE_ORDER_COLUMNS, months)
        affected_buckets = self._ledger.touched_by(changes)
        old_state = self._ledger.read(affected_buckets)
        with self._ledger.rewriting(
            affected_buckets, get_latest_updates(old_state.union(changes))
        ) as version_dir:
            additions = self._ledger.written_to(version_dir).select(F.inline("months"))
            retractions = old_state.select(F.inline("months")).withColumn(
                "crime_total", -F.col("crime_total")
            )
            (
                self.read()
                .union(retractions)
                .union(additions)
                .groupBy("year", "month")
                .agg(sum_of("crime_total"))
                .filter("crime_total > 0")
                .write.parquet(filesystem.join(version_dir, "counts"))
            )

    def read(self) -> DataFrame:
        """Read the current ``crime_total`` for each ``year`` and ``month``."""
        return self._ledger.versions.read(self._COUNTS, "counts")


def monthly_batches(updates: DataFrame) -> Iterator[DataFrame]:
    """Yield one batch per publication month, using a range filter to allow predicate pushdown."""
    published_at = F.col("published_at")
    month_starts = (
        updates.select(F.trunc(published_at.cast("date"), "month")).distinct().collect()
    )
    for (month_start,) in sorted(month_starts):
        start_ts, end_ts = (
            F.add_months(F.lit(month_start), n).cast("timestamp_ntz") for n in (0, 1)
        )
        yield updates.filter((published_at >= start_ts) & (published_at < end_ts))


def refresh_top_months(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Apply updates to the stored counts in monthly batches, then rank the months."""
    counts = IncrementalMonthlyCounts(spark, scratch.resolve_output_path(spark, target))
    if not counts.exist():
        counts.initialise(
            *(read_table(spark, source, name) for name in schemas.SHARDS.values())
        )
    for batch in monthly_batches(read_table(spark, source, "incident_updates")):
        counts.apply(batch)
    return rank_top_months(counts.read())


def case_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Build each record's status history as contiguous, non-overlapping periods (SCD Type 2).

    A record's updates are deduplicated by ``revised_at``, keeping the highest ``update_id``.
    Withdrawn records have a null status.
    """
    states = read_table(spark, source, "incident_updates").selectExpr(
        "dr_no",
        *UPDATE_ORDER_COLUMNS,
        "withdrawn",
        "if(withdrawn, NULL, status_cd) AS status_cd",
    )
    history = latest_per_key(states, ["dr_no", "revised_at"], ["update_id"])
    periods = state_periods(history, "dr_no", "revised_at", ["withdrawn", "status_cd"])
    return periods.withColumnRenamed("observations", "update_count")


def status_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the count of each state transition and the mean days spent in the prior state."""
    periods = scratch.materialize(case_status_history(spark, source))
    next_periods = periods.selectExpr(
        "dr_no",
        "valid_from AS valid_to",
        "withdrawn AS to_withdrawn",
        "status_cd AS to_status",
    )
    duration_days = F.expr(
        "double(CAST(valid_to - valid_from AS DECIMAL(24, 6))) / (24 * 3600)"
    )
    return (
        periods.withColumnsRenamed(
            {"withdrawn": "from_withdrawn", "status_cd": "from_status"}
        )
        .join(next_periods, ["dr_no", "valid_to"])
        .groupBy("from_withdrawn", "from_status", "to_withdrawn", "to_status")
        .agg(count_as("transition_count"), F.avg(duration_days).alias("mean_days"))
    )
