"""Base classes for streaming jobs, each with a folder for its checkpoint and published results."""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from beatbook import schemas
from beatbook.operators.skew import shuffle_partitions
from beatbook.session import temporary_settings
from beatbook.sources import filesystem
from beatbook.sources.buckets import BucketedTable
from beatbook.sources.versions import VersionedTable

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# For a few hundred aggregates: each shuffle partition writes a state file per batch, even if empty.
SMALL_STATE_SETTINGS = {_SHUFFLE_PARTITIONS_SETTING: "2"}

# For state that grows with the input: store it off-heap and checkpoint only each batch's changes.
LARGE_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On a local disk, the default checkpoint file manager spawns a shell command for every rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    ),
}


class StreamJob(ABC):
    """Monitors an input folder and publishes its result after each micro-batch of new files.

    A job restarted with the same folder resumes from its checkpoint. Spark then replays any batch
    that was in flight, so publishing must be idempotent. Watermarks are not used, because reports
    can arrive years late and must still be counted.
    """

    input_columns: Mapping[str, str]
    result_schema: str
    output_mode = "complete"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._checkpoint = filesystem.join(folder, "checkpoint")
        self._published = VersionedTable(spark, filesystem.join(folder, "result"))
        self._files_per_batch = 0

    def start(
        self,
        input_path: str,
        interval: str | None = None,
        files_per_batch: int = 10_000,
        partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, triggering at an ``interval`` such as ``1 minute``.

        Without an interval, the query processes the available files and stops. The number of state
        ``partitions`` is fixed on the first start and defaults to the session's shuffle partitions.
        """
        self._files_per_batch = files_per_batch
        settings = {
            _SHUFFLE_PARTITIONS_SETTING: str(
                partitions or shuffle_partitions(self.spark)
            ),
            **self.settings,
        }
        if filesystem.qualify_path(self.spark, self._checkpoint).startswith("file:"):
            settings |= _LOCAL_CHECKPOINT_SETTINGS
        # The default maxFileAge would skip files more than a week older than the newest one.
        reader = self.spark.readStream.options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # A streaming query copies the session's settings when it starts.
        with temporary_settings(self.spark, settings):
            return (
                self._transform(self._watch(reader, str(input_path)))
                .writeStream.outputMode(self.output_mode)
                .option("checkpointLocation", self._checkpoint)
                .trigger(**trigger)
                .foreachBatch(self._publish)
                .start()
            )

    def result(self) -> DataFrame:
        """Return the latest published result."""
        return self._published.read(self.result_schema)

    def _watch(self, reader: DataStreamReader, input_path: str) -> DataFrame:
        return reader.schema(schemas.to_ddl(self.input_columns)).parquet(input_path)

    @abstractmethod
    def _transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the job's transformations to the input stream."""

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        self._published.publish(batch_df)


class MergingStreamJob(StreamJob):
    """A streaming job whose result is too large to rewrite in full after every micro-batch.

    The result is bucketed. Each batch is merged into the affected buckets, and the others are
    neither read nor written. Versions are numbered by batch id, so a replayed batch writes nothing.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str, buckets: int | None = None):
        super().__init__(spark, folder)
        self._store = BucketedTable(
            spark,
            self._published.path,
            self.result_schema,
            self._neighbourhood(),
            buckets,
        )

    def stored(self) -> DataFrame:
        """Return all stored rows, one per key."""
        return self._store.read()

    def result(self) -> DataFrame:
        """Return the latest published result."""
        return self.stored()

    @abstractmethod
    def _neighbourhood(self) -> Column:
        """Return the bucket key, which must be equal for any rows that may need to be merged."""

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Merge a union of existing and incoming rows into the rows to store."""

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be evaluated so that Spark commits its state updates.
        batch_df.persist()
        try:
            affected_buckets = self._store.touched_by(batch_df)
            if batch_id >= self._published.next_number():
                merged_df = self._merge(
                    batch_df.unionByName(self._store.read(affected_buckets))
                )
                self._store.rewrite(affected_buckets, merged_df, batch_id)
        finally:
            batch_df.unpersist()
