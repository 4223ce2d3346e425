"""Replay stored data through a streaming job to simulate files arriving over time.

The job is restarted for each batch of files and stops once it has caught up, as it would under a
scheduler. Every run after the first therefore resumes from the checkpoint.
"""

import math
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.sources import filesystem, scratch
from beatbook.sources.line_archive import restore_files
from beatbook.streaming.job import StreamJob

NUM_REPLAY_BATCHES = 3


def replay_table(
    job: StreamJob, df: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay a DataFrame through the job and return the final result.

    Rows are assigned to batches round-robin, so many of them arrive late.
    """
    staging_path = scratch.resolve_output_path(job.spark)
    batch_index = F.pmod(F.monotonically_increasing_id(), num_batches).alias("arrival")
    df.select(*job.input_columns, batch_index).write.partitionBy("arrival").parquet(
        staging_path
    )
    return _replay_staged(job, staging_path, num_batches)


def replay_archive(
    job: StreamJob, lines: DataFrame, num_batches: int = NUM_REPLAY_BATCHES
) -> DataFrame:
    """Replay the files in a line archive through the job and return the final result."""
    staging_path = scratch.resolve_output_path(job.spark)
    restore_files(lines, staging_path)
    return _replay_staged(job, staging_path, num_batches)


def _replay_staged(job: StreamJob, staging_path: str, num_batches: int) -> DataFrame:
    input_path = scratch.create_scratch_folder(job.spark)
    staged_names = filesystem.list_names(job.spark, staging_path)
    for names in batched(staged_names, math.ceil(len(staged_names) / num_batches) or 1):
        for name in names:
            filesystem.move(
                job.spark,
                filesystem.join(staging_path, name),
                filesystem.join(input_path, name),
            )
        job.start(
            input_path, partitions=job.spark.sparkContext.defaultParallelism
        ).awaitTermination()
    return job.result()
