"""Working space in the shared folder named by ``spark.checkpoint.dir``.

Whatever a job sets aside goes there, where it outlives the loss of any executor.
"""

import re
import tempfile

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources import filesystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, defaulting to a temporary one in local mode only."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_root = f"file://{tempfile.gettempdir()}"
    sc.setCheckpointDir(filesystem.make_temporary_folder(spark, temp_root, "beatbook"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that exists for the lifetime of the application."""
    return filesystem.make_temporary_folder(
        spark, get_checkpoint_folder(spark), "beatbook"
    )


def resolve_output_path(spark: SparkSession, target: str | None = None) -> str:
    """Return ``target`` if given, otherwise an unused path in a new scratch folder."""
    return (
        str(target)
        if target
        else filesystem.join(create_scratch_folder(spark), "output")
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint to the shared folder to truncate lineage, preserving partitions and their order."""
    sc = df.sparkSession.sparkContext
    folder = get_checkpoint_folder(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


def materialize(df: DataFrame, target: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, to truncate lineage and get size statistics.

    Writes to scratch storage unless ``target`` is given. The target must not already exist.
    """
    spark = df.sparkSession
    path = resolve_output_path(spark, target)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
