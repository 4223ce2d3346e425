"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def join(folder: str, *names: str) -> str:
    """Join path components onto a directory path."""
    return "/".join([str(folder).rstrip("/"), *names])


def join_glob_escaped(folder: str, *names: str) -> str:
    """Like :func:`join`, but escape glob characters so Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", join(folder, *names))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def get_mtime_and_size(spark: SparkSession, path: str) -> tuple[int, int] | None:
    """Return a path's modification time and size, or None if it is missing or both are zero."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    status = fs.getFileStatus(hadoop_path)
    mtime_and_size = status.getModificationTime(), (
        status.getLen() if status.isFile() else 0
    )
    return mtime_and_size if any(mtime_and_size) else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, excluding hidden entries and marker files.

    Returns an empty list if the directory does not exist.
    """
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory that is deleted when the application exits."""
    path = join(parent, f"{prefix}-{uuid.uuid4().hex}")
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not exist."""
    fs, source_path = _get_filesystem_and_path(spark, source)
    _, target_path = _get_filesystem_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {source} to {target}")


@contextmanager
def replacing(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a staging directory path that replaces ``target`` if the ``with`` block succeeds.

    Nothing is deleted. Incomplete and superseded directories remain next to the target, prefixed
    with an underscore so that readers skip them.
    """
    parent, _, name = qualify_path(spark, target).rpartition("/")
    attempt_id = uuid.uuid4().hex
    staging_path = join(parent, f"_{name}.unfinished-{attempt_id}")
    yield staging_path
    if exists(spark, target):
        move(spark, target, join(parent, f"_{name}.superseded-{attempt_id}"))
    move(spark, staging_path, target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def first_line(spark: SparkSession, path: str) -> str:
    """Read the first line of a possibly compressed UTF-8 file, or ``""`` if the file is empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    codec_factory = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    codec = codec_factory(fs.getConf()).getCodec(hadoop_path)
    with closing(fs.open(hadoop_path)) as raw_stream:
        decompressed = (
            raw_stream if codec is None else codec.createInputStream(raw_stream)
        )
        stream_reader = getattr(spark._jvm, "java.io.InputStreamReader")(
            decompressed, "UTF-8"
        )
        with closing(
            getattr(spark._jvm, "java.io.BufferedReader")(stream_reader)
        ) as reader:
            return (reader.readLine() or "").removeprefix("\N{BYTE ORDER MARK}")
