"""Versioned Parquet tables, where each write adds a version and nothing is overwritten.

Each write attempt uses its own folder and becomes visible only once its commit marker is written.
If a run fails midway, readers still see the previous version, even on object stores. Concurrent
writers are not supported. The folder's owner is responsible for cleaning up superseded versions.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from beatbook.sources import filesystem

_COMMIT_MARKER = "_COMMITTED"
_VERSION_FOLDER_PATTERN = re.compile(r"v([0-9]+)-[0-9a-f]+")


class VersionedTable:
    """A table stored as a folder of numbered versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def _newest_first(self) -> Iterator[tuple[int, str]]:
        for name in reversed(filesystem.list_names(self.spark, self.path)):
            match = _VERSION_FOLDER_PATTERN.fullmatch(name)
            folder = filesystem.join(self.path, name)
            if match and filesystem.exists(
                self.spark, filesystem.join(folder, _COMMIT_MARKER)
            ):
                yield int(match[1]), folder

    def next_number(self) -> int:
        """Return the next version number, or 0 if no version has been committed."""
        return next((version + 1 for version, _ in self._newest_first()), 0)

    def is_empty(self) -> bool:
        """Return True if no version has been committed yet."""
        return self.next_number() == 0

    def folders(self, since: int = 0) -> list[str]:
        """List the folders of committed versions numbered ``since`` or higher, newest first."""
        folder_by_version = {}
        for version, folder in self._newest_first():
            if version < since:
                break
            folder_by_version.setdefault(version, folder)
        return list(folder_by_version.values())

    @contextmanager
    def new_version(self, version: int | None = None) -> Iterator[str]:
        """Yield the path for a new version, and commit it if the block exits without an error."""
        version = self.next_number() if version is None else version
        folder = filesystem.join(self.path, f"v{version:010d}-{uuid.uuid4().hex}")
        yield folder
        filesystem.write_text(self.spark, filesystem.join(folder, _COMMIT_MARKER), "")

    def publish(self, df: DataFrame, version: int | None = None) -> None:
        """Write and commit a DataFrame as ``version``, which defaults to the next version."""
        with self.new_version(version) as folder:
            df.write.parquet(folder)

    def read(
        self, schema: str, subfolder: str = "", since: int | None = None
    ) -> DataFrame:
        """Read the latest version, or the union of all versions numbered ``since`` or higher.

        ``subfolder`` is relative to each version's folder. A table with no versions reads as empty.
        """
        folders = self.folders(self.next_number() - 1 if since is None else since)
        paths = [filesystem.join_glob_escaped(folder, subfolder) for folder in folders]
        return self.spark.read.schema(schema).parquet(*paths)
