"""Hash-bucketed tables that apply changes by rewriting only the affected buckets.

Each version stores its rewritten buckets and a manifest mapping buckets to their current versions.
"""

import json
from collections.abc import Collection, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.operators.skew import shuffle_partitions
from beatbook.sources import filesystem
from beatbook.sources.versions import VersionedTable

_LAYOUT_FILE = "buckets.json"
_BUCKETS_PER_PARTITION = 2


class BucketedTable:
    """A versioned table bucketed by the hash of ``bucket_key``.

    The number of ``buckets`` is fixed by the first version. By default it is derived from the
    session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        bucket_key: Column,
        buckets: int | None = None,
    ):
        self.versions = VersionedTable(spark, path)
        self._spark = spark
        self._schema = schema
        self._neighbourhood = bucket_key
        self._first_count = buckets or _BUCKETS_PER_PARTITION * shuffle_partitions(
            spark
        )

    def touched_by(self, changes: DataFrame) -> set[int]:
        """Return the IDs of the buckets affected by ``changes``."""
        return {
            bucket for (bucket,) in changes.select(self._bucket()).distinct().collect()
        }

    def read(self, buckets: Collection[int] | None = None) -> DataFrame:
        """Read the current rows of the given buckets, or of all buckets by default."""
        paths = [
            filesystem.join_glob_escaped(
                self.versions.path, version, "rows", f"bucket={bucket}"
            )
            for bucket, version in enumerate(self._holders())
            if version and (buckets is None or bucket in buckets)
        ]
        return self._spark.read.schema(self._schema).parquet(*paths)

    @contextmanager
    def rewriting(
        self, buckets: Collection[int], df: DataFrame, version_number: int | None = None
    ) -> Iterator[str]:
        """Overwrite ``buckets`` with ``df``, along with any other buckets that its rows hash to.

        Yields the new version's directory. Anything written there is committed with the rows.
        """
        manifest = [
            None if i in buckets else version
            for i, version in enumerate(self._holders())
        ]
        with self.versions.new_version(version_number) as version_dir:
            data_path = filesystem.join(version_dir, "rows")
            bucketed = df.withColumn("bucket", self._bucket()).hint(
                "rebalance", "bucket"
            )
            bucketed.write.partitionBy("bucket").parquet(data_path)
            for name in filesystem.list_names(self._spark, data_path):
                manifest[int(name.removeprefix("bucket="))] = version_dir.rpartition(
                    "/"
                )[2]
            manifest_path = filesystem.join(version_dir, _LAYOUT_FILE)
            filesystem.write_text(self._spark, manifest_path, json.dumps(manifest))
            yield version_dir

    def written_to(self, version_dir: str) -> DataFrame:
        """Read the rows that :meth:`rewriting` wrote to ``version_dir``."""
        path = filesystem.join_glob_escaped(version_dir, "rows")
        return self._spark.read.schema(self._schema).parquet(path).drop("bucket")

    def rewrite(
        self, buckets: Collection[int], df: DataFrame, version_number: int | None = None
    ) -> None:
        """Overwrite buckets as in :meth:`rewriting`, without committing any additional files."""
        with self.rewriting(buckets, df, version_number):
            pass

    def _holders(self) -> list[str | None]:
        """Return the manifest: each bucket's version directory name, or None for empty buckets."""
        if self.versions.is_empty():
            return [None] * self._first_count
        (latest_dir,) = self.versions.folders(since=self.versions.next_number() - 1)
        return json.loads(
            filesystem.first_line(
                self._spark, filesystem.join(latest_dir, _LAYOUT_FILE)
            )
        )

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self._neighbourhood), F.lit(len(self._holders())))
