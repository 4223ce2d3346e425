"""Read input tables by name.

A job's *source* is either a folder that contains each table as ``NAME.parquet``, or a mapping from
table names to paths. In a mapping, a single ``incidents`` entry can replace the individual shards.

Use an :class:`Input` to set a path's format explicitly. Otherwise, paths ending in ``.csv``, with
an optional compression suffix, are read as CSV and all others as Parquet. Columns are matched by
position, not by name.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from beatbook import schemas
from beatbook.sources import filesystem
from beatbook.sources.csv_files import read_csv

FORMATS = ("csv", "parquet")
ALL_INCIDENTS = "incidents"

_CSV_PATH_PATTERN = re.compile(r"\.csv(\.(gz|bz2|zst))?/?$", re.IGNORECASE)

_schema_cache: dict[str, tuple[tuple | None, StructType]] = {}


@dataclass(frozen=True)
class Input:
    """A file, folder or glob pattern and its format, which must be one of :data:`FORMATS`."""

    path: str
    format: str

    def __post_init__(self):
        if self.format not in FORMATS:
            raise ValueError(
                f"Unknown format {self.format!r}; choose from {', '.join(FORMATS)}"
            )

    @classmethod
    def of(cls, path: "str | Input") -> "Input":
        """Return an ``Input`` unchanged, or wrap a path, inferring its format from the extension."""
        if isinstance(path, cls):
            return path
        return cls(
            str(path), "csv" if _CSV_PATH_PATTERN.search(str(path)) else "parquet"
        )


Source = str | Mapping[str, str | Input | Sequence[str | Input]]


def resolve_table_inputs(source: Source, name: str) -> list[Input]:
    """Resolve a table name to its input paths and formats."""
    if not isinstance(source, Mapping):
        return [Input(filesystem.join(source, f"{name}.parquet"), "parquet")]
    if name not in source:
        raise ValueError(f"No path was given for the table {name!r}")
    is_path_list = isinstance(source[name], Sequence) and not isinstance(
        source[name], str
    )
    return [
        Input.of(path) for path in (source[name] if is_path_list else [source[name]])
    ]


def resolve_table_paths(source: Source, name: str) -> list[str]:
    """Resolve a table name to its input paths."""
    return [table_input.path for table_input in resolve_table_inputs(source, name)]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder.

    Schema inference triggers a Spark job, so the schema is cached until the mtime or size changes.
    """
    file_stats = filesystem.get_mtime_and_size(spark, path)
    cached_stats, schema = _schema_cache.get(path, (None, None))
    if file_stats and file_stats == cached_stats:
        return spark.read.schema(schema).parquet(path)
    df = spark.read.parquet(path)
    _schema_cache[path] = (file_stats, df.schema)
    return df


def conform_to_schema(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Rename and cast columns by position to match the declared schema."""
    if df.dtypes == list(columns.items()):
        return df
    if len(df.columns) != len(columns):
        raise ValueError(
            f"Expected the columns {list(columns)}, but found {df.columns}"
        )
    casts = [
        f"try_cast({name} AS {data_type}) AS {name}"
        for name, data_type in columns.items()
    ]
    return df.toDF(*columns).selectExpr(*casts)


def read_inputs(
    spark: SparkSession, inputs: Sequence[Input], columns: Mapping[str, str]
) -> DataFrame:
    """Read CSV and Parquet inputs with the given schema and union them by position."""
    csv_paths = [
        table_input.path for table_input in inputs if table_input.format == "csv"
    ]
    dfs = [
        conform_to_schema(read_parquet(spark, str(table_input.path)), columns)
        for table_input in inputs
        if table_input.format == "parquet"
    ]
    if csv_paths or not dfs:
        dfs.append(read_csv(spark, csv_paths, columns))
    return reduce(DataFrame.union, dfs)


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read one of the tables in :data:`beatbook.schemas.TABLES` with its declared schema.

    Unsharded incidents are all treated as part of the old shard.
    """
    if isinstance(source, Mapping) and ALL_INCIDENTS in source:
        source = {"incidents_old": source[ALL_INCIDENTS], "incidents_new": [], **source}
    return read_inputs(spark, resolve_table_inputs(source, name), schemas.TABLES[name])


def read_incidents(
    spark: SparkSession, source: Source, with_shard: bool = False
) -> DataFrame:
    """Union both period shards without deduplicating, optionally adding a ``shard`` column."""
    shards = {
        shard: read_table(spark, source, name) for shard, name in schemas.SHARDS.items()
    }
    if with_shard:
        shards = {
            shard: df.withColumn("shard", F.lit(shard)) for shard, df in shards.items()
        }
    return reduce(DataFrame.union, shards.values())
