"""Ingest delivered CSV files into Parquet."""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import batched, islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.concurrency import map_concurrently
from beatbook.functions.codes import STREET, is_gun
from beatbook.functions.csv_fields import (
    get_field,
    split_stripped_fields,
    get_stripped_field,
)
from beatbook.functions.dates import parse_date
from beatbook.functions.once import evaluate_once
from beatbook.functions.points import is_usable
from beatbook.functions.text import try_cast_text, is_blank
from beatbook.operators.aggregates import count_as
from beatbook.operators.reshape import from_rows
from beatbook.sources import filesystem, scratch
from beatbook.sources.csv_files import (
    read_header_names,
    parse_with_inferred_schema,
    parse_lines,
    read_data_lines,
    with_fields,
)
from beatbook.sources.line_archive import (
    filter_data_lines,
    top_level_entry_name,
    restore_delivery,
    with_header,
)
from beatbook.sources.tables import (
    Input,
    Source,
    read_inputs,
    read_table,
    resolve_table_inputs,
)
from beatbook.sources.versions import VersionedTable

LOADED = "loaded"

_ARCHIVES = ("incident_lines", "geocode_lines", "income_lines", "station_lines")
_DESCRIPTION_SCHEMA = """dataset string, column_no int, column_name string, kind string,
    row_count bigint, non_null_count bigint"""
_KIND_BY_TYPE = {"bigint": "integer", "double": "double", "string": "string"}
_INCIDENT_STRING_SCHEMA = dict.fromkeys(schemas.INCIDENTS, "string")
_KEY_FIELDS = ("dr_no", "date_occ", "time_occ", "area", "premis_desc", "weapon_used_cd")


def convert_files(
    spark: SparkSession, file_names: Sequence[str], source_dir: str, target_dir: str
) -> DataFrame:
    """Convert CSV files to typed Parquet datasets, then read them back and profile each column.

    Files that share a name prefix up to the first dot form one dataset, written to ``NAME.parquet``
    using the header of its first file. Nothing is written if any target already exists. Parquet
    doesn't support empty or duplicate column names, so these are stored with a suffix of ``_c``
    plus the column number.
    """
    paths_by_dataset = defaultdict(list)
    for name in sorted(file_names):
        paths_by_dataset[name.partition(".")[0]].append(
            filesystem.join_glob_escaped(source_dir, name)
        )
    targets = {
        dataset: filesystem.join(target_dir, f"{dataset}.parquet")
        for dataset in paths_by_dataset
    }
    for target in targets.values():
        if filesystem.exists(spark, target):
            raise FileExistsError(target)

    def convert_dataset(dataset: str) -> DataFrame:
        lines = read_data_lines(spark, paths_by_dataset[dataset])
        names = read_header_names(spark, paths_by_dataset[dataset])
        parse_with_inferred_schema(lines, names).write.parquet(targets[dataset])
        return _describe_columns(dataset, spark.read.parquet(targets[dataset]), names)

    descriptions = map_concurrently(spark, convert_dataset, paths_by_dataset)
    return reduce(
        DataFrame.union, descriptions, from_rows(spark, [], _DESCRIPTION_SCHEMA)
    )


def _describe_columns(
    dataset: str, df: DataFrame, column_names: list[str]
) -> DataFrame:
    aliases = [f"c{index}" for index in range(len(df.columns))]
    non_null_counts = F.expr(
        f"array({', '.join(f'count({alias})' for alias in aliases)})"
    )
    kinds = [_KIND_BY_TYPE[data_type] for _, data_type in df.dtypes]
    return (
        df.toDF(*aliases)
        .agg(count_as("row_count"), non_null_counts.alias("counts"))
        .select(
            "row_count", F.posexplode("counts").alias("column_no", "non_null_count")
        )
        .select(
            F.lit(dataset).alias("dataset"),
            "column_no",
            F.get(F.lit(column_names), "column_no").alias("column_name"),
            F.get(F.lit(kinds), "column_no").alias("kind"),
            "row_count",
            "non_null_count",
        )
    )


def convert_csv_to_parquet(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Convert every file in the archived delivery to Parquet and return the column profiles."""
    delivery_dir = restore_delivery(spark, source, *_ARCHIVES)
    file_names = filesystem.list_names(spark, delivery_dir)
    return convert_files(
        spark, file_names, delivery_dir, scratch.resolve_output_path(spark, target)
    )


def append_mixed_sources(spark: SparkSession, source: Source) -> DataFrame:
    """Union the Parquet shards and the CSV delivery under one schema and count incidents per area.

    The ``source`` column distinguishes the three inputs, so anomalies in a delivery are visible
    before it reaches downstream analyses.
    """
    inputs = {
        shard: resolve_table_inputs(source, name)
        for shard, name in schemas.SHARDS.items()
    }
    inputs["delivery"] = [
        Input(restore_delivery(spark, source, "incident_lines"), "csv")
    ]
    source_dfs = (
        read_inputs(spark, paths, schemas.INCIDENTS).withColumn("source", F.lit(name))
        for name, paths in inputs.items()
    )
    return (
        reduce(DataFrame.union, source_dfs)
        .groupBy("source", "area")
        .agg(
            count_as("crime_total"),
            F.count_distinct("dr_no").alias("record_count"),
            F.count_if(F.col("premis_desc") == STREET).alias("street_total"),
            F.count_if(is_gun()).alias("gun_total"),
            F.count_if(is_usable()).alias("located_total"),
        )
    )


def parse_incident_lines(spark: SparkSession, source: Source) -> DataFrame:
    """Parse raw incident lines into trimmed, typed records with their file name and line number.

    Coordinates come from the last two fields of each line, regardless of its field count.
    """
    field_indexes = {name: schemas.INCIDENT_FIELD_INDEX[name] for name in _KEY_FIELDS}
    field_indexes |= {"lat": -2, "lon": -1}
    return with_fields(
        filter_data_lines(read_table(spark, source, "incident_lines"))
    ).select(
        "file_name",
        "line_no",
        F.array_size("fields").alias("field_count"),
        *(
            try_cast_text(
                get_stripped_field("fields", index), schemas.INCIDENTS[name]
            ).alias(name)
            for name, index in field_indexes.items()
        ),
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate archived incident lines, adding 28 trimmed, typed columns and an ``outcome``.

    The outcome is the first match among ``header``, ``blank``, ``field_count`` (not exactly 28),
    ``bad_number`` (missing record number or a failed cast), ``bad_date`` (missing or invalid
    occurrence date) and ``loaded``.
    """
    text_columns = {
        f"{name}_text": get_field("fields", index)
        for name, index in schemas.INCIDENT_FIELD_INDEX.items()
    }
    typed_columns = {
        name: try_cast_text(f"{name}_text", data_type)
        for name, data_type in schemas.INCIDENTS.items()
    }
    has_cast_failure = " OR ".join(
        f"({name} IS NULL AND {name}_text IS NOT NULL)"
        for name, data_type in schemas.INCIDENTS.items()
        if data_type != "string"
    )
    outcome = (
        F.when(F.col("line_text") == F.col("header"), "header")
        .when(is_blank("line_text"), "blank")
        .when(F.array_size("fields") != len(schemas.INCIDENTS), "field_count")
        .when(F.expr(f"dr_no IS NULL OR {has_cast_failure}"), "bad_number")
        .when(parse_date().isNull(), "bad_date")
        .otherwise(LOADED)
    )
    return (
        with_header(lines)
        .withColumn("fields", evaluate_once(split_stripped_fields()))
        .withColumns(text_columns)
        .withColumns(typed_columns)
        .select(*schemas.LINES, outcome.alias("outcome"), *schemas.INCIDENTS)
    )


def load_csv_with_quarantine(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load incident lines that match the declared schema and quarantine the rest with a reason.

    Writes two tables under the target: ``loaded`` with the typed rows, and ``quarantine`` with all
    other lines unchanged. Returns line counts by file and outcome.
    """
    target = scratch.resolve_output_path(spark, target)
    is_loaded = F.col("outcome") == LOADED
    validated = scratch.materialize(
        validate_lines(read_table(spark, source, "incident_lines")).withColumn(
            "line_text", F.when(~is_loaded, F.col("line_text"))
        )
    )
    loaded = validated.filter(is_loaded).select(*schemas.INCIDENTS)
    quarantine = validated.filter(~is_loaded).select(
        *schemas.LINES, F.col("outcome").alias("reason")
    )
    loaded.write.parquet(filesystem.join(target, "loaded"))
    quarantine.write.parquet(filesystem.join(target, "quarantine"))
    return validated.groupBy("file_name", "outcome").agg(
        count_as("line_count"), F.min("line_no").alias("first_line_no")
    )


class IncidentFileLoader:
    """Incremental loader that ingests each incident file exactly once, even across interruptions.

    Files are loaded in batches. Each batch's rows and its file list are written in a single atomic
    commit.
    """

    _ROWS = "rows"
    _FILE_LIST = "files"

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = VersionedTable(spark, path)

    def finished_files(self) -> DataFrame:
        """Return the ``file_name`` of each file committed to the table."""
        return self._table.read("file_name string", self._FILE_LIST, since=0)

    def run(
        self,
        source_dir: str,
        max_files: int | None = None,
        files_per_commit: int = 1000,
    ) -> int:
        """Load pending files in name order, up to ``max_files``, and return the number loaded."""
        listing = self._spark.read.load(
            filesystem.join_glob_escaped(source_dir),
            "binaryFile",
            recursiveFileLookup=True,
        )
        file_name = top_level_entry_name(
            self._spark, source_dir, "_metadata.file_path"
        ).alias("file_name")
        delivered_files = listing.select(file_name).distinct()
        pending_files = delivered_files.join(
            self.finished_files(), "file_name", "left_anti"
        )
        sorted_names = (
            row.file_name
            for row in pending_files.orderBy("file_name").toLocalIterator()
        )
        loaded_count = 0
        for batch in batched(islice(sorted_names, max_files), files_per_commit):
            self._load(source_dir, batch)
            loaded_count += len(batch)
        return loaded_count

    def _load(self, source_dir: str, file_names: Sequence[str]) -> None:
        paths = [filesystem.join_glob_escaped(source_dir, name) for name in file_names]
        lines = read_data_lines(self._spark, paths).withColumn(
            "file_name", top_level_entry_name(self._spark, source_dir)
        )
        rows = parse_lines(lines, _INCIDENT_STRING_SCHEMA, keep=["file_name"])
        with self._table.new_version() as version_dir:
            rows.write.parquet(filesystem.join(version_dir, self._ROWS))
            file_list = from_rows(
                self._spark, [(name,) for name in file_names], "file_name string"
            )
            file_list.coalesce(1).write.parquet(
                filesystem.join(version_dir, self._FILE_LIST)
            )

    def read(self) -> DataFrame:
        """Return all loaded rows, with ``file_name`` and the 28 fields as untrimmed strings."""
        schema = schemas.to_ddl({"file_name": "string", **_INCIDENT_STRING_SCHEMA})
        return self._table.read(schema, self._ROWS, since=0)


def _file_counts(incidents: DataFrame) -> DataFrame:
    return incidents.groupBy("file_name").agg(
        count_as("row_count"),
        F.count_distinct("dr_no").alias("record_count"),
        F.count_if(F.col("premis_desc") == STREET).alias("street_count"),
    )


def load_new_files(spark: SparkSession, source_dir: str, target: str) -> DataFrame:
    """Incrementally load new incident files from a directory into the target table.

    Returns counts of rows, distinct record numbers and street incidents for each file in the table.
    """
    loader = IncidentFileLoader(spark, target)
    loader.run(source_dir)
    return _file_counts(loader.read())


def resume_csv_load(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load the archived delivery in several runs, each resuming where the last one stopped.

    Each run loads about half of the files, repeating until none are pending. Returns the same
    counts as :func:`load_new_files`.
    """
    loader = IncidentFileLoader(spark, scratch.resolve_output_path(spark, target))
    delivery_dir = restore_delivery(spark, source, "incident_lines")
    files_per_run = (len(filesystem.list_names(spark, delivery_dir)) + 1) // 2
    while loader.run(delivery_dir, files_per_run):
        pass
    return _file_counts(loader.read())
