"""Data quality audits for rows that the analyses silently drop or double-count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook import schemas
from beatbook.functions.codes import DESCENT_LABELS
from beatbook.functions.dates import parse_date, is_valid_time, extract_year
from beatbook.functions.points import (
    POINT_COLUMNS,
    is_null_island,
    is_valid_coordinate,
    is_usable,
)
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.joins import join_with
from beatbook.operators.reshape import (
    VALUE_COLUMNS,
    from_values,
    unpivot_exact,
    with_non_null_columns,
)
from beatbook.plans.zip_codes import is_in_city, point_zips
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table


def _is_not_true(condition: Column) -> Column:
    return ~F.coalesce(condition, F.lit(False))


def _row_failure_conditions() -> dict[str, Column]:
    """Return the failure condition for each row-level check."""
    return {
        "date": F.col("occ_day").isNull(),
        "report_order": parse_date("date_rptd") < F.col("occ_day"),
        "time": _is_not_true(is_valid_time()),
        "area": F.col("prec").isNull(),
        "descent": ~F.col("vict_descent").isin(*DESCENT_LABELS),
        "null_island": is_null_island(),
        "coordinates": _is_not_true(is_valid_coordinate()),
    }


def _with_precinct(incidents: DataFrame, stations: DataFrame) -> DataFrame:
    return join_with(
        incidents, stations.select("prec"), {"area": "prec"}, "broadcast", "left"
    )


def incident_quality_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows per shard that fail each data quality check the analyses depend on.

    The checks are ``date`` (missing or invalid occurrence date), ``report_order`` (reported before
    occurrence), ``time``, ``area`` (no matching station), ``descent`` (unknown code),
    ``null_island``, ``coordinates`` (missing or out of range) and ``repeated_record`` (duplicate
    record number within the shard).
    """
    incidents = read_incidents(spark, source, with_shard=True)
    conditions = _row_failure_conditions()
    failure_counts = (
        _with_precinct(incidents, read_table(spark, source, "stations"))
        .withColumn("occ_day", parse_date())
        .groupBy("shard")
        .agg(
            count_as("checked"),
            *(F.count_if(conditions[name]).alias(name) for name in conditions),
        )
    )
    duplicate_counts = (
        incidents.groupBy("shard", "dr_no")
        .agg(count_as("repeated_record"))
        .filter("repeated_record > 1")
        .groupBy("shard")
        .agg(sum_of("repeated_record"))
    )
    return (
        from_values(spark, "shard", list(schemas.SHARDS))
        .join(failure_counts, "shard", "left")
        .join(duplicate_counts, "shard", "left")
        .fillna(0)
        .unpivot(
            ["shard", "checked"],
            [*conditions, "repeated_record"],
            "check_name",
            "failed",
        )
        .select("shard", "check_name", "checked", "failed")
    )


def incident_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile each column per shard: row, null and distinct counts, and top value frequency."""
    columns = list(schemas.INCIDENTS)
    has_value = " OR ".join(f"{value_col} IS NOT NULL" for value_col in VALUE_COLUMNS)
    profile = (
        unpivot_exact(
            read_incidents(spark, source, with_shard=True), ["shard"], columns
        )
        .groupBy("shard", "column_no", *VALUE_COLUMNS)
        .agg(count_as("uses"))
        .groupBy("shard", "column_no")
        .agg(
            F.expr("sum(uses) AS row_count"),
            F.expr(f"sum(uses) FILTER (WHERE NOT ({has_value})) AS null_count"),
            F.expr(f"count_if({has_value}) AS distinct_count"),
            F.expr(f"max(uses) FILTER (WHERE {has_value}) AS top_count"),
        )
    )
    shard_columns = from_values(spark, "shard", list(schemas.SHARDS)).select(
        "shard", F.posexplode(F.lit(columns)).alias("column_no", "column_name")
    )
    return (
        shard_columns.join(profile, ["shard", "column_no"], "left")
        .drop("column_no")
        .fillna(0)
    )


def shard_overlap_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Find records present in both shards and list the columns that differ between the shards.

    A column differs if any of its values, including null, appears in only one shard's rows for
    that record.
    """
    columns = [name for name in schemas.INCIDENTS if name != "dr_no"]
    group_keys = ["dr_no", "old_rows", "new_rows"]
    incidents = read_incidents(spark, source, with_shard=True).withColumn(
        "is_old", F.col("shard") == "old"
    )
    overlap = scratch.materialize(
        incidents.groupBy("dr_no")
        .agg(
            F.expr("count_if(is_old) AS old_rows"),
            F.expr("count_if(NOT is_old) AS new_rows"),
        )
        .filter("old_rows > 0 AND new_rows > 0")
    )
    differing_indexes = F.sort_array(
        F.collect_set(F.when(F.col("is_one_sided"), F.col("column_no")))
    )
    differing_names = F.transform(
        differing_indexes, lambda column_no: F.get(F.lit(columns), column_no)
    )
    return (
        unpivot_exact(
            join_with(incidents, overlap, ["dr_no"]), [*group_keys, "is_old"], columns
        )
        .groupBy(*group_keys, "column_no", *VALUE_COLUMNS)
        .agg((F.min("is_old") == F.max("is_old")).alias("is_one_sided"))
        .groupBy(*group_keys)
        .agg(F.array_join(differing_names, ",").alias("differing_columns"))
    )


def join_coverage_by_year(spark: SparkSession, source: Source) -> DataFrame:
    """Count the incidents per year that match each of the station, geocode and income tables."""
    income_by_zip = read_table(spark, source, "income").groupBy("zip_code")
    income_zips = income_by_zip.agg(
        F.coalesce(F.bool_or(is_in_city()), F.lit(False)).alias("is_city_zip")
    )
    points = join_with(
        point_zips(read_table(spark, source, "geocode")).withColumn(
            "is_geocoded", F.lit(True)
        ),
        income_zips,
        ["zip_code"],
        "broadcast",
        "left",
    )
    match_conditions = {
        "with_point": "is_geocoded",
        "with_zip": "zip_code IS NOT NULL",
        "with_income": "is_city_zip IS NOT NULL",
        "in_city": "is_city_zip",
    }
    return (
        _with_precinct(
            read_incidents(spark, source), read_table(spark, source, "stations")
        )
        .groupBy(*POINT_COLUMNS, extract_year().alias("year"))
        .agg(count_as("crime_total"), F.count("prec").alias("with_station"))
        .join(points, list(POINT_COLUMNS), "left")
        .groupBy("year")
        .agg(
            sum_of("crime_total"),
            sum_of("with_station"),
            *(
                F.expr(f"sum(if({condition}, crime_total, 0)) AS {name}")
                for name, condition in match_conditions.items()
            ),
        )
    )


def same_event_records(spark: SparkSession, source: Source) -> DataFrame:
    """Find events (same date, time, point and offence) filed under multiple record numbers."""
    event_keys = ["occ_day", "time_occ", *POINT_COLUMNS, "crm_cd"]
    return (
        with_non_null_columns(read_incidents(spark, source), occ_day=parse_date())
        .filter(is_usable())
        .dropna(subset=["time_occ", "crm_cd"])
        .groupBy(*event_keys)
        .agg(
            F.count_distinct("dr_no").alias("record_count"),
            F.min("dr_no").alias("first_dr_no"),
            F.max("dr_no").alias("last_dr_no"),
        )
        .filter("record_count >= 2")
    )
