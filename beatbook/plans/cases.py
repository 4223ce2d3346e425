"""Open case analysis: daily backlog per area and matching against similar solved cases."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.codes import ARREST_STATUS, OPEN_CASE_STATUS, method_codes
from beatbook.operators.aggregates import count_as, latest_per_key, sum_of
from beatbook.operators.joins import join_with
from beatbook.operators.ranking import top_n_per_group
from beatbook.operators.repeated_keys import split_by_key_uniqueness
from beatbook.operators.similar_sets import similar_sets
from beatbook.plans.updates import UPDATE_ORDER_COLUMNS
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table


def open_case_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Count each area's open cases at the end of every day on which a record was revised.

    A record's initial state comes from its rows in the newer shard, which can be open in several
    areas. Its latest update then replaces that state. ``entered`` and ``exited`` are relative to
    the end of the previous day, so a case that opens and closes on the same day counts in neither.
    Every area that ever has an open case gets a row for every day.
    """
    is_open = F.col("status_cd").eqNullSafe(OPEN_CASE_STATUS)
    initial_open = (
        read_table(spark, source, "incidents_new")
        .filter(is_open)
        .select("dr_no", "area")
    )
    initial_open = initial_open.distinct()
    updates = read_table(spark, source, "incident_updates").select(
        "dr_no",
        *UPDATE_ORDER_COLUMNS,
        "area",
        F.col("revised_at").cast("date").alias("backlog_day"),
        (is_open & ~F.col("withdrawn")).alias("is_open"),
    )
    states = scratch.materialize(
        latest_per_key(updates, ["dr_no", "backlog_day"], UPDATE_ORDER_COLUMNS)
    )
    flows = scratch.materialize(
        _daily_flows(initial_open, states).unionByName(
            initial_open.groupBy("area").agg(count_as("entered")),
            allowMissingColumns=True,
        )
    )
    # The initial backlog has a null day, so it sorts first. Window partitions have one row per day.
    days = states.agg(F.collect_set("backlog_day")).scalar()
    calendar = flows.select("area").distinct().withColumn("days", days)
    running_total = F.sum(F.col("entered") - F.col("exited"))
    return (
        calendar.select("area", F.explode("days").alias("backlog_day"))
        .unionByName(flows, allowMissingColumns=True)
        .fillna(0, ["entered", "exited"])
        .groupBy("area", "backlog_day")
        .agg(sum_of("entered"), sum_of("exited"))
        .withColumn(
            "open_total",
            running_total.over(Window.partitionBy("area").orderBy("backlog_day")),
        )
        .filter("backlog_day IS NOT NULL")
        .select("area", "backlog_day", "open_total", "entered", "exited")
    )


def _daily_flows(initial_open: DataFrame, states: DataFrame) -> DataFrame:
    """Count the cases that enter and exit each area's backlog per day.

    Each state retracts the previous one, so a case that stays open in the same area nets to zero.
    """
    next_day = F.lead("backlog_day").over(
        Window.partitionBy("dr_no").orderBy("backlog_day")
    )
    first_update_days = states.groupBy("dr_no").agg(F.min("backlog_day").alias("until"))
    open_intervals = (
        states.withColumn("until", next_day)
        .filter("is_open")
        .select("dr_no", "area", "backlog_day", "until")
        .unionByName(
            initial_open.join(first_update_days, "dr_no"), allowMissingColumns=True
        )
    )
    change = F.col("change")
    return (
        open_intervals.selectExpr(
            "dr_no", "area", "stack(2, backlog_day, 1, until, -1) AS (day, change)"
        )
        .filter("day IS NOT NULL")
        .groupBy("dr_no", "area", F.col("day").alias("backlog_day"))
        .agg(sum_of("change"))
        .groupBy("area", "backlog_day")
        .agg(
            F.count_if(change > 0).alias("entered"),
            F.count_if(change < 0).alias("exited"),
        )
    )


def similar_solved_cases(
    spark: SparkSession,
    source: Source,
    n: int = 3,
    least_similarity: float = 0.75,
    least_shared: int = 3,
) -> DataFrame:
    """Return the top ``n`` solved cases for each open case, ranked by method code similarity.

    A case consists of all rows with the same record number. It is solved if any row has an arrest,
    and open if all rows are open. Matches are ranked by Jaccard similarity, and ties go to the
    higher record number. Each distinct code set is compared once, however many cases share it.
    """
    cases = scratch.materialize(
        _split_open_and_solved(read_incidents(spark, source), least_shared)
    )
    open_cases = cases.filter("is_open").select("dr_no", F.col("members").alias("left"))
    solved_sets = scratch.materialize(
        top_n_per_group(cases.filter("is_solved"), ["members"], [F.desc("dr_no")], n)
        .groupBy("members")
        .agg(F.collect_list("dr_no").alias("records"), F.max("dr_no").alias("priority"))
    )
    open_sets = open_cases.select(F.col("left").alias("members")).distinct()
    pairs = similar_sets(
        open_sets, solved_sets, Fraction(str(least_similarity)), least_shared, best=n
    )
    candidates = pairs.join(solved_sets, F.col("right") == F.col("members")).withColumn(
        "solved_dr_no", F.explode("records")
    )
    top_matches = top_n_per_group(
        candidates, ["left"], [F.desc("similarity"), F.desc("solved_dr_no")], n
    )
    return join_with(open_cases, top_matches, ["left"], "salted").selectExpr(
        "dr_no", "ranking", "solved_dr_no", "shared AS shared_codes", "similarity"
    )


def _split_open_and_solved(incidents: DataFrame, min_codes: int) -> DataFrame:
    """Return open and solved cases with at least ``min_codes`` codes, concatenated as ``members``."""
    status = F.col("status_cd")
    case_rows = incidents.select(
        "dr_no",
        method_codes().alias("codes"),
        status.eqNullSafe(OPEN_CASE_STATUS).alias("is_open"),
        status.eqNullSafe(ARREST_STATUS).alias("is_solved"),
    )
    unique_rows, duplicate_rows = split_by_key_uniqueness(case_rows, ["dr_no"])
    merged = (
        duplicate_rows.withColumn("code", F.explode_outer("codes"))
        .groupBy("dr_no")
        .agg(
            F.sort_array(F.collect_set("code")).alias("codes"),
            F.every("is_open").alias("is_open"),
            F.some("is_solved").alias("is_solved"),
        )
    )
    return (
        unique_rows.unionByName(merged)
        .filter(
            (F.col("is_open") | F.col("is_solved")) & (F.size("codes") >= min_codes)
        )
        .select(
            "dr_no", "is_open", "is_solved", F.array_join("codes", " ").alias("members")
        )
    )
