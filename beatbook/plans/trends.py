"""Time series analysis of incident counts.

Incidents are pre-aggregated by month or day, so a window holds at most one row per period.
"""

import statistics
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from beatbook.functions.dates import parse_date
from beatbook.operators.aggregates import count_as, sum_of
from beatbook.operators.reshape import with_non_null_columns
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents


def _rolling_total(window: WindowSpec, start: int, end: int) -> Column:
    """Sum ``crime_total`` over a range frame relative to the row. Missing periods count as 0."""
    return F.coalesce(
        F.sum("crime_total").over(window.rangeBetween(start, end)), F.lit(0)
    )


def area_month_counts(incidents: DataFrame) -> DataFrame:
    """Compute ``crime_total`` per ``area`` and ``month_start`` over rows with a valid date."""
    dated_incidents = with_non_null_columns(
        incidents, month_start=F.trunc(parse_date(), "month")
    )
    return dated_incidents.groupBy("area", "month_start").agg(count_as("crime_total"))


def monthly_change_by_area(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly counts per area with prior-month, year-over-year and year-to-date metrics."""
    year = F.year("month_start")
    monthly_window = Window.partitionBy("area").orderBy(
        year * 12 + F.month("month_start")
    )
    ytd_window = Window.partitionBy("area", year).orderBy("month_start")
    return (
        area_month_counts(read_incidents(spark, source))
        .withColumns(
            {
                "previous_month": _rolling_total(monthly_window, -1, -1),
                "year_before": _rolling_total(monthly_window, -12, -12),
                "year_to_date": F.sum("crime_total").over(ytd_window),
            }
        )
        .withColumn(
            "yearly_change",
            F.expr("try_divide(crime_total - year_before, year_before)"),
        )
    )


def daily_spikes_by_area(
    spark: SparkSession,
    source: Source,
    baseline_days: int = 28,
    factor: int = 3,
    least_total: int = 2,
) -> DataFrame:
    """Find days on which an area's incident count spiked above its rolling baseline.

    A spike has at least ``least_total`` incidents, and more than ``factor`` times the daily mean
    over the preceding ``baseline_days``.
    """
    daily_window = Window.partitionBy("area").orderBy(F.unix_date("occ_day"))
    total = F.col("crime_total")
    return (
        with_non_null_columns(read_incidents(spark, source), occ_day=parse_date())
        .filter("area IS NOT NULL")
        .groupBy("area", "occ_day")
        .agg(count_as("crime_total"))
        .withColumn("prior_total", _rolling_total(daily_window, -baseline_days, -1))
        .filter(
            (total >= least_total)
            & (baseline_days * total > factor * F.col("prior_total"))
        )
    )


def expected_final_counts(
    spark: SparkSession, source: Source, as_of: str | None = None
) -> DataFrame:
    """Estimate each month's final incident count, accounting for late-arriving reports.

    Recent months are undercounted because of reporting lag. ``reported_share`` is the chain-ladder
    estimate of the fraction of a month's reports received by its current age. ``expected_total`` is
    the count filed through the as-of month divided by that share, and is never below
    ``crime_total``, which counts every row.

    The as-of month comes from ``as_of``, an ISO date. It defaults to the latest month with at least
    a quarter of the median monthly report count, so a few outlier dates can't shift it.
    """
    dated_incidents = with_non_null_columns(
        read_incidents(spark, source), month_start=F.trunc(parse_date(), "month")
    )
    report_month = F.trunc(parse_date("date_rptd"), "month").alias("reported_in")
    reporting_triangle = scratch.materialize(
        dated_incidents.groupBy("month_start", report_month).agg(count_as("rows"))
    )
    as_of_month = (
        date.fromisoformat(as_of).replace(day=1)
        if as_of
        else _last_high_volume_month(reporting_triangle)
    )
    triangle_with_age = reporting_triangle.withColumns(
        {
            "delay": F.months_between("reported_in", "month_start").cast("int"),
            "age": F.months_between(
                F.lit(as_of_month).cast("date"), "month_start"
            ).cast("int"),
        }
    )
    filed_to_date = F.expr("sum(if(delay > age, 0, rows)) AS filed")
    return (
        triangle_with_age.groupBy("month_start", "age")
        .agg(F.sum("rows").alias("crime_total"), filed_to_date)
        .join(_estimate_reported_shares(triangle_with_age), "age", "left")
        .selectExpr(
            "month_start",
            "crime_total",
            "reported_share",
            "greatest(crime_total, try_divide(filed, reported_share)) AS expected_total",
        )
    )


def _last_high_volume_month(reporting_triangle: DataFrame) -> date | None:
    report_counts = dict(
        reporting_triangle.dropna().groupBy("reported_in").sum("rows").collect()
    )
    median_count = statistics.median(report_counts.values() or [0])
    return max(
        (month for month, count in report_counts.items() if 4 * count >= median_count),
        default=None,
    )


def _estimate_reported_shares(triangle_with_age: DataFrame) -> DataFrame:
    """Estimate ``reported_share`` at each ``age`` from rows with a delay between 0 and their age.

    Only months old enough to have reached a development period contribute to its factor. A row is
    therefore counted in every period from its reporting delay through its month's age.
    """
    development_periods = (
        triangle_with_age.withColumn(
            "rows", F.expr("if(delay BETWEEN 0 AND age, rows, 0)")
        )
        .selectExpr(
            "stack(2, delay, rows, 0L, age, 0L, rows) AS (age, arriving, leaving)"
        )
        .filter("age >= 0")
        .groupBy("age")
        .agg(sum_of("arriving"), sum_of("leaving"))
    )
    age_window = Window.orderBy("age")
    observed_count = F.sum(F.expr("arriving - leaving")).over(age_window) + F.col(
        "leaving"
    )
    share = F.product("before_step").over(
        age_window.rowsBetween(1, Window.unboundedFollowing)
    )
    inverse_development_factor = 1 - F.zeroifnull(
        F.try_divide("arriving", observed_count)
    )
    return development_periods.withColumn(
        "before_step", inverse_development_factor
    ).select("age", F.coalesce(share, F.lit(1.0)).alias("reported_share"))
