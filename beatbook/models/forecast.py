"""Forecast each precinct's monthly incident counts.

A forecast is the precinct's recent level and trend, multiplied by a seasonal factor. Seasonality is
estimated citywide because per-precinct estimates are too noisy.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.plans.trends import area_month_counts
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table

_TREND_MONTHS = 36


def monthly_series(
    incidents: DataFrame, stations: DataFrame, first_year: int, year: int
) -> DataFrame:
    """Return each station's zero-filled monthly ``crime_total`` from ``first_year`` to ``year``.

    ``t`` is the month offset from January of ``year``, so it is negative for earlier years.
    """
    counts = area_month_counts(incidents).selectExpr(
        "area AS prec",
        f"(year(month_start) - {year}) * 12 + month(month_start) - 1 AS t",
        "crime_total",
    )
    return (
        stations.selectExpr(
            "prec", f"explode(sequence({(first_year - year) * 12}, 11)) AS t"
        )
        .join(counts, ["prec", "t"], "left")
        .fillna({"crime_total": 0})
        .withColumn("month", F.pmod("t", 12) + 1)
    )


def _clip_outliers(history: DataFrame) -> DataFrame:
    """Clip monthly counts far above their year's median, e.g. from duplicate loads of one day."""
    baseline = (
        F.median("crime_total").over(Window.partitionBy("prec", F.expr("t - month")))
        + 1
    )
    return history.withColumn(
        "crime_total", F.least("crime_total", 2 * baseline + 3 * F.sqrt(baseline))
    )


def _seasonal_factors(history: DataFrame) -> DataFrame:
    totals = history.groupBy("month").agg((F.sum("crime_total") + 1).alias("total"))
    return totals.selectExpr("month", "total / avg(total) OVER () AS season")


def _fit_trends(history: DataFrame, seasonal_factors: DataFrame) -> DataFrame:
    """Fit a linear trend to each precinct's recent months, shrinking noisy slopes towards zero."""
    return (
        history.filter(F.col("t") >= -_TREND_MONTHS)
        .join(seasonal_factors, "month")
        .withColumn("y", F.expr("crime_total / season"))
        .groupBy("prec")
        .agg(
            F.expr("avg(y) AS level"),
            F.expr("avg(t) AS middle"),
            F.expr("regr_slope(y, t) AS slope"),
            F.expr("avg(y) / regr_sxx(y, t) AS noise"),
        )
        .withColumn(
            "trust", F.expr("try_divide(slope * slope, slope * slope + 2 * noise)")
        )
        .withColumn("slope", F.expr("coalesce(slope * trust, 0)"))
    )


def forecast_monthly_incidents(
    spark: SparkSession, source: Source, year: int = 2023, first_year: int = 2010
) -> DataFrame:
    """Forecast each precinct's monthly counts for ``year`` from prior years, alongside actuals."""
    if first_year >= year:
        raise ValueError("There must be at least one year to learn from")
    stations = read_table(spark, source, "stations")
    series = scratch.materialize(
        monthly_series(read_incidents(spark, source), stations, first_year, year)
    )
    history = _clip_outliers(series.filter("t < 0"))
    seasonal_factors = _seasonal_factors(history)
    prior_year_count = F.lag("crime_total", 12).over(
        Window.partitionBy("prec").orderBy("t")
    )
    return (
        series.withColumn("year_before", prior_year_count)
        .filter("t >= 0")
        .join(seasonal_factors, "month")
        .join(_fit_trends(history, seasonal_factors), "prec")
        .selectExpr(
            "prec",
            "month",
            "crime_total AS actual",
            "year_before",
            "greatest((level + slope * (t - middle)) * season, 0) AS forecast",
        )
    )
