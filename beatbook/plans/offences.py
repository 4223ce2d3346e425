"""Analyses of offence types, modus operandi (MO) codes and reporting delays."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import has_method_codes, method_codes
from beatbook.functions.dates import parse_date, extract_year
from beatbook.operators.aggregates import count_as, histogram_quantiles, sum_of
from beatbook.operators.itemsets import frequent_itemsets
from beatbook.operators.ranking import group_total, top_n_per_group
from beatbook.operators.reshape import with_non_null_columns
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table

# Maps each code type to its (code column, description column).
CODED_COLUMNS = {
    "offence": ("crm_cd", "crm_cd_desc"),
    "premise": ("premis_cd", "premis_desc"),
    "weapon": ("weapon_used_cd", "weapon_desc"),
}


def code_dictionaries(spark: SparkSession, source: Source) -> DataFrame:
    """Label each offence, premise and weapon code with its most frequent description."""
    stack_args = ", ".join(
        f"'{kind}', {code_col}, {desc_col}"
        for kind, (code_col, desc_col) in CODED_COLUMNS.items()
    )
    return (
        read_incidents(spark, source)
        .selectExpr(
            f"stack({len(CODED_COLUMNS)}, {stack_args}) AS (kind, code, spelling)"
        )
        .filter("code IS NOT NULL")
        .groupBy("kind", "code", "spelling")
        .agg(count_as("uses"))
        .groupBy("kind", "code")
        .agg(
            F.expr(
                "min_by(spelling, struct(-uses, spelling)) FILTER (WHERE spelling IS NOT NULL)"
            ).alias("label"),
            sum_of("uses"),
            F.count("spelling").alias("spellings"),
        )
    )


def top_offences_per_division_year(
    spark: SparkSession, source: Source, n: int = 3
) -> DataFrame:
    """Find the ``n`` most frequent offences per division and year, with their share of the total."""
    stations = read_table(spark, source, "stations")
    offence_shares = (
        with_non_null_columns(read_incidents(spark, source), year=extract_year())
        .filter("crm_cd IS NOT NULL")
        .groupBy(F.col("area").alias("prec"), "year", "crm_cd")
        .agg(count_as("crime_total"))
        .join(stations, "prec")
        .groupBy("division", "year", "crm_cd")
        .agg(sum_of("crime_total"))
        .withColumn(
            "share",
            F.col("crime_total") / group_total("crime_total", "division", "year"),
        )
    )
    top_offences = top_n_per_group(
        offence_shares, ["division", "year"], [F.desc("crime_total"), "crm_cd"], n
    )
    return top_offences.select(
        "division", "year", "ranking", "crm_cd", "crime_total", "share"
    )


def report_delay_by_offence(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize the reporting delay in days per offence, including the exact median and p90.

    The delay indicates how incomplete recent counts are. Incidents reported before their
    occurrence date are excluded.
    """
    delay_days = F.datediff(parse_date("date_rptd"), parse_date("date_occ"))
    histogram = (
        with_non_null_columns(read_incidents(spark, source), days=delay_days)
        .filter("days >= 0")
        .groupBy("crm_cd", "days")
        .agg(count_as("crime_total"))
    )
    return histogram_quantiles(
        histogram,
        ["crm_cd"],
        "days",
        "crime_total",
        {"median_days": Fraction(1, 2), "p90_days": Fraction(9, 10)},
        sum_of("crime_total"),
        F.expr("sum(days * crime_total) / sum(crime_total) AS mean_days"),
        F.max("days").alias("max_days"),
    ).select(
        "crm_cd", "crime_total", "mean_days", "median_days", "p90_days", "max_days"
    )


def frequent_mo_code_sets(
    spark: SparkSession, source: Source, one_in: int = 200, least_rows: int = 10
) -> DataFrame:
    """Find frequent itemsets of any size among the MO codes that co-occur in an incident.

    An itemset must appear in at least ``least_rows`` rows and in at least ``1 / one_in`` of the
    rows that have MO codes.
    """
    baskets = scratch.materialize(
        read_incidents(spark, source)
        .filter(has_method_codes())
        .groupBy(method_codes().alias("items"))
        .agg(count_as("weight"))
    )
    row_count = baskets.agg(F.sum("weight")).first()[0] or 0
    min_support_count = max(math.ceil(Fraction(row_count, one_in)), least_rows)
    return frequent_itemsets(baskets, min_support_count).selectExpr(
        "members AS codes",
        "size AS set_size",
        "weight AS crime_total",
        f"try_divide(weight, {row_count}) AS support",
    )
