"""Top months of each year by incident count."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.csv_fields import extract_field
from beatbook.functions.dates import extract_month, extract_year
from beatbook.operators.aggregates import count_as
from beatbook.operators.ranking import top_n_per_group
from beatbook.operators.statements import run_sql
from beatbook.schemas import INCIDENT_FIELD_INDEX, SHARDS
from beatbook.sources.csv_files import Paths, read_data_lines
from beatbook.sources.line_archive import restore_delivery
from beatbook.sources.tables import Source, read_incidents, read_table

MONTHS_PER_RANKING = 3

TOP_MONTHS_STATEMENTS = {
    "dates": """
        SELECT split(substring_index(date_occ, ' ', 1), '/') AS pieces
        FROM (SELECT date_occ FROM {incidents_old} UNION ALL SELECT date_occ FROM {incidents_new})
    """,
    "months": """
        SELECT try_cast(get(pieces, 2) AS INT) AS year,
               try_cast(get(pieces, 0) AS INT) AS month,
               count(*) AS crime_total
        FROM {dates}
        GROUP BY ALL
    """,
    "busiest": """
        WITH ranked AS (
            SELECT *, row_number() OVER by_load AS ranking
            FROM {months}
            WINDOW by_load AS (PARTITION BY year ORDER BY crime_total DESC, month NULLS FIRST)
        )
        SELECT * FROM ranked WHERE ranking <= :n ORDER BY year, ranking
    """,
}


def year_and_month() -> list[Column]:
    """Return ``year`` and ``month`` columns extracted from ``date_occ``, null if unparseable."""
    return [extract_year().alias("year"), extract_month().alias("month")]


def monthly_counts(incidents: DataFrame) -> DataFrame:
    """Count incidents per year and month as ``crime_total``. Also supports streaming DataFrames."""
    return incidents.groupBy(*year_and_month()).agg(count_as("crime_total"))


def rank_top_months(counts: DataFrame, n: int = MONTHS_PER_RANKING) -> DataFrame:
    """Rank monthly counts within each year and keep the top ``n``, breaking ties by month."""
    sort_order = [F.desc("crime_total"), F.asc_nulls_first("month")]
    return top_n_per_group(counts, ["year"], sort_order, n).orderBy("year", "ranking")


def top_months_per_year(
    spark: SparkSession, source: Source, n: int = MONTHS_PER_RANKING
) -> DataFrame:
    """Find the months of each year with the most incidents."""
    return rank_top_months(monthly_counts(read_incidents(spark, source)), n)


def top_months_per_year_sql(
    spark: SparkSession, source: Source, n: int = MONTHS_PER_RANKING
) -> DataFrame:
    """Find the top months using chained SQL statements, as an example for custom queries."""
    shards = {name: read_table(spark, source, name) for name in SHARDS.values()}
    return run_sql(spark, TOP_MONTHS_STATEMENTS, shards, {"n": n})


def top_months_in_files(
    spark: SparkSession, incident_files: Paths, n: int = MONTHS_PER_RANKING
) -> DataFrame:
    """Find the top months directly from CSV files, parsing each line only up to the date field."""
    dates = read_data_lines(spark, incident_files).select(
        extract_field("line_text", INCIDENT_FIELD_INDEX["date_occ"]).alias("date_occ")
    )
    return rank_top_months(monthly_counts(dates), n)


def top_months_per_year_csv(
    spark: SparkSession, source: Source, n: int = MONTHS_PER_RANKING
) -> DataFrame:
    """Find the top months in the archived CSV delivery."""
    return top_months_in_files(
        spark, restore_delivery(spark, source, "incident_lines"), n
    )
