"""DuckDB reference queries for the top months by incident count."""

from beatbook.plans.shared_sql import INCIDENT_ROWS, data_lines, date_part


def top_months_query(subquery: str) -> str:
    """Build SQL for the top three months per year from a subquery with a ``date_occ`` column."""
    return f"""
        SELECT *, row_number() OVER (
            PARTITION BY year ORDER BY crime_total DESC, month NULLS FIRST)::INTEGER AS ranking
        FROM (SELECT {date_part("date_occ", 3)} AS year, {date_part("date_occ", 1)} AS month,
                     count(*) AS crime_total
              FROM {subquery} GROUP BY 1, 2)
        QUALIFY ranking <= 3"""


TOP_MONTHS = top_months_query(INCIDENT_ROWS)

TOP_MONTHS_IN_DELIVERY = top_months_query(
    f"(SELECT f[3] AS date_occ FROM {data_lines('incident_lines')})"
)
