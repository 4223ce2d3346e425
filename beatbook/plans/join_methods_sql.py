"""DuckDB reference query for the result expected from every join method."""

from beatbook.plans.station_distance_sql import INCIDENTS_AT_STATIONS

DISTANCE_BY_DIVISION = f"""
    SELECT division, avg(km) AS average_distance, count(*) AS crime_total
    FROM {INCIDENTS_AT_STATIONS} WHERE is_usable GROUP BY 1"""
