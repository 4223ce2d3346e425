"""DuckDB cross-check queries for distances from incidents to their assigned station."""

from beatbook.plans.shared_sql import (
    INCIDENTS,
    data_lines,
    integer,
    with_distance_km,
    to_double,
    stripped,
    is_usable_point,
)

INCIDENTS_AT_STATIONS = with_distance_km(f"""
    SELECT dr_no, year, is_gun, is_usable, lat, lon, prec, division, station_lat, station_lon
    FROM {INCIDENTS} JOIN stations ON area = prec""")

INCIDENT_STATION_DISTANCES = f"""
    SELECT dr_no, lat, lon, prec, division, km AS distance_km FROM {INCIDENTS_AT_STATIONS}"""

GUN_DISTANCE_BY_DIVISION = f"""
    SELECT division, avg(km) AS average_distance, count(*) AS crime_total
    FROM {INCIDENTS_AT_STATIONS} WHERE is_gun AND is_usable GROUP BY 1"""

DIVISION_DISTANCE_REPORT = f"""
    SELECT row_number() OVER (ORDER BY crime_total DESC, division)::INTEGER AS line_no,
           division || repeat(' ', 15 - length(division))
               || printf(' \t %15.6f \t %15d', average_distance, crime_total) AS report_line
    FROM ({GUN_DISTANCE_BY_DIVISION})"""

_GUN_LINES_WITH_STATIONS = f"""
    SELECT *
    FROM (SELECT {integer("f[5]", "BIGINT")} AS prec,
                 {to_double("f[-2]")} AS lat, {to_double("f[-1]")} AS lon
          FROM {data_lines("incident_lines")}
          WHERE regexp_full_match({stripped("f[17]")}, '1[0-9][0-9]'))
    JOIN (SELECT {integer("f[-1]", "BIGINT")} AS prec, {stripped("f[4]")} AS division,
                 {to_double("f[2]")} AS station_lat, {to_double("f[1]")} AS station_lon
          FROM {data_lines("station_lines")}) USING (prec)
    WHERE {is_usable_point()} AND {is_usable_point("station_lat", "station_lon")}"""

GUN_DISTANCE_FROM_RAW_CSV = f"""
    SELECT division, avg(km) AS average_distance, count(*) AS crime_total
    FROM {with_distance_km(_GUN_LINES_WITH_STATIONS)} GROUP BY 1"""

GUN_DISTANCE_BY_DIVISION_YEAR = f"""
    SELECT DISTINCT division, year, count(*) OVER in_year AS crime_total,
           sum(km) OVER in_year AS distance_sum, avg(km) OVER in_year AS average_distance,
           count(*) OVER so_far AS running_total, avg(km) OVER so_far AS running_average
    FROM {INCIDENTS_AT_STATIONS} WHERE is_gun AND is_usable AND year IS NOT NULL
    WINDOW in_year AS (PARTITION BY division, year), so_far AS (PARTITION BY division ORDER BY year)
    QUALIFY row_number() OVER in_year = 1"""

MISPLACED_POINTS = f"""
    WITH distances AS (SELECT * FROM {INCIDENTS_AT_STATIONS} WHERE is_usable),
    medians AS (
        SELECT prec, list(km ORDER BY km)[(count(*) + 1) // 2] AS median_km
        FROM distances GROUP BY 1)
    SELECT prec, lat, lon, count(*) AS crime_total, min(km) AS distance_km, median_km
    FROM distances JOIN medians USING (prec) WHERE km > 5 * median_km GROUP BY ALL"""
