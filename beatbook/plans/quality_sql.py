"""DuckDB reference queries for the data quality audits."""

from beatbook import schemas
from beatbook.plans.shared_sql import INCIDENTS, INCOME_AMOUNTS, POINT_ZIPS

_FAILURE_CONDITIONS = {
    "date": "occ_day IS NULL",
    "report_order": "report_day < occ_day",
    "time": "time_occ IS NULL OR time_occ < 0 OR time_occ > 2359 OR time_occ % 100 > 59",
    "area": "prec IS NULL",
    "descent": "NOT regexp_full_match(vict_descent, '[ABCDFGHIJKLOPSUVWXZ]')",
    "null_island": "lat = 0 AND lon = 0",
    "coordinates": "lat IS NULL OR lon IS NULL OR abs(lat) > 90 OR abs(lon) > 180",
    "repeated_record": "copies > 1",
}

QUALITY_CHECKS = f"""
    WITH checked AS MATERIALIZED (
        SELECT i.*, prec, count(*) OVER (PARTITION BY shard, dr_no) AS copies
        FROM {INCIDENTS} i LEFT JOIN stations ON area = prec)
    """ + " UNION ALL ".join(
    f"""SELECT '{shard}' AS shard, '{name}' AS check_name, count(*) AS checked,
               count(*) FILTER ({condition}) AS failed
        FROM checked c WHERE c.shard = '{shard}'"""
    for shard in schemas.SHARDS
    for name, condition in _FAILURE_CONDITIONS.items()
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{shard}' AS shard, '{name}' AS column_name, count(*) AS row_count,
               count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count({name}) AS n FROM {table} GROUP BY {name})) AS top_count
        FROM {table}"""
    for shard, table in schemas.SHARDS.items()
    for name in schemas.INCIDENTS
)

_DIFFERING_COLUMNS = ", ".join(
    f"""CASE WHEN list_sort(list(DISTINCT [{name}]) FILTER (shard = 'old'))
        IS DISTINCT FROM list_sort(list(DISTINCT [{name}]) FILTER (shard = 'new'))
        THEN '{name}' END""" for name in schemas.INCIDENTS
)

SHARD_OVERLAP = f"""
    SELECT dr_no, count(*) FILTER (shard = 'old') AS old_rows,
           count(*) FILTER (shard = 'new') AS new_rows,
           concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
    FROM {INCIDENTS}
    WHERE dr_no IN (SELECT dr_no FROM incidents_old INTERSECT SELECT dr_no FROM incidents_new)
    GROUP BY 1"""

JOIN_COVERAGE_BY_YEAR = f"""
    SELECT year, count(*) AS crime_total,
           count(*) FILTER (area IN (SELECT prec FROM stations)) AS with_station,
           count(z.lat) AS with_point, count(zip_code) AS with_zip,
           count(*) FILTER (zip_code IN (SELECT zip_code FROM income)) AS with_income,
           count(*) FILTER (zip_code IN (SELECT zip_code FROM {INCOME_AMOUNTS} WHERE in_city))
               AS in_city
    FROM {INCIDENTS} i LEFT JOIN {POINT_ZIPS} z ON i.lat = z.lat AND i.lon = z.lon
    GROUP BY 1"""

SAME_EVENT_RECORDS = f"""
    SELECT occ_day, time_occ, lat, lon, crm_cd, count(DISTINCT dr_no) AS record_count,
           min(dr_no) AS first_dr_no, max(dr_no) AS last_dr_no
    FROM {INCIDENTS}
    WHERE is_usable AND occ_day IS NOT NULL AND time_occ IS NOT NULL AND crm_cd IS NOT NULL
    GROUP BY ALL HAVING record_count >= 2"""
