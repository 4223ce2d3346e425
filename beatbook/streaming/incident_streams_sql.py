"""DuckDB SQL for the final results of the incident streams that have no batch equivalent."""

from beatbook.plans.shared_sql import INCIDENTS

AREA_SLIDING_COUNTS = f"""
    SELECT area, window_start, count(*) AS crime_total, count(*) FILTER (is_gun) AS gun_total
    FROM (SELECT area, is_gun, occ_day - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
          FROM {INCIDENTS} WHERE shard = 'new' AND occ_day IS NOT NULL)
    GROUP BY 1, 2"""

GUN_BURSTS = f"""
    WITH gaps AS (
        SELECT lat, lon, occ_day,
               occ_day - lag(occ_day) OVER (PARTITION BY lat, lon ORDER BY occ_day) AS gap
        FROM {INCIDENTS} WHERE is_gun AND is_usable AND occ_day IS NOT NULL),
    bursts AS (
        SELECT *, count(*) FILTER (gap > 7) OVER (PARTITION BY lat, lon ORDER BY occ_day) AS burst
        FROM gaps)
    SELECT lat, lon, min(occ_day) AS first_day, max(occ_day) AS last_day, count(*) AS crime_total
    FROM bursts GROUP BY lat, lon, burst HAVING count(*) >= 2"""
