"""Hotspots in DuckDB SQL."""

from beatbook.plans.shared_sql import INCIDENTS

_INCIDENT_CELLS = f"""(
    SELECT year, floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x
    FROM {INCIDENTS} WHERE is_usable)"""

_ADJACENCY_CONDITION = """b.cell_y BETWEEN a.cell_y - 1 AND a.cell_y + 1
    AND b.cell_x BETWEEN a.cell_x - 1 AND a.cell_x + 1"""

GRID_HOTSPOTS = f"""
    WITH cells AS (SELECT *, count(*) AS crime_total FROM {_INCIDENT_CELLS} GROUP BY ALL),
    blocks AS (
        SELECT a.*, sum(b.crime_total)::BIGINT AS block_total
        FROM cells a JOIN cells b ON a.year = b.year AND {_ADJACENCY_CONDITION} GROUP BY ALL)
    SELECT year,
           row_number() OVER (
               PARTITION BY year ORDER BY block_total DESC, crime_total DESC, cell_y, cell_x
           )::INTEGER AS ranking,
           cell_y, cell_x, crime_total, block_total
    FROM blocks QUALIFY ranking <= 10"""

HOTSPOT_REGIONS = f"""
    WITH RECURSIVE dense AS (
        SELECT cell_y, cell_x, count(*) AS crime_total, [cell_y, cell_x] AS cell
        FROM {_INCIDENT_CELLS} GROUP BY 1, 2 QUALIFY count(*) >= avg(count(*)) OVER ()),
    touching AS (SELECT a.cell, b.cell AS next FROM dense a JOIN dense b ON {_ADJACENCY_CONDITION}),
    reached AS (
        SELECT cell AS origin, cell FROM dense
        UNION SELECT origin, next FROM reached JOIN touching USING (cell)),
    regions AS (
        SELECT origin AS cell, min(reached.cell)[1] AS region_y, min(reached.cell)[2] AS region_x,
               count(*) AS region_cells, sum(crime_total)::BIGINT AS region_total
        FROM reached JOIN dense USING (cell) GROUP BY origin)
    SELECT * EXCLUDE (cell) FROM dense JOIN regions USING (cell)"""

EMERGING_HOTSPOTS = f"""
    WITH cells AS (
        SELECT floor(lat * 100)::INTEGER AS cell_y, floor(lon * 100)::INTEGER AS cell_x,
               count(*) AS n, count(*) FILTER (year(occ_day) >= 2022) AS recent_total,
               sum(recent_total) OVER () / sum(n) OVER () AS share
        FROM {INCIDENTS} WHERE is_usable AND occ_day IS NOT NULL GROUP BY 1, 2),
    tested AS (
        SELECT cell_y, cell_x, n AS crime_total, recent_total, n * share AS expected_total,
               list_sum([exp(lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
                             + k * ln(share) + (n - k) * ln(1 - share))
                         FOR k IN range(recent_total, n + 1)]) AS p_value
        FROM cells WHERE share > 0 AND share < 1),
    passing AS (
        SELECT p_value FROM tested QUALIFY p_value <= 0.05 * cume_dist() OVER (ORDER BY p_value))
    SELECT * FROM tested WHERE p_value <= (SELECT max(p_value) FROM passing)"""

TOP_REPEAT_LOCATIONS = f"""
    SELECT area, row_number() OVER by_load::INTEGER AS ranking, lat, lon, record_count,
           sum(record_count) OVER by_load / sum(record_count) OVER (PARTITION BY area)
               AS running_share
    FROM (SELECT area, lat, lon, count(DISTINCT dr_no) AS record_count
          FROM {INCIDENTS} WHERE is_usable AND area IS NOT NULL GROUP BY ALL)
    WINDOW by_load AS (PARTITION BY area ORDER BY record_count DESC, lat, lon)
    QUALIFY ranking <= 10"""
