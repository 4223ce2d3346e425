"""DuckDB reference queries for repeat incidents, using pairwise comparison."""

from beatbook.plans.shared_sql import INCIDENTS, with_distance_km

REPEAT_GAPS = f"""
    WITH gaps AS (
        SELECT lat, lon,
               (occ_day - lag(occ_day) OVER (PARTITION BY lat, lon ORDER BY occ_day))::INTEGER
                   AS gap_days
        FROM (SELECT DISTINCT dr_no, occ_day, lat, lon
              FROM {INCIDENTS} WHERE is_usable AND occ_day IS NOT NULL))
    SELECT gap_days, count(*) AS gap_count, count(DISTINCT (lat, lon)) AS point_count,
           sum(count(*)) OVER (ORDER BY gap_days) / sum(count(*)) OVER () AS running_share
    FROM gaps WHERE gap_days IS NOT NULL GROUP BY 1"""

_GUNS = f"""(
    SELECT *, row_number() OVER (ORDER BY occ_day, lat, lon, dr_no) AS id
    FROM (SELECT DISTINCT dr_no, occ_day, lat, lon
          FROM {INCIDENTS} WHERE is_gun AND is_usable AND occ_day IS NOT NULL))"""

_GUN_PAIRS = with_distance_km(
    """SELECT a.id, a.lat, a.lon, b.id AS other_id, b.lat AS other_lat, b.lon AS other_lon,
              a.occ_day - b.occ_day AS days
       FROM guns a JOIN guns b ON b.occ_day BETWEEN a.occ_day - 14 AND a.occ_day + 14
       WHERE abs(a.lat - b.lat) < 0.01""",
    "other_lat",
    "other_lon",
)

NEAR_REPEATS = f"""
    WITH guns AS MATERIALIZED {_GUNS}
    SELECT dr_no, occ_day, lat, lon, count(days) AS prior_count, min(days)::INTEGER AS days_since
    FROM guns LEFT JOIN (SELECT id, days FROM {_GUN_PAIRS} WHERE days >= 1 AND km <= 0.5) USING (id)
    GROUP BY ALL"""

GUN_CHAINS = f"""
    WITH RECURSIVE guns AS MATERIALIZED {_GUNS},
    links AS MATERIALIZED (
        SELECT id, other_id FROM {_GUN_PAIRS} WHERE abs(days) <= 7 AND km <= 0.2),
    reached AS (
        SELECT id AS origin, id FROM guns WHERE id NOT IN (SELECT id FROM links WHERE other_id < id)
        UNION SELECT origin, other_id FROM reached JOIN links USING (id) WHERE other_id > origin)
    SELECT min(occ_day) AS first_day, arg_min(lat, id) AS lat, arg_min(lon, id) AS lon,
           max(occ_day) AS last_day, count(DISTINCT dr_no) AS record_count,
           count(DISTINCT (guns.lat, guns.lon)) AS point_count
    FROM guns JOIN (SELECT id, min(origin) AS chain FROM reached GROUP BY 1) USING (id)
    GROUP BY chain HAVING record_count >= 2"""
