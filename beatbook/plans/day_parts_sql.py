"""Counts by time of day in DuckDB SQL."""

from beatbook.plans.shared_sql import INCIDENTS, data_lines, day_part, integer

STREET_DAY_PARTS = f"""
    SELECT day_part, count(*) AS crime_total
    FROM {INCIDENTS} WHERE premis_desc = 'STREET' GROUP BY 1"""

STREET_DAY_PARTS_IN_DELIVERY = f"""
    SELECT {day_part(integer("f[4]"))} AS day_part, count(*) AS crime_total
    FROM {data_lines("incident_lines")} WHERE f[16] = 'STREET' GROUP BY 1"""

DAY_PART_BY_PREMISE = f"""
    SELECT premis_desc,
           count(*) FILTER (day_part = 'Πρωί') AS morning,
           count(*) FILTER (day_part = 'Απόγευμα') AS afternoon,
           count(*) FILTER (day_part = 'Βράδυ') AS evening,
           count(*) FILTER (day_part = 'Νύχτα') AS night,
           count(*) FILTER (time_occ IS NULL) AS no_time,
           count(*) AS crime_total
    FROM {INCIDENTS} GROUP BY 1"""

WEEKDAY_HOUR_PROFILE = f"""
    WITH slots AS (
        SELECT prec, (slot // 24 + 1)::INTEGER AS weekday_no, (slot % 24)::INTEGER AS hour_no
        FROM (SELECT prec, unnest(range(168)) AS slot FROM stations)),
    counted AS (
        SELECT prec, weekday_no, hour_no, count(dr_no) AS crime_total
        FROM slots LEFT JOIN (SELECT * FROM {INCIDENTS} WHERE time_occ BETWEEN 0 AND 2359)
            ON area = prec AND isodow(occ_day) = weekday_no AND time_occ // 100 = hour_no
        GROUP BY ALL)
    SELECT *, crime_total / nullif(sum(crime_total) OVER (PARTITION BY prec), 0) AS share
    FROM counted"""

INCIDENT_SUBTOTALS = f"""
    SELECT (3 - grouping(year) - grouping(area) - grouping(day_part))::INTEGER AS depth,
           year, area, day_part, count(*) AS crime_total, count(*) FILTER (is_gun) AS gun_total,
           count(DISTINCT dr_no) AS record_count
    FROM {INCIDENTS} GROUP BY ROLLUP (year, area, day_part) HAVING count(*) > 0"""
