"""DuckDB cross-check queries for incident count trends."""

from beatbook.plans.shared_sql import INCIDENTS

MONTHLY_CHANGE_BY_AREA = f"""
    WITH months AS (
        SELECT area, date_trunc('month', occ_day)::DATE AS month_start, count(*) AS crime_total
        FROM {INCIDENTS} WHERE occ_day IS NOT NULL GROUP BY ALL),
    pairs AS (
        SELECT a.*, b.crime_total AS other, date_diff('month', b.month_start, a.month_start) AS back
        FROM months a JOIN months b ON a.area IS NOT DISTINCT FROM b.area)
    SELECT area, month_start, crime_total,
           coalesce(sum(other) FILTER (back = 1), 0)::BIGINT AS previous_month,
           coalesce(sum(other) FILTER (back = 12), 0)::BIGINT AS year_before,
           (sum(other) FILTER (back BETWEEN 0 AND month(month_start) - 1))::BIGINT AS year_to_date,
           (crime_total - year_before) / nullif(year_before, 0) AS yearly_change
    FROM pairs GROUP BY 1, 2, 3"""

DAILY_SPIKES_BY_AREA = f"""
    WITH days AS (
        SELECT area, occ_day, count(*) AS crime_total
        FROM {INCIDENTS} WHERE occ_day IS NOT NULL AND area IS NOT NULL GROUP BY ALL)
    SELECT a.area, a.occ_day, a.crime_total, coalesce(sum(b.crime_total), 0)::BIGINT AS prior_total
    FROM days a LEFT JOIN days b
        ON a.area = b.area AND b.occ_day BETWEEN a.occ_day - 28 AND a.occ_day - 1
    GROUP BY 1, 2, 3
    HAVING a.crime_total >= 2 AND 28 * a.crime_total > 3 * prior_total"""

EXPECTED_FINAL_COUNTS = f"""
    WITH busy AS (
        SELECT date_trunc('month', report_day) AS month, count(*) AS reports
        FROM {INCIDENTS} WHERE report_day IS NOT NULL GROUP BY 1
        QUALIFY 4 * reports >= median(reports) OVER ()),
    reports AS (
        SELECT date_trunc('month', occ_day)::DATE AS month_start,
               date_diff('month', occ_day, report_day) AS delay,
               date_diff('month', occ_day, (SELECT max(month) FROM busy)) AS age
        FROM {INCIDENTS} WHERE occ_day IS NOT NULL),
    steps AS (
        SELECT step, count(*) FILTER (delay < step) / count(*) AS before_step
        FROM (SELECT DISTINCT delay AS step FROM reports)
        JOIN reports ON delay >= 0 AND step BETWEEN delay AND age GROUP BY 1),
    months AS (
        SELECT month_start, age, count(*) AS crime_total,
               count(*) - count(*) FILTER (delay > age) AS filed
        FROM reports GROUP BY ALL)
    SELECT month_start, crime_total,
           CASE WHEN age >= 0 THEN coalesce(product(before_step), 1) END AS reported_share,
           greatest(crime_total, filed / nullif(reported_share, 0)) AS expected_total
    FROM months LEFT JOIN steps ON step > age GROUP BY month_start, crime_total, age, filed"""
