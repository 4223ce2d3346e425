"""DuckDB SQL equivalents of the update jobs, applying all updates in a single batch."""

from beatbook.plans.months_sql import top_months_query
from beatbook.plans.shared_sql import LATEST_UPDATES

MERGED_INCIDENTS = f"""
    SELECT dr_no, date_occ, area, weapon_used_cd, status_cd, lat, lon, update_id
    FROM (SELECT * FROM {LATEST_UPDATES} WHERE NOT withdrawn
          UNION ALL BY NAME
          SELECT * FROM incidents_new ANTI JOIN incident_updates USING (dr_no))"""

TOP_MONTHS_AFTER_UPDATES = top_months_query(
    f"(SELECT date_occ FROM incidents_old UNION ALL SELECT date_occ FROM ({MERGED_INCIDENTS}))"
)

STATUS_HISTORY = """
    WITH states AS (
        SELECT dr_no, revised_at, withdrawn, CASE WHEN NOT withdrawn THEN status_cd END AS status_cd
        FROM incident_updates
        QUALIFY row_number() OVER (PARTITION BY dr_no, revised_at ORDER BY update_id DESC) = 1),
    islands AS (
        SELECT *, row_number() OVER (PARTITION BY dr_no ORDER BY revised_at)
                  - row_number() OVER (PARTITION BY dr_no, withdrawn, status_cd ORDER BY revised_at)
                  AS island
        FROM states)
    SELECT dr_no, min(revised_at) AS valid_from,
           lead(min(revised_at)) OVER (PARTITION BY dr_no ORDER BY min(revised_at)) AS valid_to,
           withdrawn, status_cd, count(*) AS update_count
    FROM islands GROUP BY dr_no, withdrawn, status_cd, island"""

STATUS_TRANSITIONS = f"""
    SELECT from_withdrawn, from_status, to_withdrawn, to_status, count(*) AS transition_count,
           avg(days) AS mean_days
    FROM (SELECT withdrawn AS from_withdrawn, status_cd AS from_status,
                 lead(withdrawn) OVER in_order AS to_withdrawn,
                 lead(status_cd) OVER in_order AS to_status,
                 (epoch_us(valid_to) - epoch_us(valid_from)) / 86400e6 AS days
          FROM ({STATUS_HISTORY})
          WINDOW in_order AS (PARTITION BY dr_no ORDER BY valid_from))
    WHERE days IS NOT NULL GROUP BY ALL"""
