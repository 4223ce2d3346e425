"""DuckDB SQL for the final results of the update streams."""

from beatbook.plans.shared_sql import LATEST_UPDATES

LATEST_RECORD_STATES = f"""
    SELECT dr_no, update_id, revised_at, withdrawn, date_occ, area, status_cd
    FROM {LATEST_UPDATES}"""

UPDATE_LATENESS = """
    SELECT revised_at::DATE AS revised_day, count(*) AS update_count,
           count(*) FILTER (withdrawn) AS withdrawal_count,
           count(*) FILTER (delay > 86400) AS late_count, max(delay) AS max_delay_seconds
    FROM (SELECT DISTINCT update_id, revised_at, withdrawn,
                 floor((epoch_us(published_at) - epoch_us(revised_at)) / 1e6)::BIGINT AS delay
          FROM incident_updates)
    GROUP BY 1"""
