"""Expected export results in DuckDB SQL."""

from beatbook import schemas
from beatbook.plans.shared_sql import INCIDENTS

SORTED_INCIDENTS = f"""
    SELECT row_number() OVER (
               ORDER BY area NULLS FIRST, occ_day DESC NULLS LAST, time_occ DESC NULLS LAST, dr_no
           ) AS row_no, area, occ_day, time_occ, dr_no
    FROM {INCIDENTS}"""

ROWS_PER_YEAR_AND_SHARD = f"""
    SELECT year, shard, count(*) AS row_count, count(DISTINCT dr_no) AS record_count,
           min(dr_no) AS min_dr_no, max(dr_no) AS max_dr_no
    FROM {INCIDENTS} GROUP BY 1, 2"""

_TIE_BREAK_ORDER = ", ".join(f"{name} DESC NULLS LAST" for name in schemas.INCIDENTS)

LATEST_RECORDS = f"""
    SELECT dr_no, shard, report_day, status_cd, count(*) OVER (PARTITION BY dr_no) AS copies
    FROM {INCIDENTS}
    QUALIFY row_number() OVER (
        PARTITION BY dr_no ORDER BY report_day DESC NULLS LAST, shard, {_TIE_BREAK_ORDER}) = 1"""
