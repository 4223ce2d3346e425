"""DuckDB reference query for imputing coordinates from addresses."""

import string

from beatbook.plans.shared_sql import INCIDENTS

RECOVERED_POINTS = f"""
    WITH placed AS (
        SELECT *, is_usable AND lat <> 0 AND lon <> 0 AS is_located,
               nullif(translate(trim(regexp_replace(address, ' +', ' ', 'g'), ' '),
                                '{string.ascii_lowercase}', '{string.ascii_uppercase}'),
                      '') AS place
        FROM {INCIDENTS}),
    winners AS (
        SELECT place, lat AS new_lat, lon AS new_lon, count(DISTINCT dr_no) AS votes,
               votes / sum(votes) OVER (PARTITION BY place) AS vote_share
        FROM placed WHERE is_located GROUP BY 1, 2, 3
        QUALIFY row_number() OVER (PARTITION BY place ORDER BY votes DESC, lat, lon) = 1)
    SELECT dr_no, address, new_lat, new_lon, coalesce(votes, 0) AS votes, vote_share
    FROM placed LEFT JOIN winners USING (place) WHERE NOT is_located"""
