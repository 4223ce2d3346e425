"""Open case backlog and similar solved cases in DuckDB SQL, by brute force over days and pairs."""

from beatbook.plans.shared_sql import INCIDENT_ROWS

OPEN_CASE_BACKLOG = """
    WITH days AS (SELECT DISTINCT revised_at::DATE AS backlog_day FROM incident_updates),
    ends AS (SELECT backlog_day, back FROM days, range(2) r(back)),
    winners AS (
        SELECT * FROM ends JOIN incident_updates ON revised_at::DATE + back::INTEGER <= backlog_day
        QUALIFY row_number() OVER (
            PARTITION BY backlog_day, back, dr_no ORDER BY revised_at DESC, update_id DESC) = 1),
    open_at_first AS (SELECT dr_no, area FROM incidents_new WHERE status_cd = 'OP'),
    open_cases AS (
        SELECT backlog_day, dr_no, area, min(back) = 0 AS today, max(back) = 1 AS yesterday
        FROM (
            SELECT backlog_day, back, dr_no, area FROM winners
            WHERE status_cd = 'OP' AND NOT withdrawn
            UNION ALL
            SELECT * FROM (FROM ends, open_at_first)
            ANTI JOIN winners USING (backlog_day, back, dr_no))
        GROUP BY ALL),
    areas AS (SELECT area FROM open_at_first UNION SELECT area FROM open_cases)
    SELECT g.area, g.backlog_day, count(*) FILTER (today) AS open_total,
           count(*) FILTER (today AND NOT yesterday) AS entered,
           count(*) FILTER (yesterday AND NOT today) AS exited
    FROM (FROM areas, days) g LEFT JOIN open_cases c
        ON g.area IS NOT DISTINCT FROM c.area AND g.backlog_day = c.backlog_day
    GROUP BY 1, 2"""

SIMILAR_SOLVED_CASES = f"""
    WITH cases AS (
        SELECT dr_no, bool_or(status_cd = 'AR') AS is_solved,
               bool_and(status_cd IS NOT DISTINCT FROM 'OP') AS is_open,
               list_distinct(regexp_extract_all(string_agg(mocodes, ' '), '[^ ]+')) AS codes
        FROM {INCIDENT_ROWS} GROUP BY 1 HAVING len(codes) >= 3),
    pairs AS (
        SELECT a.dr_no, b.dr_no AS solved_dr_no,
               len(list_intersect(a.codes, b.codes))::INTEGER AS shared_codes,
               shared_codes / (len(a.codes) + len(b.codes) - shared_codes) AS similarity
        FROM cases a, cases b WHERE a.is_open AND b.is_solved)
    SELECT dr_no, row_number() OVER best_first::INTEGER AS ranking, * EXCLUDE (dr_no)
    FROM pairs WHERE shared_codes >= 3 AND similarity >= 0.75
    WINDOW best_first AS (PARTITION BY dr_no ORDER BY similarity DESC, solved_dr_no DESC)
    QUALIFY ranking <= 3"""
