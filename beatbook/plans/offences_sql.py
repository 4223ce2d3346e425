"""DuckDB reference queries for the offence summaries."""

from beatbook.plans.shared_sql import INCIDENT_ROWS, INCIDENTS

CODE_DICTIONARIES = f"""
    WITH spelled AS (
        SELECT kind, code, spelling, count(*) AS n
        FROM (SELECT 'offence' AS kind, crm_cd AS code, crm_cd_desc AS spelling FROM {INCIDENT_ROWS}
              UNION ALL SELECT 'premise', premis_cd, premis_desc FROM {INCIDENT_ROWS}
              UNION ALL SELECT 'weapon', weapon_used_cd, weapon_desc FROM {INCIDENT_ROWS})
        WHERE code IS NOT NULL GROUP BY ALL)
    SELECT kind, code, any_value(spelling ORDER BY n DESC, spelling) AS label,
           sum(n)::BIGINT AS uses, count(spelling) AS spellings
    FROM spelled GROUP BY 1, 2"""

TOP_OFFENCES = f"""
    SELECT division, year,
           row_number() OVER (PARTITION BY division, year ORDER BY count(*) DESC, crm_cd)::INTEGER
               AS ranking,
           crm_cd, count(*) AS crime_total,
           count(*) / sum(count(*)) OVER (PARTITION BY division, year) AS share
    FROM {INCIDENTS} JOIN stations ON area = prec
    WHERE year IS NOT NULL AND crm_cd IS NOT NULL
    GROUP BY division, year, crm_cd QUALIFY ranking <= 3"""

REPORT_DELAYS = f"""
    SELECT crm_cd, count(*) AS crime_total, avg(days) AS mean_days,
           list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
           list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
           max(days) AS max_days
    FROM (SELECT crm_cd, (report_day - occ_day)::INTEGER AS days FROM {INCIDENTS})
    WHERE days >= 0 GROUP BY 1"""

FREQUENT_CODE_SETS = f"""
    WITH RECURSIVE baskets AS MATERIALIZED (
        SELECT *, count(*) OVER () AS n
        FROM (SELECT list_distinct(list_filter(string_split(mocodes, ' '), lambda c: c <> ''))
                  AS basket
              FROM {INCIDENT_ROWS})
        WHERE len(basket) > 0),
    sets AS (
        SELECT basket, n, []::VARCHAR[] AS members, n AS crime_total FROM baskets
        UNION ALL
        SELECT basket, n, list_append(members, code),
               count(*) OVER (PARTITION BY members, code) AS c
        FROM (SELECT *, unnest(basket) AS code FROM sets)
        WHERE code > coalesce(members[-1], '')
        QUALIFY c >= 10 AND c * 200 >= n)
    SELECT DISTINCT array_to_string(members, ' ') AS codes, len(members)::INTEGER AS set_size,
           crime_total, crime_total / n AS support
    FROM sets WHERE len(members) > 0"""
