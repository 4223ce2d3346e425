"""Victim descent in DuckDB SQL."""

from beatbook.plans.shared_sql import (
    INCIDENTS,
    INCOME_AMOUNTS,
    POINT_ZIPS,
    data_lines,
    date_part,
    descent_label,
    integer,
    to_double,
)

VICTIMS_BY_BAND = f"""
    SELECT band, vict_descent AS descent_code, {descent_label("vict_descent")} AS victim_descent,
           count(*) AS total_victims
    FROM incidents_old
    JOIN {POINT_ZIPS} USING (lat, lon)
    JOIN ((SELECT 'low' AS band, zip_code FROM {INCOME_AMOUNTS} WHERE in_city
           ORDER BY amount NULLS FIRST, zip_code NULLS FIRST LIMIT 3)
          UNION ALL
          (SELECT 'high', zip_code FROM {INCOME_AMOUNTS} WHERE in_city
           ORDER BY amount DESC NULLS LAST, zip_code NULLS FIRST LIMIT 3)) USING (zip_code)
    WHERE vict_descent IS NOT NULL AND {date_part("date_occ", 3)} = 2015
    GROUP BY 1, 2"""

DESCENT_IN_LOW_INCOME = f"""
    SELECT victim_descent, total_victims FROM ({VICTIMS_BY_BAND}) WHERE band = 'low'"""

DESCENT_IN_HIGH_INCOME = f"""
    SELECT victim_descent, total_victims FROM ({VICTIMS_BY_BAND}) WHERE band = 'high'"""

DESCENT_BANDS_IN_DELIVERY = f"""
    WITH incidents_old AS (
        SELECT f[3] AS date_occ, f[14] AS vict_descent,
               {to_double("f[27]")} AS lat, {to_double("f[28]")} AS lon
        FROM {data_lines("incident_lines")} WHERE starts_with(file_name, 'reports_old')),
    geocode AS (
        SELECT {to_double("f[1]")} AS lat, {to_double("f[2]")} AS lon, f[3] AS zipcode
        FROM {data_lines("geocode_lines")}),
    income AS (
        SELECT {integer("f[1]")} AS zip_code, f[2] AS community, f[3] AS estimated_median_income
        FROM {data_lines("income_lines")})
    {VICTIMS_BY_BAND}"""

KNOWN_DESCENT_BY_YEAR = f"""
    SELECT year, vict_descent AS descent_code, {descent_label("vict_descent")} AS victim_descent,
           count(*) AS total_victims,
           (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_total,
           total_victims / year_total AS share
    FROM {INCIDENTS} WHERE vict_descent <> 'X' GROUP BY 1, 2"""

DESCENT_BY_INCOME_QUINTILE = f"""
    WITH quintiles AS (
        SELECT zip_code,
               (5 * (row_number() OVER (ORDER BY max(amount), zip_code) - 1) // count(*) OVER ()
                + 1)::INTEGER AS quintile
        FROM {INCOME_AMOUNTS} WHERE in_city AND amount IS NOT NULL GROUP BY 1)
    SELECT year, quintile, vict_descent AS descent_code, count(*) AS total_victims,
           count(*) / sum(count(*)) OVER (PARTITION BY year, quintile) AS share
    FROM {INCIDENTS} JOIN {POINT_ZIPS} USING (lat, lon) JOIN quintiles USING (zip_code)
    WHERE year IS NOT NULL AND vict_descent IS NOT NULL
    GROUP BY 1, 2, 3"""
