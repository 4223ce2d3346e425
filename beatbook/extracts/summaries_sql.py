"""DuckDB SQL equivalents of the summary extracts."""

from beatbook.plans.day_parts_sql import STREET_DAY_PARTS
from beatbook.plans.shared_sql import INCIDENTS
from beatbook.plans.station_distance_sql import INCIDENTS_AT_STATIONS
from beatbook.plans.zip_codes_sql import ZIP_YEAR_PROFILE

INCIDENT_COUNT = f"SELECT count(*) AS crime_total FROM {INCIDENTS}"

DISTINCT_PREMISES = f"SELECT DISTINCT premis_desc FROM {INCIDENTS}"

DISTINCT_GEOCODED_POINTS = """
    SELECT * FROM geocode
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY zipcode NULLS LAST) = 1"""

INCIDENTS_PER_MONTH = (
    f"SELECT year, month, count(*) AS crime_total FROM {INCIDENTS} GROUP BY 1, 2"
)

RANKED_MONTHS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY year ORDER BY crime_total DESC, month NULLS FIRST)::INTEGER AS ranking
    FROM ({INCIDENTS_PER_MONTH})"""

INCIDENTS_PER_POINT = (
    f"SELECT lat, lon, count(*) AS crime_total FROM {INCIDENTS} GROUP BY 1, 2"
)

OFFENCES_PER_AREA = f"""
    SELECT area,
           count(crm_cd_1) + count(crm_cd_2) + count(crm_cd_3) + count(crm_cd_4) AS offence_total
    FROM {INCIDENTS} GROUP BY 1"""

VICTIM_AGE_BY_OFFENCE = f"""
    SELECT crm_cd, avg(vict_age) FILTER (vict_age > 0) AS mean_age,
           count(*) FILTER (vict_age > 0) AS known_ages
    FROM {INCIDENTS} GROUP BY 1"""

CITYWIDE_GUN_DISTANCE = f"""
    SELECT year, avg(km) AS average_distance, count(*) AS crime_total
    FROM {INCIDENTS_AT_STATIONS} WHERE is_gun AND is_usable AND year IS NOT NULL GROUP BY 1"""

LATEST_INCIDENTS_PER_AREA = f"""
    SELECT area, occ_day, time_occ, dr_no,
           row_number() OVER (
               PARTITION BY area ORDER BY occ_day DESC NULLS LAST, time_occ DESC NULLS LAST, dr_no
           )::INTEGER AS ranking
    FROM {INCIDENTS} QUALIFY ranking <= 3"""

_ZIP_TOTALS = f"""
    SELECT zip_code, median_income, sum(crime_total)::BIGINT AS crime_total
    FROM ({ZIP_YEAR_PROFILE}) GROUP BY 1, 2"""

POOREST_ZIPS = f"{_ZIP_TOTALS} ORDER BY median_income NULLS FIRST, zip_code LIMIT 3"

RICHEST_ZIPS = f"{_ZIP_TOTALS} ORDER BY median_income DESC NULLS LAST, zip_code LIMIT 3"

ARREST_RATES = f"""
    SELECT division, count(*) AS crime_total,
           count(*) FILTER (status_cd = 'AR') / count(*) AS arrest_rate
    FROM {INCIDENTS} JOIN stations ON area = prec GROUP BY 1"""

DAY_PART_REPORT = f"""
    SELECT row_number() OVER (ORDER BY crime_total DESC, day_part NULLS FIRST)::INTEGER AS line_no,
           rpad(coalesce(day_part, ''), 15, ' ') || printf(' \t %15d', crime_total) AS report_line
    FROM ({STREET_DAY_PARTS})"""
