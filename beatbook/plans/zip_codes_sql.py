"""DuckDB SQL equivalents of the ZIP code and income jobs."""

from beatbook.plans.shared_sql import (
    INCIDENTS,
    INCOME_AMOUNTS,
    POINT_ZIPS,
    ZIP_INCOMES,
    first_integer,
    with_distance_km,
    is_usable_point,
)

ONE_ZIP_PER_POINT = f"""
    SELECT lat, lon, min(g.zipcode) AS zipcode, {first_integer("min(g.zipcode)")} AS zip_code,
           count(*) AS source_rows, count(DISTINCT {first_integer("g.zipcode")}) AS distinct_zips
    FROM geocode g GROUP BY 1, 2"""

CITY_COMMUNITIES = f"SELECT DISTINCT community FROM {INCOME_AMOUNTS} WHERE in_city"

COORDINATE_MATCHES = f"""
    SELECT dr_no, lat, lon, zipcode FROM {INCIDENTS} JOIN geocode USING (lat, lon)"""

INCIDENTS_WITH_ZIP_INCOME = f"""
    SELECT dr_no, lat, lon, zip_code, median_income
    FROM {INCIDENTS}
    LEFT JOIN {POINT_ZIPS} USING (lat, lon)
    LEFT JOIN {ZIP_INCOMES} USING (zip_code)"""

ZIP_YEAR_PROFILE = f"""
    SELECT zip_code, year, count(*) AS crime_total,
           count(*) FILTER (premis_desc = 'STREET') AS street_total,
           count(*) FILTER (is_gun) AS gun_total,
           count(DISTINCT (lat, lon)) AS point_count, median_income
    FROM {INCIDENTS}
    JOIN {POINT_ZIPS} USING (lat, lon)
    LEFT JOIN {ZIP_INCOMES} USING (zip_code)
    WHERE zip_code IS NOT NULL AND year IS NOT NULL
    GROUP BY ALL"""

INCOME_INCIDENT_CORRELATION = f"""
    SELECT year, count(*) AS zip_count,
           CASE WHEN count(DISTINCT median_income) > 1 AND count(DISTINCT crime_total) > 1
                THEN corr(crime_total, median_income) END AS correlation,
           CASE WHEN count(DISTINCT median_income) > 1
                THEN regr_slope(crime_total, median_income) * 10000 END AS slope
    FROM ({ZIP_YEAR_PROFILE}) WHERE median_income IS NOT NULL GROUP BY 1"""

_NEAREST_ZIP_CANDIDATES = """
    SELECT u.lat, u.lon, d.lat AS donor_lat, d.lon AS donor_lon, zip_code
    FROM unmatched u JOIN donors d ON d.lat BETWEEN u.lat - 0.01 AND u.lat + 0.01
    WHERE abs(sin(radians(u.lon - d.lon) / 2)) * cos(radians(u.lat)) < 0.0002"""

NEAREST_ZIPS = f"""
    WITH donors AS (SELECT * FROM {POINT_ZIPS} WHERE {is_usable_point()} AND zip_code IS NOT NULL),
    unmatched AS (
        SELECT lat, lon, count(*) AS crime_total
        FROM {INCIDENTS} ANTI JOIN donors USING (lat, lon) WHERE is_usable GROUP BY ALL),
    tied AS (
        SELECT * FROM {with_distance_km(_NEAREST_ZIP_CANDIDATES, "donor_lat", "donor_lon")}
        QUALIFY km <= min(km) OVER (PARTITION BY lat, lon) + 1e-6),
    nearest AS (
        SELECT lat, lon, min(zip_code) AS zip_code, min(km) AS distance_km
        FROM tied GROUP BY ALL HAVING min(km) <= 1)
    SELECT * FROM unmatched LEFT JOIN nearest USING (lat, lon)"""
