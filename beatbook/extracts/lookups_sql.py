"""DuckDB SQL equivalents of the lookup extracts."""

from beatbook.plans.shared_sql import (
    INCIDENT_ROWS,
    POINT_ZIPS,
    LATEST_UPDATES,
    amount,
    with_distance_km,
    is_usable_point,
)

POINT_COMMUNITIES = f"""
    SELECT zip_code, lat, lon, community, estimated_median_income
    FROM {POINT_ZIPS} JOIN income USING (zip_code)"""

CITY_POINTS = f"{POINT_COMMUNITIES} WHERE starts_with(community, 'Los Angeles')"

POINT_INCOMES = f"""
    SELECT lat, lon, estimated_median_income, {amount("estimated_median_income")} AS amount
    FROM ({POINT_COMMUNITIES})"""

INCIDENT_ZIPS = f"""
    SELECT lat, lon, dr_no, zip_code FROM {INCIDENT_ROWS} JOIN {POINT_ZIPS} USING (lat, lon)"""

INCIDENT_STATIONS = f"""
    SELECT dr_no, area, stations.* FROM {INCIDENT_ROWS} JOIN stations ON area = prec"""

INCIDENT_STATION_PAIRS = f"""
    SELECT prec, struct_pack(dr_no, lat, lon) AS incident,
           struct_pack(division, station_lat, station_lon) AS station
    FROM {INCIDENT_ROWS} JOIN stations ON area = prec"""

_ORIGINAL_AND_REVISED_POINTS = f"""
    SELECT dr_no, filed.lat, filed.lon, revised.lat AS new_lat, revised.lon AS new_lon
    FROM incidents_new filed JOIN {LATEST_UPDATES} revised USING (dr_no)
    WHERE {is_usable_point("filed.lat", "filed.lon")} AND {is_usable_point("revised.lat", "revised.lon")}"""

POINT_CORRECTIONS = f"""
    SELECT * RENAME (km AS distance_km) FROM {with_distance_km(_ORIGINAL_AND_REVISED_POINTS, "new_lat", "new_lon")}"""
