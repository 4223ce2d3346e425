"""DuckDB cross-check queries for distances to every station, using a brute-force cross join."""

from beatbook.plans.shared_sql import INCIDENTS, with_distance_km

POINT_STATION_DISTANCES = with_distance_km(f"""
    SELECT lat, lon, prec, division, station_lat, station_lon
    FROM (SELECT DISTINCT lat, lon FROM {INCIDENTS} WHERE is_usable), stations""")

_NEAREST_STATIONS = """(
    SELECT * FROM distances
    QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY km, prec) = 1)"""

GUN_DISTANCE_TO_NEAREST_STATION = f"""
    WITH distances AS {POINT_STATION_DISTANCES}
    SELECT division, avg(km) AS average_distance, count(*) AS crime_total
    FROM {INCIDENTS} JOIN {_NEAREST_STATIONS} USING (lat, lon) WHERE is_gun GROUP BY 1"""

ASSIGNED_VERSUS_NEAREST_STATION = f"""
    WITH distances AS MATERIALIZED {POINT_STATION_DISTANCES}
    SELECT own.prec AS assigned_prec, nearest.prec AS nearest_prec, count(*) AS crime_total,
           avg(own.km) AS assigned_km, avg(nearest.km) AS nearest_km
    FROM {INCIDENTS}
    JOIN distances own USING (lat, lon)
    JOIN {_NEAREST_STATIONS} nearest USING (lat, lon)
    WHERE own.prec = area GROUP BY 1, 2"""

STATION_RADIUS_COVERAGE = f"""
    WITH rings AS (SELECT prec, unnest([1, 2, 5, 10]) AS radius_km FROM stations),
    reached AS (SELECT * FROM {INCIDENTS} JOIN {POINT_STATION_DISTANCES} USING (lat, lon))
    SELECT rings.prec, radius_km, count(km) AS crime_total, count(km) FILTER (is_gun) AS gun_total,
           count(km) FILTER (area = rings.prec) AS own_area_total
    FROM rings LEFT JOIN reached ON rings.prec = reached.prec AND km <= radius_km
    GROUP BY 1, 2"""
