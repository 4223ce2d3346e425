"""DuckDB SQL for the rules that many cross-checks share. Tables are views under their names."""

from beatbook.functions.codes import DESCENT_LABELS


def stripped(text: str) -> str:
    """SQL for text without white space at its ends, null if nothing is left."""
    return (
        rf"nullif(regexp_replace({text}, '^[[:space:]]+|[[:space:]]+$', '', 'g'), '')"
    )


def integer(text: str, data_type: str = "INTEGER") -> str:
    """SQL for text as an integer, or null."""
    digits = f"regexp_extract({text}, '^[[:space:]]*([+-]?[0-9]+)[[:space:]]*$', 1)"
    return f"TRY_CAST({digits} AS {data_type})"


def to_double(text: str) -> str:
    """SQL for text as a double, or null."""
    pattern = (
        r"^[[:space:]]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[[:space:]]*$"
    )
    return f"TRY_CAST(regexp_extract({text}, '{pattern}', 1) AS DOUBLE)"


def date_part(text: str, position: int) -> str:
    """SQL for one of the slash-separated pieces of a date, counted from 1."""
    return integer(f"split_part(split_part({text}, ' ', 1), '/', {position})")


def parse_date(text: str) -> str:
    """SQL for the date in the first ten characters, or null."""
    return f"""CASE WHEN regexp_matches({text}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}')
        AND substr({text}, 7, 4) <> '0000'
        THEN CAST(try_strptime(left({text}, 10), '%m/%d/%Y') AS DATE) END"""


def day_part(time: str) -> str:
    """SQL for the part of the day of an HHMM time."""
    return f"""CASE WHEN {time} BETWEEN 500 AND 1199 THEN 'Πρωί'
        WHEN {time} BETWEEN 1200 AND 1699 THEN 'Απόγευμα'
        WHEN {time} BETWEEN 1700 AND 2099 THEN 'Βράδυ'
        WHEN {time} IS NOT NULL THEN 'Νύχτα' END"""


def descent_label(code: str) -> str:
    """SQL for the label of a descent code."""
    cases = " ".join(
        f"WHEN '{letter}' THEN '{label}'" for letter, label in DESCENT_LABELS.items()
    )
    return f"CASE {code} {cases} ELSE 'Other' END"


def is_usable_point(lat: str = "lat", lon: str = "lon") -> str:
    """SQL for whether a point is usable."""
    return f"(abs({lat}) <= 90 AND abs({lon}) <= 180 AND ({lat} <> 0 OR {lon} <> 0))"


def first_integer(text: str) -> str:
    """SQL for the first run of digits as an integer, or null."""
    return f"TRY_CAST(regexp_extract({text}, '[0-9]+') AS INTEGER)"


def amount(text: str) -> str:
    """SQL for a sum of money as a double, or null."""
    return to_double(f"replace(replace({text}, '$', ''), ',', '')")


def split_lines(archive: str) -> str:
    """A subquery of an archive's lines, with ``is_header``, ``is_blank`` and the fields ``f``."""
    quoted = '^"((?:[^"]|"")*)"?(.*)$'
    unquoted = f"""CASE WHEN starts_with(w, '"')
        THEN replace(regexp_extract(w, '{quoted}', 1), '""', '"')
            || regexp_extract(w, '{quoted}', 2)
        ELSE w END"""
    return f"""(
        SELECT *,
               line_text = arg_min(line_text, line_no) OVER (PARTITION BY file_name) AS is_header,
               {stripped("line_text")} IS NULL AS is_blank,
               list_transform(
                   regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1),
                   lambda w: nullif({unquoted}, '')) AS f
        FROM {archive})"""


def data_lines(archive: str) -> str:
    """A subquery of an archive's lines that hold records, with the field list ``f``."""
    return (
        f"(SELECT * FROM {split_lines(archive)} WHERE NOT is_header AND NOT is_blank)"
    )


def with_distance_km(
    pairs: str, lat2: str = "station_lat", lon2: str = "station_lon"
) -> str:
    """A subquery that adds ``km``, from ``lat`` and ``lon`` to a second point, to a query's rows.

    It follows Vincenty's own iteration on the longitude, which the jobs don't use. Points that are
    nearly antipodal are beyond it.
    """
    return f"""(
        WITH RECURSIVE pairs AS MATERIALIZED ({pairs}),
        ends AS (
            SELECT DISTINCT [lat, lon, {lat2}, {lon2}] AS pair, 1 / 298.257223563::DOUBLE AS f,
                   atan((1 - f) * tan(radians(lat))) AS u1,
                   atan((1 - f) * tan(radians({lat2}))) AS u2,
                   radians({lon2} - lon) AS gap
            FROM pairs WHERE {is_usable_point()}),
        steps AS (
            SELECT pair, f, u1, u2, gap, 0 AS step, gap AS lam, 0::DOUBLE AS km FROM ends
            UNION ALL
            SELECT pair, f, u1, u2, gap, step + 1,
                   gap + (1 - c) * f * sin_a * (s + c * sin_s * (m + c * cos_s * (2 * m * m - 1))),
                   6378.137 * (1 - f) * big_a * (s - big_b * sin_s * (m + big_b / 4 * (
                       cos_s * (2 * m * m - 1)
                       - big_b / 6 * m * (4 * sin_s * sin_s - 3) * (4 * m * m - 3))))
            FROM (
                SELECT *, coalesce(cos_s - 2 * sin(u1) * sin(u2) / nullif(cos2_a, 0), 0) AS m,
                       f / 16 * cos2_a * (4 + f * (4 - 3 * cos2_a)) AS c,
                       cos2_a * (1 / (1 - f) ^ 2 - 1) AS w,
                       1 + w / 16384 * (4096 + w * (-768 + w * (320 - 175 * w))) AS big_a,
                       w / 1024 * (256 + w * (-128 + w * (74 - 47 * w))) AS big_b
                FROM (
                    SELECT *, atan2(sin_s, cos_s) AS s,
                           coalesce(cos(u1) * cos(u2) * sin(lam) / nullif(sin_s, 0), 0) AS sin_a,
                           1 - sin_a ^ 2 AS cos2_a
                    FROM (
                        SELECT *,
                               sqrt((cos(u2) * sin(lam)) ^ 2
                                    + (cos(u1) * sin(u2) - sin(u1) * cos(u2) * cos(lam)) ^ 2)
                                   AS sin_s,
                               sin(u1) * sin(u2) + cos(u1) * cos(u2) * cos(lam) AS cos_s
                        FROM steps WHERE step < 8))))
        SELECT pairs.*, km
        FROM pairs LEFT JOIN (SELECT pair, km FROM steps WHERE step = 8)
            ON pair = [lat, lon, {lat2}, {lon2}])"""


INCIDENT_ROWS = "(SELECT * FROM incidents_old UNION ALL SELECT * FROM incidents_new)"

INCIDENTS = f"""(
    SELECT *,
           {date_part("date_occ", 3)} AS year,
           {date_part("date_occ", 1)} AS month,
           {parse_date("date_occ")} AS occ_day,
           {parse_date("date_rptd")} AS report_day,
           {day_part("time_occ")} AS day_part,
           coalesce(weapon_used_cd BETWEEN 100 AND 199, false) AS is_gun,
           coalesce({is_usable_point()}, false) AS is_usable
    FROM (SELECT *, 'old' AS shard FROM incidents_old
          UNION ALL SELECT *, 'new' FROM incidents_new))"""

POINT_ZIPS = f"""(
    SELECT lat, lon, {first_integer("min(zipcode)")} AS zip_code FROM geocode GROUP BY 1, 2)"""

INCOME_AMOUNTS = f"""(
    SELECT *, {amount("estimated_median_income")} AS amount,
           coalesce(starts_with(community, 'Los Angeles'), false) AS in_city
    FROM income)"""

ZIP_INCOMES = (
    f"(SELECT zip_code, max(amount) AS median_income FROM {INCOME_AMOUNTS} GROUP BY 1)"
)

LATEST_UPDATES = """(
    SELECT * FROM incident_updates
    QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY revised_at DESC, update_id DESC) = 1)"""
