"""DuckDB reference queries for the ingestion plans."""

from beatbook.plans.shared_sql import (
    INCIDENTS,
    data_lines,
    integer,
    to_double,
    parse_date,
    split_lines,
    stripped,
    is_usable_point,
)

_ALL_LINES = """(
    FROM incident_lines UNION ALL FROM geocode_lines
    UNION ALL FROM income_lines UNION ALL FROM station_lines)"""

CONVERTED_COLUMNS = f"""
    WITH lines AS MATERIALIZED (
        SELECT *, split_part(file_name, '.', 1) AS dataset FROM {split_lines(_ALL_LINES)}),
    columns AS (
        SELECT dataset, unnest(names) AS column_name, generate_subscripts(names, 1) AS position
        FROM (SELECT dataset, first(f ORDER BY file_name, line_no) AS names FROM lines GROUP BY 1)),
    cells AS (
        SELECT dataset, position, column_name, line_no, f[position] AS value
        FROM columns LEFT JOIN (FROM lines WHERE NOT is_header AND NOT is_blank) USING (dataset))
    SELECT dataset, (position - 1)::INTEGER AS column_no, column_name,
           CASE WHEN count(value) = 0 OR count({to_double("value")}) < count(value) THEN 'string'
                WHEN count({integer("value", "BIGINT")}) FILTER (value = {stripped("value")})
                     = count(value) THEN 'integer'
                ELSE 'double' END AS kind,
           count(line_no) AS row_count, count(value) AS non_null_count
    FROM cells GROUP BY 1, 2, 3"""

PARSED_INCIDENT_LINES = f"""
    SELECT file_name, line_no, len(f)::INTEGER AS field_count, {integer("f[1]", "BIGINT")} AS dr_no,
           {stripped("f[3]")} AS date_occ, {integer("f[4]")} AS time_occ,
           {integer("f[5]", "BIGINT")} AS area, {stripped("f[16]")} AS premis_desc,
           {integer("f[17]")} AS weapon_used_cd, {to_double("f[-2]")} AS lat, {to_double("f[-1]")} AS lon
    FROM {data_lines("incident_lines")}"""

_TYPED_FIELDS = {
    **{position: integer(f"f[{position}]", "BIGINT") for position in (1, 5, 7)},
    **{
        position: integer(f"f[{position}]")
        for position in (4, 8, 9, 12, 15, 17, 21, 22, 23, 24)
    },
    **{position: to_double(f"f[{position}]") for position in (27, 28)},
}

_HAS_CAST_FAILURE = " OR ".join(
    f"({stripped(f'f[{position}]')} IS NOT NULL AND {cast_expr} IS NULL)"
    for position, cast_expr in _TYPED_FIELDS.items()
)

LINE_OUTCOMES = f"""
    SELECT file_name,
           CASE WHEN is_header THEN 'header'
                WHEN is_blank THEN 'blank'
                WHEN len(f) <> 28 THEN 'field_count'
                WHEN {stripped("f[1]")} IS NULL OR {_HAS_CAST_FAILURE} THEN 'bad_number'
                WHEN {parse_date(stripped("f[3]"))} IS NULL THEN 'bad_date'
                ELSE 'loaded' END AS outcome,
           count(*) AS line_count, min(line_no) AS first_line_no
    FROM {split_lines("incident_lines")} GROUP BY 1, 2"""

LOADED_FILE_COUNTS = f"""
    SELECT file_name, count(*) AS row_count, count(DISTINCT f[1]) AS record_count,
           count(*) FILTER (f[16] = 'STREET') AS street_count
    FROM {data_lines("incident_lines")} GROUP BY 1"""

COUNTS_BY_SOURCE = f"""
    SELECT source, area, count(*) AS crime_total, count(DISTINCT dr_no) AS record_count,
           count(*) FILTER (premis_desc = 'STREET') AS street_total,
           count(*) FILTER (weapon_used_cd BETWEEN 100 AND 199) AS gun_total,
           count(*) FILTER ({is_usable_point()}) AS located_total
    FROM (SELECT shard AS source, dr_no, area, premis_desc, weapon_used_cd, lat, lon
          FROM {INCIDENTS}
          UNION ALL
          SELECT 'delivery', {integer("f[1]", "BIGINT")}, {integer("f[5]", "BIGINT")}, f[16],
                 {integer("f[17]")}, {to_double("f[27]")}, {to_double("f[28]")}
          FROM {data_lines("incident_lines")})
    GROUP BY 1, 2"""
