"""DuckDB SQL equivalents of the CSV ingestion extracts."""

from beatbook import schemas
from beatbook.plans.shared_sql import data_lines, integer, to_double, stripped

_RECORDS = data_lines("incident_lines")
_FIELDS = {
    name: f"f[{position + 1}]"
    for name, position in schemas.INCIDENT_FIELD_INDEX.items()
}


def _cast_field_sql(name: str) -> str:
    field = _FIELDS[name]
    data_type = schemas.INCIDENTS[name]
    return {"string": field, "double": to_double(field)}.get(data_type) or integer(
        field, data_type
    )


ALL_LINES = "SELECT * FROM incident_lines"

RECORD_LINES = f"SELECT file_name, line_text FROM {_RECORDS}"

GUN_LINES = f"""
    SELECT file_name, line_no, line_text
    FROM {_RECORDS} WHERE regexp_full_match({stripped("f[17]")}, '1[0-9][0-9]')"""

TEXT_FIELDS = f"""
    SELECT file_name, line_no, {", ".join(f"{field} AS {name}" for name, field in _FIELDS.items())}
    FROM {_RECORDS}"""

TRIMMED_FIELDS = f"""
    SELECT file_name, line_no, list_transform(f, lambda x: coalesce({stripped("x")}, '')) AS fields
    FROM {_RECORDS}"""

TYPED_FIELDS = f"""
    SELECT file_name, line_no, {", ".join(f"{_cast_field_sql(name)} AS {name}" for name in _FIELDS)}
    FROM {_RECORDS}"""

POINTS_BY_AREA = f"""
    SELECT {_cast_field_sql("area")} AS area, {{'lat': {to_double("f[-2]")}, 'lon': {to_double("f[-1]")}}} AS point
    FROM {_RECORDS}"""

DELIVERED_GEOCODE = f"""
    SELECT {to_double("f[1]")} AS LAT, {to_double("f[2]")} AS LON, f[3] AS ZIPcode
    FROM {data_lines("geocode_lines")}"""
