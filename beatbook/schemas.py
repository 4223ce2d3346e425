"""Input table schemas, with columns in source file order."""

from collections.abc import Mapping

INCIDENTS = {
    "dr_no": "bigint",
    "date_rptd": "string",
    "date_occ": "string",
    "time_occ": "int",
    "area": "bigint",
    "area_name": "string",
    "rpt_dist_no": "bigint",
    "crm_class": "int",
    "crm_cd": "int",
    "crm_cd_desc": "string",
    "mocodes": "string",
    "vict_age": "int",
    "vict_sex": "string",
    "vict_descent": "string",
    "premis_cd": "int",
    "premis_desc": "string",
    "weapon_used_cd": "int",
    "weapon_desc": "string",
    "status_cd": "string",
    "status_desc": "string",
    "crm_cd_1": "int",
    "crm_cd_2": "int",
    "crm_cd_3": "int",
    "crm_cd_4": "int",
    "address": "string",
    "cross_street": "string",
    "lat": "double",
    "lon": "double",
}

UPDATES = {
    "update_id": "bigint",
    "revised_at": "timestamp_ntz",
    "published_at": "timestamp_ntz",
    "withdrawn": "boolean",
    **INCIDENTS,
}

POINT_CORRECTIONS = {
    "update_id": "bigint",
    "revised_at": "timestamp_ntz",
    "dr_no": "bigint",
    "area": "bigint",
    "lat": "double",
    "lon": "double",
}

GEOCODE = {"lat": "double", "lon": "double", "zipcode": "string"}

INCOME = {"zip_code": "int", "community": "string", "estimated_median_income": "string"}

STATIONS = {
    "station_lon": "double",
    "station_lat": "double",
    "fid": "bigint",
    "division": "string",
    "address": "string",
    "prec": "bigint",
}

DISTRICTS = {"rpt_dist_no": "bigint", "centre_lat": "double", "centre_lon": "double"}

DISTRICT_BORDERS = {"rpt_dist_no": "bigint", "neighbour_no": "bigint"}

LINES = {"file_name": "string", "line_no": "bigint", "line_text": "string"}

TABLES = {
    "incidents_old": INCIDENTS,
    "incidents_new": INCIDENTS,
    "incidents_intake": INCIDENTS,
    "incident_updates": UPDATES,
    "point_corrections": POINT_CORRECTIONS,
    "geocode": GEOCODE,
    "income": INCOME,
    "stations": STATIONS,
    "districts": DISTRICTS,
    "district_borders": DISTRICT_BORDERS,
    "incident_lines": LINES,
    "geocode_lines": LINES,
    "income_lines": LINES,
    "station_lines": LINES,
}

SHARDS = {"old": "incidents_old", "new": "incidents_new"}

INCIDENT_FIELD_INDEX = {name: position for position, name in enumerate(INCIDENTS)}
STATION_FIELD_INDEX = {name: position for position, name in enumerate(STATIONS)}


def to_ddl(schema: Mapping[str, str]) -> str:
    """Convert a schema mapping to a DDL string for a Spark reader."""
    return ", ".join(f"{name} {data_type}" for name, data_type in schema.items())


def select_columns(schema: Mapping[str, str], *names: str) -> dict[str, str]:
    """Return a schema mapping containing only the named columns."""
    return {name: schema[name] for name in names}
