"""Builders for small test input tables. All records, names and locations are synthetic."""

import csv
import io
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from beatbook import schemas

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}

KM_PER_EQUATOR_DEGREE = 111.319490793

INCIDENT_HEADER = ",".join(name.upper() for name in schemas.INCIDENTS)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the named table's schema. Missing values are null."""
    types = {
        column: _ARROW_TYPES[data_type]
        for column, data_type in schemas.TABLES[name].items()
    }
    pq.write_table(pa.Table.from_pylist(rows, pa.schema(types)), path)


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to a folder. Tables are empty unless rows are provided."""
    for name in schemas.TABLES:
        write_table(folder / f"{name}.parquet", name, rows.get(name, []))
    return str(folder)


def date_text(day: date) -> str:
    """Format a date as it appears in incident records."""
    return f"{day:%m/%d/%Y} 12:00:00 AM"


def make_incident(dr_no: int, **values) -> dict:
    """Build an incident row, overriding the defaults with ``values``."""
    defaults = {"date_occ": "01/08/2020 12:00:00 AM", "time_occ": 1200, "area": 1}
    return {"dr_no": dr_no, **defaults, "lat": 34.0, "lon": -118.0, **values}


def update(update_id: int, dr_no: int, revised_at: datetime, **values) -> dict:
    """Build an update row with no publication delay, overriding the defaults with ``values``."""
    metadata = {
        "update_id": update_id,
        "revised_at": revised_at,
        "published_at": revised_at,
    }
    return {**metadata, "withdrawn": False, **make_incident(dr_no), **values}


def station(prec: int, lat: float, lon: float, division: str | None = None) -> dict:
    """Build a station row."""
    identifiers = {
        "division": division or f"DIVISION {prec}",
        "fid": prec,
        "prec": prec,
    }
    return {"station_lat": lat, "station_lon": lon, **identifiers}


def make_geocode_rows(*points: tuple[float | None, str | None]) -> list[dict]:
    """Build geocode rows from ``(lat, zip_text)`` pairs, using the default incident longitude."""
    return [
        {"lat": lat, "lon": -118.0, "zipcode": zip_text} for lat, zip_text in points
    ]


def income(
    zip_code: int, amount: str | None = "$1", community: str = "Los Angeles"
) -> dict:
    """Build an income row."""
    return {
        "zip_code": zip_code,
        "community": community,
        "estimated_median_income": amount,
    }


def to_csv_line(row: dict, columns=schemas.INCIDENTS) -> str:
    """Serialize a row as a CSV line."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(row.get(name) for name in columns)
    return buffer.getvalue()


def make_archive_rows(files: dict[str, list[str]]) -> list[dict]:
    """Build line archive rows from a mapping of file names to lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]
