"""Small edge-case tables with many ties, duplicates, nulls and malformed values.

All data is synthetic, and any corruption is intentional.
"""

import math
import random
from datetime import date, datetime, timedelta

from beatbook import schemas
from tests.builders import (
    INCIDENT_HEADER,
    make_archive_rows,
    to_csv_line,
    date_text,
    station,
)

EDGE_CASE_DATES = [
    None,
    "",
    "not known",
    "13/45/2020",
    "02/29/2015 12:00:00 AM",
    "02/29/2016",
    "1/8/20 0:00",
    " 01/08/2015",
    "01/08/2015\t",
    "01/08/20159",
    "2015-01-08",
    "+3/01/02015",
    "-1/01/-5",
    "1.0/01/2015.0",
    "01/01/99999999999",
    "01/01/0000",
    "10/10/1582",
    "01/01/1900",
    "03/2015",
    "//",
]
TIMES = [
    None,
    -1,
    0,
    30,
    459,
    500,
    1159,
    1175,
    1200,
    1659,
    1700,
    2059,
    2100,
    2359,
    2400,
    9999,
]
EDGE_CASE_POINTS = [
    (0.0, 0.0),
    (-0.0, 0.0),
    (0.0, -118.3),
    (-0.0, -118.3),
    (34.1, 0.0),
    (None, None),
    (None, -118.3),
    (34.1, None),
    (-118.3, 34.1),
    (math.nan, -118.3),
    (34.1, math.inf),
    (90.0, 10.0),
    (89.9995, -170.0),
    (12.0, 179.9995),
    (12.0, -179.9996),
]
PREMISES = ["STREET"] * 6 + [
    None,
    "street",
    "STREET ",
    "STREET\xa0",
    'LOT, "OPEN"',
    "CAFÉ",
    "A\\",
]
DESCENTS = [None, "H", "H", "W", "B", "X", "O", "-", "h", " H", ""]
WEAPONS = [None, None, None, 99, 100, 102, 150, 199, 200, 1000, -104]
MO_CODES = [
    None,
    "",
    "  ",
    "0344",
    "344",
    "0344 1822",
    " 1822  0344 0344",
    "0344 0416 1822 2000",
]
ZIP_TEMPLATES = [
    "{}",
    "{}",
    "{}",
    " {} ",
    "{}; 90001:90002",
    "ZIP {}",
    "{}-1234",
    "{0}{0}",
    "000000{}",
]
INCOMES = [
    (90001, "Los Angeles (Ash)", None),
    (90002, "Los Angeles (Birch)", "$9,000"),
    (90003, "Los Angeles (Cedar)", "$9,000"),
    (90004, "Los Angeles (Elm)", "9000"),
    (90005, "Los Angeles (Fir), North", "$1,234,567.50"),
    (90005, "Los Angeles (Fir), North", "$1,234,567.50"),
    (90006, "Los Angeles", "$80,000"),
    (90006, "East Los Angeles", "$95,000"),
    (90007, " Los Angeles", "n/a"),
    (90008, None, "12f"),
    (90099, "los angeles", "$1"),
]


def build_tables() -> dict[str, list[dict]]:
    """Generate the rows of every input table, keyed by table name."""
    rng = random.Random(7)
    points = [
        (round(rng.gauss(lat, stddev), 4), round(rng.gauss(lon, stddev), 4))
        for lat, lon, stddev in [(34.05, -118.3, 0.002), (34.1, -118.4, 0.03)]
        for _ in range(60)
    ]
    old_rows = [_generate_incident(rng, rng.randrange(700), points) for _ in range(800)]
    new_rows = [
        _generate_incident(rng, rng.randrange(650, 1000), points) for _ in range(400)
    ]
    old_rows += rng.sample(old_rows, 30) + [old_rows[0]] * 100
    new_rows += rng.sample(new_rows, 20) + rng.sample(old_rows, 20)
    geocode = _generate_geocode(rng, points)
    income = [dict(zip(schemas.INCOME, row)) for row in INCOMES]
    stations = [
        station(1, 34.0512345, -118.3012345, "CAÑON \N{POLICE CAR}"),
        station(2, 34.1123456, -118.4123456, "A NAME OF MORE THAN FIFTEEN"),
        station(3, 34.1123456, -118.4123456, "TWIN"),
        station(4, 34.2012345, -118.2512345, "TWIN"),
        station(5, 36.5, -116.5, "IDLE"),
    ]
    return {
        "incidents_old": old_rows,
        "incidents_new": new_rows,
        "incident_updates": _generate_updates(rng, points),
        "geocode": geocode,
        "income": income,
        "stations": stations,
        "incident_lines": make_archive_rows(
            {
                "reports_old.0000.csv": _generate_csv_lines(
                    rng, INCIDENT_HEADER.replace("AREA,", "AREA ,"), old_rows
                ),
                "reports_new.0000.csv": _generate_csv_lines(
                    rng, INCIDENT_HEADER, new_rows[:200]
                ),
                "reports_new.0001 [a+b] 100%.csv": _generate_csv_lines(
                    rng, INCIDENT_HEADER, new_rows[200:]
                ),
                "reports_new.0002.csv": [INCIDENT_HEADER],
            }
        ),
        "geocode_lines": make_archive_rows(
            {
                "point_zips.csv": _generate_csv_lines(
                    rng,
                    "LAT,LON,ZIPcode",
                    _filter_finite_coordinates(geocode),
                    schemas.GEOCODE,
                    0,
                )
            }
        ),
        "income_lines": make_archive_rows(
            {
                "zip_incomes.csv": _generate_csv_lines(
                    rng, "Zip Code,Community,Income", income, schemas.INCOME, 0
                )
            }
        ),
        "station_lines": make_archive_rows(
            {
                "station_list.csv": _generate_csv_lines(
                    rng, "X,Y,FID,NAME,AT,PREC", stations * 3, schemas.STATIONS
                )
            }
        ),
    }


def _generate_incident(rng: random.Random, dr_no: int, points: list[tuple]) -> dict:
    day = date(rng.choice([2014, 2015, 2015, 2016]), 1, 1) + timedelta(
        rng.randrange(150)
    )
    lat, lon = rng.choice(
        rng.choices([points, points[:1], EDGE_CASE_POINTS], [6, 2, 2])[0]
    )
    crime_code = rng.choice([None, 110, 210, 210, 330, 440, 550])
    return {
        "dr_no": dr_no,
        "date_rptd": rng.choice(
            [date_text(day + timedelta(rng.randrange(-1, 9)))] * 9 + [None]
        ),
        "date_occ": (
            date_text(day) if rng.random() < 0.85 else rng.choice(EDGE_CASE_DATES)
        ),
        "time_occ": rng.choice(TIMES),
        "area": rng.choice([1, 1, 1, 2, 2, 3, 4, 0, 99, None]),
        "rpt_dist_no": rng.choice([None, *range(100, 120)]),
        "crm_cd": crime_code,
        "crm_cd_desc": rng.choice(
            [None, f"OFFENCE {crime_code}", f"offence {crime_code} "]
        ),
        "mocodes": rng.choice(MO_CODES),
        "vict_age": rng.choice([None, -1, 0, 25, 40]),
        "vict_descent": rng.choice(DESCENTS),
        "premis_cd": rng.choice([None, 101, 102]),
        "premis_desc": rng.choice(PREMISES),
        "weapon_used_cd": rng.choice(WEAPONS),
        "status_cd": rng.choice([None, "AR", "OP", "OP", "CO", "ar"]),
        "crm_cd_1": crime_code,
        "crm_cd_2": rng.choice([None, None, 998]),
        "address": rng.choice(
            [None, " ", "1 ELM   ST", " 1 elm st", "2 Cañon Rd", "2 CAÑON RD"]
        ),
        "lat": lat,
        "lon": lon,
    }


def _generate_updates(rng: random.Random, points: list[tuple]) -> list[dict]:
    updates = []
    for update_id in rng.sample(range(1000), 300):
        dr_no = rng.choice([700, rng.randrange(900, 1050)])
        # This range spans the daylight saving time gap in the session's time zone.
        revised_at = datetime(2024, 3, 9, 22) + timedelta(minutes=7 * rng.randrange(60))
        delay = rng.choice([-0.5, 0, 60, 86_400, 86_400.5, 86_401, 40 * 86_400])
        withdrawn = rng.random() < 0.2
        record = (
            {"dr_no": dr_no, "status_cd": "OP"}
            if withdrawn
            else _generate_incident(rng, dr_no, points)
        )
        timestamps = {
            "revised_at": revised_at,
            "published_at": revised_at + timedelta(seconds=delay),
        }
        updates.append(
            {"update_id": update_id, **timestamps, "withdrawn": withdrawn, **record}
        )
    return updates + rng.sample(updates, 40)


def _generate_geocode(rng: random.Random, points: list[tuple]) -> list[dict]:
    rows = []
    for lat, lon in (
        points[:100]
        + rng.sample(points[:100], 30)
        + EDGE_CASE_POINTS[:-3]
        + EDGE_CASE_POINTS[-1:]
    ):
        zip_text = rng.choice(ZIP_TEMPLATES).format(rng.randrange(90001, 90010))
        rows.append(
            {
                "lat": lat,
                "lon": lon,
                "zipcode": rng.choice([zip_text] * 10 + [None, "n/a"]),
            }
        )
    return rows


def _filter_finite_coordinates(geocode: list[dict]) -> list[dict]:
    return [
        row for row in geocode if math.isfinite((row["lat"] or 0) + (row["lon"] or 0))
    ]


def _generate_csv_lines(
    rng: random.Random,
    header: str,
    rows: list[dict],
    columns=schemas.INCIDENTS,
    corruption_rate=0.3,
) -> list[str]:
    lines = [header]
    for row in rows:
        line = to_csv_line(row, columns)
        corrupt_variants = [
            line[: rng.randrange(len(line))],
            line[: line.find('"') + 1],
            line + ",checked",
            line + ",",
            line.replace(",", " ,"),
            line.replace(",", ",\t"),
        ]
        lines.append(
            rng.choice(corrupt_variants) if rng.random() < corruption_rate else line
        )
        if rng.random() < 0.05:
            lines.append(rng.choice(["", " \t", header]))
    return lines
