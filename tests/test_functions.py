import csv
import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from beatbook.functions import codes, csv_fields, dates, points, text
from beatbook.operators.reshape import from_rows
from beatbook.sources.reports import report_line


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark, configure):
    """Return a helper that checks an expression on column ``v`` against input/expected pairs."""
    configure("spark.sql.ansi.enabled", request.param)

    def assert_expression(expression, cases, data_type="string"):
        df = from_rows(spark, [(value,) for value in cases], f"v {data_type}")
        actual = [row[0] for row in df.select(expression).collect()]
        assert dict(zip(cases, actual)) == cases

    return assert_expression


def test_extracts_year_and_month_without_date_validation(check):
    cases = {
        "01/08/2020 12:00:00 AM": [2020, 1],
        "13/45/2020": [2020, 13],
        "1/8/20 0:00": [20, 1],
        "03/2015": [None, 3],
        " 01/08/2020": [None, None],
        "1.5/01/99999999999": [None, None],
        "junk": [None, None],
        None: [None, None],
    }
    check(F.array(dates.extract_year("v"), dates.extract_month("v")), cases)


def test_parse_date_requires_valid_zero_padded_date(check):
    cases = {"02/29/2016 12:00": date(2016, 2, 29), "01/08/20159": date(2015, 1, 8)}
    invalid_dates = [
        "02/29/2015",
        "13/45/2020",
        "1/8/2020",
        " 01/08/2020",
        "01/01/0000",
        "",
        None,
    ]
    check(dates.parse_date("v"), cases | dict.fromkeys(invalid_dates))


def test_day_part_boundaries(check):
    times_by_part = {
        "night": [459, 2100, 30, 2400, -1],
        "morning": [500, 1159, 1175],
        "afternoon": [1200, 1659],
        "evening": [1700, 2059],
        None: [None],
    }
    cases = {time: part for part, times in times_by_part.items() for time in times}
    check(dates.get_day_part("v", dates.ENGLISH_DAY_PARTS), cases, "int")


def test_extract_hour_rounds_down(check):
    check(dates.extract_hour("v"), {30: 0, 2359: 23, -1: -1, None: None}, "int")


def test_parses_amounts(check):
    cases = {"$1,234": 1234.0, "$1,234,567.50": 1234567.5, " 12 ": 12.0}
    check(text.amount("v"), cases | dict.fromkeys(["n/a", "12f", "NaN", "$", "", None]))


def test_extracts_first_integer(check):
    cases = {
        "90013; 90015:90015": 90013,
        "90001-1234": 90001,
        "CA 90002": 90002,
        "-7": 7,
    }
    cases |= {"000000000000042": 42, "000": 0, "2147483647": 2**31 - 1}
    invalid_values = [
        "2147483648",
        "123456789012 5",
        "n/a",
        "\N{ARABIC-INDIC DIGIT ONE}",
        "",
        None,
    ]
    check(text.extract_first_integer("v"), cases | dict.fromkeys(invalid_values))


def test_unmapped_descent_codes_default_to_other(check):
    cases = {
        "X": "Unknown",
        "Z": "Asian Indian",
        "O": "Other",
        "-": "Other",
        "h": "Other",
    }
    check(codes.descent_label("v"), cases)


def test_gun_codes(check):
    cases = {
        99: False,
        100: True,
        199: True,
        200: False,
        1000: False,
        -104: False,
        None: None,
    }
    check(codes.is_gun("v"), cases, "int")


def test_method_codes_are_deduplicated_as_strings(check):
    cases = {" 344  0344 344": ["0344", "344"], " ": [], None: []}
    check(codes.method_codes("v"), cases)


def test_strip_trims_tabs_and_preserves_inner_whitespace(check):
    check(text.strip("v"), {" \ta  b\t ": "a  b", "\t": "", None: None})


def test_normalise_address_changes_only_ascii_case_and_spaces(check):
    check(
        text.normalise_address("v"),
        {"  1  cañon\trd ": "1 CAñON\tRD", "  ": "", None: None},
    )


def test_report_fields_are_padded_by_code_points_and_never_truncated(check):
    emoji, long_name = "\N{POLICE CAR}", "X" * 20
    cases = {name: f"{name:15} \t {7:15}" for name in (emoji, long_name)}
    check(report_line("v", F.lit(7)), cases)


def test_usable_and_located_points(spark):
    cases = {
        (34.0, -118.0): (True, True),
        (-90.0, 180.0): (True, True),
        (0.0, -118.0): (True, False),
        (0.0, 0.0): (False, False),
        (-118.0, 34.0): (False, False),
        (float("nan"), 1.0): (False, False),
        (None, -118.0): (None, None),
    }
    df = from_rows(spark, list(cases), "lat double, lon double")
    assert df.select(points.is_usable(), points.is_located()).collect() == list(
        cases.values()
    )


def test_field_splitting_matches_csv_module_for_all_short_lines(spark):
    lines = [
        "".join(line)
        for n in range(1, 7)
        for line in itertools.product('a", \\', repeat=n)
    ]
    df = from_rows(spark, [(line,) for line in lines], "line_text string")
    parsed_df = df.select(
        csv_fields.split_fields(), csv_fields.extract_field("line_text", 1)
    )
    for line, (fields, second_field) in zip(lines, parsed_df.collect()):
        expected = next(csv.reader([line]))
        assert fields == expected, line
        assert second_field == ("".join(expected[1:2]) or None), line


def test_split_fields_preserves_large_quoted_field(spark):
    large_field = 'a "b", ' * 200_000
    line = '1,"' + large_field.replace('"', '""') + '",2'
    df = from_rows(spark, [(line,)], "line_text string")
    assert df.select(csv_fields.split_fields()).first()[0] == ["1", large_field, "2"]
