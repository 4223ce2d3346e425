"""Column expressions for parsing ``MM/DD/YYYY`` dates and mapping HHMM times to day parts."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.functions.text import ColumnOrName, to_column

# Labels for morning, afternoon, evening and night. The published reports use the Greek labels.
GREEK_DAY_PARTS = ("Πρωί", "Απόγευμα", "Βράδυ", "Νύχτα")
ENGLISH_DAY_PARTS = ("morning", "afternoon", "evening", "night")

# Inclusive hour range of each day part. All other hours count as night.
MORNING_HOURS = (5, 11)
AFTERNOON_HOURS = (12, 16)
EVENING_HOURS = (17, 20)


def _extract_date_part(date_text: ColumnOrName, index: int) -> Column:
    parts = F.split(F.substring_index(date_text, " ", 1), "/")
    return F.get(parts, index).try_cast("int")


def extract_month(date_text: ColumnOrName = "date_occ") -> Column:
    """Extract the month without validating the date: ``13/45/2020`` returns 13."""
    return _extract_date_part(date_text, 0)


def extract_year(date_text: ColumnOrName = "date_occ") -> Column:
    """Extract the year without validating the date: ``1/8/20 0:00`` returns 20."""
    return _extract_date_part(date_text, 2)


def is_in_year(year: int, date_text: ColumnOrName = "date_occ") -> Column:
    """Check whether the extracted year matches. A substring prefilter allows filter pushdown."""
    return to_column(date_text).contains(str(abs(year))) & (
        extract_year(date_text) == year
    )


def parse_date(date_text: ColumnOrName = "date_occ") -> Column:
    """Parse the first ten characters as an ``MM/DD/YYYY`` date, returning null if invalid."""
    text = to_column(date_text)
    iso_text = F.concat_ws("-", text.substr(7, 4), text.substr(1, 2), text.substr(4, 2))
    return F.when(
        text.rlike("^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}"), iso_text.try_cast("date")
    )


def extract_hour(time_hhmm: ColumnOrName = "time_occ") -> Column:
    """Extract the hour from an HHMM time without range validation. For example, 30 is hour 0."""
    return F.floor(to_column(time_hhmm) / 100).cast("int")


def is_valid_time(time_hhmm: ColumnOrName = "time_occ") -> Column:
    """Check whether an HHMM number is a valid 24-hour time."""
    time_hhmm = to_column(time_hhmm)
    return time_hhmm.between(0, 2359) & (time_hhmm % 100 <= 59)


def get_day_part(
    time_hhmm: ColumnOrName = "time_occ", labels: Sequence[str] = GREEK_DAY_PARTS
) -> Column:
    """Map an HHMM time to its day part. Out-of-range hours map to night; nulls are preserved."""
    morning, afternoon, evening, night = labels
    hour = extract_hour(time_hhmm)
    return (
        F.when(hour.between(*MORNING_HOURS), morning)
        .when(hour.between(*AFTERNOON_HOURS), afternoon)
        .when(hour.between(*EVENING_HOURS), evening)
        .when(hour.isNotNull(), night)
    )
