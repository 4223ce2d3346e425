"""Constants and column expressions for decoding incident codes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.functions.text import ColumnOrName, to_column

# The premise description of street incidents.
STREET = "STREET"

# Inclusive range of gun weapon codes, and the equivalent regex for string values.
GUN_CODE_RANGE = (100, 199)
GUN_CODE_PATTERN = r"^1[0-9]{2}\z"

# The status of a case that ended in an arrest.
ARREST_STATUS = "AR"

# The status of a case that is still under investigation.
OPEN_CASE_STATUS = "OP"

# Victim descent codes and their labels.
DESCENT_LABELS = {
    "A": "Other Asian",
    "B": "Black",
    "C": "Chinese",
    "D": "Cambodian",
    "F": "Filipino",
    "G": "Guamanian",
    "H": "Hispanic/Latin/Mexican",
    "I": "American Indian/Alaskan Native",
    "J": "Japanese",
    "K": "Korean",
    "L": "Laotian",
    "O": "Other",
    "P": "Pacific Islander",
    "S": "Samoan",
    "U": "Hawaiian",
    "V": "Vietnamese",
    "W": "White",
    "X": "Unknown",
    "Z": "Asian Indian",
}
UNKNOWN_DESCENT = "X"
UNLISTED_DESCENT_LABEL = "Other"


def is_gun(weapon_code: ColumnOrName = "weapon_used_cd") -> Column:
    """Check whether a numeric weapon code is in the gun range. Allows Parquet filter pushdown."""
    return to_column(weapon_code).between(*GUN_CODE_RANGE)


def decode(code: ColumnOrName, labels: Mapping[str, str], default: str) -> Column:
    """Map a code to its label, or to ``default`` if the code is null or unmapped."""
    lookup = F.map_from_arrays(F.lit(list(labels)), F.lit(list(labels.values())))
    return F.coalesce(F.try_element_at(lookup, to_column(code)), F.lit(default))


def descent_label(code: ColumnOrName) -> Column:
    """Map a victim descent code to its label. Matching is case- and whitespace-sensitive."""
    return decode(code, DESCENT_LABELS, UNLISTED_DESCENT_LABEL)


def has_method_codes(text: ColumnOrName = "mocodes") -> Column:
    """Check whether the string contains at least one method code."""
    return F.trim(text) != ""


def method_codes(text: ColumnOrName = "mocodes") -> Column:
    """Return the distinct space-separated codes as a sorted string array, empty if none."""
    tokens = F.split(F.coalesce(text, F.lit("")), " ")
    return F.sort_array(F.array_distinct(F.array_remove(tokens, "")))
