"""String cleaning and numeric parsing. Invalid input returns null, with ANSI mode on or off."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

WHITE_SPACE = " \t\n\x0b\f\r"
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
NUMBER_PATTERN = r"^\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. A Column is returned unchanged."""
    return F.col(value) if isinstance(value, str) else value


def strip(text: ColumnOrName) -> Column:
    """Trim leading and trailing whitespace, including tabs."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the text is empty or contains only whitespace."""
    return ~to_column(text).rlike(r"\S")


def null_if_empty(text: ColumnOrName) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def parse_number(text: ColumnOrName) -> Column:
    """Parse decimal or scientific notation as a double. A plain cast would also accept ``12f``."""
    text = to_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.cast("double"))


def try_cast_text(text: ColumnOrName, data_type: str) -> Column:
    """Cast the text to a SQL type, returning null on failure. Numbers may be padded."""
    if data_type == "string":
        return to_column(text)
    if data_type == "double":
        return parse_number(text)
    return to_column(text).try_cast(data_type)


def amount(text: ColumnOrName) -> Column:
    """Parse a currency amount such as ``$61,094`` as a double."""
    return parse_number(F.translate(text, "$,", ""))


def extract_first_integer(text: ColumnOrName) -> Column:
    """Extract the first digit sequence as an integer, or null if it overflows 32 bits."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def normalise_address(text: ColumnOrName) -> Column:
    """Uppercase a-z, collapse repeated spaces and trim. Accented characters are unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    uppercased = F.when(is_ascii, F.upper(text)).otherwise(
        F.translate(text, string.ascii_lowercase, string.ascii_uppercase)
    )
    return F.trim(F.regexp_replace(uppercased, "  +", " "))


def align_left(text: ColumnOrName, width: int) -> Column:
    """Right-pad the text to ``width`` code points without truncating it."""
    return F.rpad(text, F.greatest(F.length(text), F.lit(width)), " ")


def align_right(text: ColumnOrName, width: int) -> Column:
    """Left-pad the text to ``width`` code points without truncating it."""
    return F.lpad(text, F.greatest(F.length(text), F.lit(width)), " ")
