"""Column expressions for extracting CSV fields by position.

Fields are comma-delimited. A field that starts with a quote may contain commas and escapes quotes
as ``""``. An unterminated quote extends to the end of the line. Backslashes are literal.

``from_csv`` is unsuitable here: it doesn't expose a line's field count, and it misparses lines
that are truncated inside a quoted field.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from beatbook.functions.text import ColumnOrName, to_column, null_if_empty, strip

# These patterns never backtrack, so they run in linear time and constant stack depth on any line.
# Matches one raw field, including any quotes.
FIELD_PATTERN = r'(?>[^",][^,]*|(?:"[^"]*"?)*+[^,]*)'
# Captures a quoted segment without its closing quote, or everything up to the next quoted field.
_SEGMENT_PATTERN = r'((")(?:[^"]+|"")*+|[^"]+(?:(?<!,)"[^"]*)*+)\2?'


def split_fields(line: ColumnOrName = "line_text") -> Column:
    """Split a line into an array of unquoted strings. Empty fields become empty strings.

    If the line has quotes, delimiters are first replaced with newlines, which no line can contain.
    """

    def unquote(segment: Column) -> Column:
        unescaped = F.replace(F.substr(segment, F.lit(2)), F.lit('""'), F.lit('"'))
        newline_delimited = F.replace(segment, F.lit(","), F.lit("\n"))
        return F.when(segment.startswith('"'), unescaped).otherwise(newline_delimited)

    line = to_column(line)
    unquoted = F.array_join(
        F.transform(F.regexp_extract_all(line, F.lit(_SEGMENT_PATTERN)), unquote), ""
    )
    return F.when(line.contains('"'), F.split(unquoted, "\n")).otherwise(
        F.split(line, ",")
    )


def split_stripped_fields(line: ColumnOrName = "line_text") -> Column:
    """Like :func:`split_fields`, but strip leading and trailing whitespace from each field."""
    return F.transform(split_fields(line), strip)


def _get_element(fields: ColumnOrName, index: int) -> Column:
    return F.try_element_at(fields, F.lit(index + 1 if index >= 0 else index))


def get_field(fields: ColumnOrName, index: int) -> Column:
    """Return a field by index, or null if empty or missing. Negative indices count from the end."""
    return null_if_empty(_get_element(fields, index))


def get_stripped_field(fields: ColumnOrName, index: int) -> Column:
    """Like :func:`get_field`, but strip leading and trailing whitespace."""
    return null_if_empty(strip(_get_element(fields, index)))


def extract_field(line: ColumnOrName, index: int) -> Column:
    """Extract a field from a raw line, or null if empty or missing. Later fields aren't parsed."""
    raw_field = F.regexp_extract(
        line, f"^(?:{FIELD_PATTERN},){{{index}}}+({FIELD_PATTERN})", 1
    )
    return F.transform(
        F.array(raw_field), lambda text: get_field(split_fields(text), 0)
    )[0]
