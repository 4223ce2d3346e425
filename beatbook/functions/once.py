"""Helpers that prevent repeated evaluation of expensive expressions.

Spark copies a column's expression into every downstream filter on that column, and may inline it
elsewhere too. For parsing or search expressions, this repeats the same work many times.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(value: Column) -> Column:
    """Wrap the value in a generator expression so that Spark won't inline it."""
    return F.explode(F.array(value))


def bind_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
