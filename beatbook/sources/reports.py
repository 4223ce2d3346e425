"""Plain-text report formatting and output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.functions.text import ColumnOrName, align_left, align_right, to_column
from beatbook.operators.ranking import rank_within
from beatbook.sources import scratch

# Report line format: minimum field width and field delimiter.
FIELD_WIDTH = 15
FIELD_SEPARATOR = " \t "


def report_line(label: ColumnOrName, *metrics: ColumnOrName) -> Column:
    """Format a left-aligned label followed by right-aligned metrics. Nulls become blank fields."""
    label_text, *metric_texts = (
        F.coalesce(to_column(value).cast("string"), F.lit(""))
        for value in (label, *metrics)
    )
    return F.concat_ws(
        FIELD_SEPARATOR,
        align_left(label_text, FIELD_WIDTH),
        *(align_right(text, FIELD_WIDTH) for text in metric_texts),
    )


def publish_report(
    summary: DataFrame,
    order: Sequence[ColumnOrName],
    line_expr: Column,
    target: str | None = None,
) -> DataFrame:
    """Write one line of UTF-8 text per summary row, sorted by ``order`` and without a header.

    The target must not exist. Returns a DataFrame with ``line_no`` and ``report_line`` columns.
    """
    numbered = rank_within(summary, [], order, "line_no")
    lines = scratch.materialize(
        numbered.select("line_no", line_expr.alias("report_line"))
    )
    sorted_lines = lines.orderBy("line_no")
    sorted_lines.select("report_line").write.text(
        scratch.resolve_output_path(summary.sparkSession, target)
    )
    return sorted_lines
