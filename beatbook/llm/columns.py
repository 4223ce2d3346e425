"""Native expressions on texts, and on spans in them."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def doc_id() -> Column:
    """A document's ``doc_id`` as a long."""
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """A document's ``text``, empty for null and with U+FFFD for bytes that aren't UTF-8."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit("")).alias(
        "text"
    )


def word_count() -> Column:
    """The number of words between ASCII white space in a document's ``text``; 0 for null."""
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """The body's result, with the value worked out once however often the body uses it."""
    return F.transform(F.array(value), lambda known: body(known))[0]


def cumulative_sums(numbers: Column) -> Column:
    """Each element of an array plus all before it. Doubling strides make that n log n steps."""

    def add_earlier(sums: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            sums, lambda own, at: own + F.zeroifnull(F.get(sums, at - stride))
        )

    def scan(known: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(known) + 1).cast("int"))
        return F.aggregate(powers, known, add_earlier)

    return bind(numbers, scan)


def split_into_pages(data: Column, windows: int, width: int) -> Column:
    """Overlapping pieces of bytes, as structs of ``start`` and ``text``.

    Every window of the given width lies in just one of them, which holds up to ``windows`` such.
    """

    def page(start: Column) -> Column:
        text = F.substring(data, start + 1, windows + width - 1)
        return F.struct(start.alias("start"), text.alias("text"))

    last = F.octet_length(data) - width
    return F.when(
        last >= 0, F.transform(F.sequence(F.lit(0), last, F.lit(windows)), page)
    )


def gaps_between(starts: Column, ends: Column, length: Column) -> Column:
    """What spans leave of the range from 0 to ``length``, as structs of ``start`` and ``end``.

    The spans may overlap and come in any order. The first and the last gap are there even if they
    are empty, so just one maximal covered run lies between any two neighbours.
    """
    gaps = F.zip_with(
        F.array_prepend(F.sort_array(ends), 0),
        F.array_append(F.sort_array(starts), length),
        lambda start, end: F.struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(
        gaps,
        lambda gap, at: (gap["start"] < gap["end"])
        | (at == 0)
        | (at == F.size(starts)),
    )


def concat_spans(data: Column, spans: Column, filler: str = "") -> Column:
    """The bytes in each of the spans, with the filler between them."""

    def join(known: Column) -> Column:
        def piece(span: Column) -> Column:
            return F.substring(
                known, span["start"] + 1, span["end"] - span["start"]
            ).cast("string")

        return F.array_join(F.transform(spans, piece), filler)

    return bind(data, join).cast("binary")
