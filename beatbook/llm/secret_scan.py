"""Detect and mask credentials using a trigram index and only built-in Spark functions.

Each rule's pattern is compiled to a Boolean trigram query. Postings are bitmaps over blocks of 64
consecutive ids, so queries reduce to bitwise AND and OR on longs and no trigram has a single large
posting list. Each pattern then runs only on its candidate documents, or on every document if it
has no required trigram.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm.columns import (
    bind,
    doc_id,
    gaps_between,
    concat_spans,
    split_into_pages,
    cumulative_sums,
    text_or_empty,
)
from beatbook.llm.grouping import settle
from beatbook.llm.trigram_queries import (
    MATCH_ALL,
    AllOf,
    Query,
    trigram_query,
    trigrams_in,
)
from beatbook.operators.joins import REPLICATION_LIMIT_BYTES, is_smaller_than
from beatbook.operators.reshape import quoted_names, unused_name

MASK = "[SECRET]"

_TRIGRAMS_PER_PAGE = 512


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret. Its Java regex must not match the empty string.

    Matches are leftmost and non-overlapping. A match is dropped if its capture ``group`` has fewer
    than ``min_length`` characters. Otherwise, the reported span covers the full match.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Assignments to credential-like names, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)

# The base rules, plus credentials with publicly documented formats.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,16}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]+-----)?",
    ),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("bearer", r"(?i)authorization: {1,3}bearer +[\w.~+/=-]{16,}"),
    Rule("url_password", r"://[^\s/:@]++:[^\s/@]++@"),
    Rule("github", "gh[opsur]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", "[rs]k_live_[A-Za-z0-9]{16,}"),
)


def trigram_index(documents: DataFrame) -> DataFrame:
    """Build a ``postings`` bitmap for each lowercased byte ``trigram`` and ``block`` of 64 ids.

    Persist the index to reuse it with new rules. If it is not persisted, Spark pushes the trigram
    filter down and builds it only for the queried trigrams. Rows with the same id share a posting,
    and a null id is treated as 0.
    """
    starts = F.sequence(F.lit(1), F.octet_length("text") - 2)
    return (
        documents.select(
            _block_id(),
            _doc_bitmask().alias("bit"),
            F.lower("text").cast("binary").alias("all"),
        )
        .select(
            "block",
            "bit",
            F.inline(split_into_pages(F.col("all"), _TRIGRAMS_PER_PAGE, 3)),
        )
        .select("block", "bit", "text", F.explode(starts).alias("at"))
        .groupBy(
            F.substring("text", F.col("at"), 3).cast("string").alias("trigram"), "block"
        )
        .agg(F.bit_or("bit").alias("postings"))
    )


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return one ``candidates`` bitmap per query for each ``block`` with at least one candidate."""
    query_trigrams = sorted(set().union(*map(trigrams_in, queries)))
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "postings")))
    return (
        index.filter(F.col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.array(*map(_evaluate_query, queries)).alias("candidates"))
        .filter(F.exists("candidates", lambda bitmap: bitmap != 0))
    )


def find_secrets(
    documents: DataFrame,
    rules: Sequence[Rule] = RULES,
    index: DataFrame | None = None,
    name: str = "secrets",
) -> DataFrame:
    """Add or replace the column ``name`` with the spans in ``text`` that match the rules.

    Each span has a ``kind``, zero-based code point offsets ``start`` and ``end`` (exclusive), and
    the equivalent byte offsets ``start_byte`` and ``end_byte``. Spans are sorted by start offset,
    then by rule order.

    Null and empty texts have no spans. Each row's text is scanned independently and in full, even
    if its id is null or duplicated. Other columns pass through, and empty input gives empty output.
    """
    if not rules:
        raise ValueError("There must be at least one rule")
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    indexed_rules = [rule for rule in queries if queries[rule] != MATCH_ALL]
    block_col, bitmaps_col = (
        unused_name(f"{name}_{suffix}", documents) for suffix in ("block", "bitmaps")
    )
    if indexed_rules:
        index = trigram_index(documents) if index is None else index
        candidates = settle(
            find_candidates(index, [queries[rule] for rule in indexed_rules])
        )
        if is_smaller_than(candidates, REPLICATION_LIMIT_BYTES):
            candidates = F.broadcast(candidates)
        keyed = documents.withColumn(block_col, _block_id())
        documents = keyed.join(
            candidates.toDF(block_col, bitmaps_col), block_col, "left"
        )
        documents = documents.select(*quoted_names(keyed), bitmaps_col)

    def is_candidate(rule: Rule) -> Column:
        if rule in indexed_rules:
            return (
                F.col(bitmaps_col)[indexed_rules.index(rule)].bitwiseAND(_doc_bitmask())
                != 0
            )
        return F.lit(True)

    matches = [
        F.when(is_candidate(rule), _split_by_matches(rule, i))
        for i, rule in enumerate(rules)
    ]
    spans = F.sort_array(
        F.flatten(F.transform(F.array_compact(F.array(*matches)), _match_spans))
    )
    output_spans = F.transform(spans, lambda span: span.dropFields("rank"))
    return documents.withColumn(name, output_spans).drop(block_col, bitmaps_col)


def mask_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each :func:`find_secrets` span with ``mask``, merging adjacent or overlapping spans.

    Texts without secrets, including null texts, and all other columns are unchanged.
    """
    name = unused_name("secrets", documents)
    spans = F.col(name)
    text_bytes = text_or_empty().cast("binary")
    gaps = gaps_between(
        spans["start_byte"], spans["end_byte"], F.octet_length(text_bytes)
    )
    masked = F.when(
        F.size(spans) > 0, concat_spans(text_bytes, gaps, mask).cast("string")
    )
    return (
        find_secrets(documents, rules, name=name)
        .withColumn("text", masked.otherwise(F.col("text")))
        .drop(name)
    )


def _block_id() -> Column:
    return F.shiftright(F.zeroifnull(doc_id()), 6).alias("block")


def _doc_bitmask() -> Column:
    return F.expr("shiftleft(1L, int(coalesce(bigint(doc_id), 0) & 63))")


def _evaluate_query(query: Query) -> Column:
    if isinstance(query, str):
        return F.zeroifnull(F.col("postings")[query])
    bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    return reduce(
        lambda a, b: getattr(a, bitwise_op)(b), map(_evaluate_query, query.terms)
    )


def _split_by_matches(rule: Rule, rank: int) -> Column:
    """Split the text into a rule's matches and the gaps before them, or return null if none match."""
    text = F.col("text").cast("string")
    pattern = F.lit(rule.pattern)
    found = F.struct(
        F.lit(rank).alias("rank"),
        F.lit(rule.kind).alias("kind"),
        F.lit(rule.min_length).alias("min_length"),
        F.split(text, pattern).alias("gaps"),
        F.regexp_extract_all(text, pattern, 0).alias("matches"),
        F.regexp_extract_all(text, pattern, rule.group).alias("values"),
    )
    return F.when(F.regexp_like(text, pattern), found)


def _match_spans(found: Column) -> Column:
    """Convert a rule's matches to spans with code point and byte offsets.

    Spark does not return the offset of each match, so offsets are derived from the cumulative
    lengths of the gaps and matches.
    """

    def compute_end_offsets(length_fn) -> Column:
        return cumulative_sums(
            F.transform(
                found["matches"],
                lambda match, i: length_fn(found["gaps"][i]) + length_fn(match),
            )
        )

    def build_spans(end_offsets: Column) -> Column:
        def build_span(match: Column, i: Column) -> Column:
            span = F.struct(
                (end_offsets[0][i] - F.length(match)).alias("start"),
                found["rank"].alias("rank"),
                end_offsets[0][i].alias("end"),
                found["kind"].alias("kind"),
                (end_offsets[1][i] - F.octet_length(match)).alias("start_byte"),
                end_offsets[1][i].alias("end_byte"),
            )
            return F.when(F.length(found["values"][i]) >= found["min_length"], span)

        return F.array_compact(F.transform(found["matches"], build_span))

    return bind(
        F.array(compute_end_offsets(F.length), compute_end_offsets(F.octet_length)),
        build_spans,
    )
