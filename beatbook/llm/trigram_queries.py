"""Translate a regular expression into a query for the trigrams a matching text must contain.

This follows Cox, "Regular expression matching with a trigram index" (2012). A query may produce
false positives, but never false negatives. Its trigrams are lowercase ASCII.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _parser as syntax

_MAX_EXACT_STRINGS = 64
_MAX_CHAR_CLASS_SIZE = 8
# Java and Python parse nested character classes, class intersections and comments differently.
_INCOMPATIBLE_SYNTAX = re.compile(r"&&|\[\^?\]?(?:\\.|[^\]\\])*\[|\(\?[a-z]*x")


@dataclass(frozen=True)
class AllOf:
    """An AND query, which matches if every term matches."""

    terms: frozenset


@dataclass(frozen=True)
class AnyOf:
    """An OR query, which matches if at least one term matches."""

    terms: frozenset


Query = str | AllOf | AnyOf

MATCH_ALL = AllOf(frozenset())


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, falling back to :data:`MATCH_ALL`."""
    if _INCOMPATIBLE_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def trigrams_in(query: Query) -> set[str]:
    """Return all trigrams referenced by a query."""
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_in, query.terms))


def _combine(query_type: type, queries: Iterable[Query]) -> Query:
    terms = set()
    for query in queries:
        terms |= query.terms if isinstance(query, query_type) else {query}
    if MATCH_ALL in terms:
        return MATCH_ALL
    return terms.pop() if len(terms) == 1 else query_type(frozenset(terms))


def _sequence_query(items: Iterable) -> Query:
    """Expand runs of items into small sets of exact strings, and require one string from each set."""
    queries, run_strings = [], {""}
    for item in items:
        strings = _expand_item(item)
        if extended := _product(run_strings, strings):
            run_strings = extended
            continue
        queries += [
            _strings_query(run_strings),
            MATCH_ALL if strings else _item_query(item),
        ]
        run_strings = strings or {""}
    return _combine(AllOf, [*queries, _strings_query(run_strings)])


def _item_query(item: tuple) -> Query:
    match item:
        case (syntax.SUBPATTERN, (*_, body)) | (syntax.ATOMIC_GROUP, body):
            return _sequence_query(body)
        case syntax.BRANCH, (_, branches):
            return _combine(AnyOf, map(_sequence_query, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT, (
            min_count,
            _,
            body,
        ):
            return _sequence_query([*body] * min(min_count, 3))
    return MATCH_ALL


def _strings_query(strings: set[str]) -> Query:
    minimal_strings = [
        s for s in strings if not any(other in s for other in strings - {s})
    ]
    return _combine(
        AnyOf,
        (
            _combine(AllOf, (s[i : i + 3] for i in range(len(s) - 2)))
            for s in minimal_strings
        ),
    )


def _expand_item(item: tuple) -> set[str] | None:
    """Return every string an item can match, lowercased, or None if they can't be enumerated."""
    match item:
        case syntax.LITERAL, code if " " <= chr(code) <= "~":
            return {chr(code).lower()}
        case syntax.RANGE, (low, high) if high - low < _MAX_CHAR_CLASS_SIZE:
            return _union(
                _expand_item((syntax.LITERAL, code)) for code in range(low, high + 1)
            )
        case syntax.IN, members:
            return _union(map(_expand_item, members), _MAX_CHAR_CLASS_SIZE)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT, _:
            return {""}
        case syntax.SUBPATTERN, (*_, body):
            return _expand_sequence(body)
        case syntax.BRANCH, (_, branches):
            return _union(map(_expand_sequence, branches))
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT, (min_count, max_count, body) if (
            max_count <= 3
        ):
            return _union(
                _expand_sequence([*body] * n) for n in range(min_count, max_count + 1)
            )
    return None


def _expand_sequence(items: Iterable) -> set[str] | None:
    strings = {""}
    for item in items:
        strings = _product(strings, _expand_item(item))
    return strings


def _product(prefixes: set[str] | None, suffixes: set[str] | None) -> set[str] | None:
    if (
        prefixes is None
        or suffixes is None
        or len(prefixes) * len(suffixes) > _MAX_EXACT_STRINGS
    ):
        return None
    return {prefix + suffix for prefix in prefixes for suffix in suffixes}


def _union(
    alternatives: Iterable[set[str] | None], limit: int = _MAX_EXACT_STRINGS
) -> set[str] | None:
    alternatives = list(alternatives)
    if None in alternatives or len(strings := set().union(*alternatives)) > limit:
        return None
    return strings
