"""Equi-joins with a configurable join method. All methods return the same rows.

``default``
    No hint: Spark's planner and adaptive query execution choose the strategy.
``auto``
    ``broadcast`` if Spark estimates that the right side is small, otherwise ``salted``.
``salted``
    A shuffle join that salts hot keys to spread their rows across many tasks.
``merge``, ``shuffle_hash``
    A salted shuffle, then a sort-merge join or a hash join.
``repartition``
    A salted shuffle into a given number of partitions, then a hash join.
``broadcast``, ``shuffle_replicate_nl``
    Replicates the right side to every task for a hash join or a nested loop join. Falls back to
    ``merge`` if that side is too large. The nested loop join is only useful for comparison.
"""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from beatbook.operators.reshape import unused_name
from beatbook.operators.skew import salt_hot_keys, shuffle_partitions

JOIN_METHODS = (
    "auto",
    "default",
    "salted",
    "merge",
    "shuffle_hash",
    "repartition",
    "broadcast",
    "shuffle_replicate_nl",
)

REPLICATION_LIMIT_BYTES = 64 * 2**20

_REPLICATING_METHODS = ("broadcast", "shuffle_replicate_nl")
# Spark estimates sizes from compressed files, so apply this safety factor before trusting them.
_ESTIMATE_MARGIN = 256

log = logging.getLogger(__name__)


def check_join_method(method: str) -> None:
    """Raise ValueError if ``method`` is not a supported join method."""
    if method not in JOIN_METHODS:
        raise ValueError(
            f"Unknown join method {method!r}; choose from {', '.join(JOIN_METHODS)}"
        )


def join_with(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    method: str = "auto",
    how: str = "inner",
    partitions: int | None = None,
    limit_bytes: int | None = None,
    many_to_many: bool = False,
) -> DataFrame:
    """Join a large table on the left to a lookup table on the right.

    ``on`` is either a list of shared join keys, which appear once in the result, or a mapping from
    left to right column names, which are all kept. ``how`` is inner, left, left_semi or left_anti.
    ``partitions`` applies to the ``repartition`` method and defaults to the session's setting.
    With ``many_to_many``, hot keys on the right side are salted too.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join can't be made by every method")
    method = resolve_join_method(right, method, limit_bytes)
    if method == "default":
        return _join(left, right, on, how)
    if method in _REPLICATING_METHODS:
        return _join(left, right.hint(method), on, how)
    return _salted_join(left, right, on, how, method, partitions, many_to_many)


def resolve_join_method(
    right: DataFrame, method: str, limit_bytes: int | None = None
) -> str:
    """Return the method :func:`join_with` will use, given the requested one and the right side."""
    check_join_method(method)
    if method == "auto":
        method = "broadcast" if _spark_would_broadcast(right) else "salted"
    limit_bytes = limit_bytes or REPLICATION_LIMIT_BYTES
    if method in _REPLICATING_METHODS and not is_smaller_than(right, limit_bytes):
        log.warning(
            "The right side is too large for a %s join; shuffling instead", method
        )
        return "merge"
    return method


def is_smaller_than(table: DataFrame, limit_bytes: int) -> bool:
    """Check whether a table fits in ``limit_bytes``. Runs a job if the estimate is inconclusive."""
    estimate = _estimated_bytes(table)
    if estimate * _ESTIMATE_MARGIN <= limit_bytes:
        return True
    if estimate > limit_bytes and _is_bare_scan(table):
        return False
    row_bytes = F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= limit_bytes


def _estimated_bytes(table: DataFrame) -> int:
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _is_bare_scan(table: DataFrame) -> bool:
    return table._jdf.queryExecution().optimizedPlan().nodeName() == "LogicalRelation"


def _spark_would_broadcast(table: DataFrame) -> bool:
    sql_conf = table.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(table) <= sql_conf.autoBroadcastJoinThreshold()


def _join(
    left: DataFrame, right: DataFrame, on: Sequence[str] | Mapping[str, str], how: str
) -> DataFrame:
    if isinstance(on, Mapping):
        return left.join(
            right, [left[lkey] == right[rkey] for lkey, rkey in on.items()], how
        )
    return left.join(right, list(on), how)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str,
    method: str,
    partitions: int | None,
    many_to_many: bool,
) -> DataFrame:
    left_keys = list(on)
    right_keys = list(on.values()) if isinstance(on, Mapping) else left_keys
    partitions = partitions or shuffle_partitions(left.sparkSession)
    salt = unused_name("_salt", left, right)
    right_salt = f"{salt}_right"
    left, right = salt_hot_keys(
        left, right, left_keys, right_keys, partitions, salt, many_to_many
    )
    if method == "repartition":
        left = left.repartition(partitions, *left_keys, salt)
        right = right.repartition(partitions, *right_keys, salt).hint("shuffle_hash")
    elif method != "salted":
        right = right.hint(method)
    if isinstance(on, Mapping):
        right = right.withColumnRenamed(salt, right_salt)
        on = {**on, salt: right_salt}
    else:
        on = [*on, salt]
    return _join(left, right, on, how).drop(salt, right_salt)
