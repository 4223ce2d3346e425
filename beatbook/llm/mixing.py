"""Mix sources to target weights by Sainte-Laguë apportionment, using built-in Spark functions.

The mix is a sequence of fixed-size token blocks. Each source's target is divided by 1, 3, 5 and so
on, and blocks are allocated in descending order of these quotients (bids). Every prefix of that
sequence is itself an apportionment, so each shard gets integer quotas that are close to the
weights. A source whose target is less than one block gets a partial block of that size at the end.

Each source's documents form a circular sequence in seeded order. Its quotas are filled with
consecutive blocks from a seeded starting block, so no token repeats until all have been used, and
at most two documents per source are truncated.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from beatbook.llm.grouping import settle
from beatbook.operators.joins import REPLICATION_LIMIT_BYTES, is_smaller_than
from beatbook.operators.numbering import number_rows
from beatbook.operators.skew import shuffle_partitions

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MAX_REPEATS = 2
BLOCK_TOKENS = 1024
BLOCKS_PER_SHARD = 4096

Weights = Sequence[float] | Mapping[str | None, float]

# The block size is reduced if the average source would get fewer blocks than this.
_MIN_BLOCKS_PER_SOURCE = 512
_BIDS_PER_ROW = 2**14
_STRIPES_PER_PARTITION = 4
_RUN_COLUMNS = ("run_start", "run_end")


@dataclass(frozen=True)
class MixPlan:
    """The tokens sampled from each document and their placement in the mix.

    ``documents`` holds each input row as the struct ``document``, with its ``size``, its source's
    ``source_size`` and ``target``, and the number of tokens ``taken``, including repeats.
    ``blocks`` maps each ``block`` to its ``shard`` and ``source``, and ``quotas`` counts the
    ``blocks`` per shard and source. ``circles`` holds each row's ``offset`` in its source's
    circular token sequence, which is sampled from ``run_start`` to ``run_end``.
    """

    documents: DataFrame
    blocks: DataFrame
    quotas: DataFrame
    circles: DataFrame
    block_tokens: int

    def whole_documents(self) -> DataFrame:
        """Return each input row as many times as it is sampled, with its repeats adjacent.

        A truncated copy counts if at least half of its tokens are sampled.
        """
        num_copies = F.round(F.try_divide("taken", "size")).cast("int")
        return self.documents.select(F.inline(F.array_repeat("document", num_copies)))

    def pieces(self) -> DataFrame:
        """Return the token spans in each ``block`` of each ``shard``, for a writer to assemble.

        Each span places ``n_tokens`` of ``doc_id``, starting at ``first_token``, at ``position``.
        """
        epochs = F.expr("sequence(0L, run_end div source_size)")
        size = self.block_tokens
        return (
            self.circles.filter("size > 0")
            .withColumn("lap", F.explode(epochs))
            .withColumn("head", F.expr("lap * source_size + offset - run_start"))
            .withColumn("low", F.expr("greatest(head, 0)"))
            .withColumn("high", F.expr("least(head + size, run_end - run_start)"))
            .filter("low < high")
            .withColumn(
                "seat",
                F.expr(f"explode(sequence(low div {size}, (high - 1) div {size}))"),
            )
            .withColumn("low", F.greatest("low", F.col("seat") * size))
            .withColumn("high", F.least("high", (F.col("seat") + 1) * size))
            .join(self.blocks, ["source_key", "seat"])
            .selectExpr(
                "shard",
                "block",
                f"low % {size} AS position",
                "document.doc_id",
                "low - head AS first_token",
                "high - low AS n_tokens",
            )
        )


def plan_mix(
    documents: DataFrame,
    size: Column,
    weights: Weights = WEIGHTS,
    share: float = SHARE,
    max_repeats: int = MAX_REPEATS,
    block_tokens: int = BLOCK_TOKENS,
    blocks_per_shard: int = BLOCKS_PER_SHARD,
    seed: int = 0,
) -> MixPlan:
    """Plan a weighted mix of documents, each with a ``doc_id``, a ``source`` and ``size`` tokens.

    ``weights`` is either a mapping from source to weight, defaulting to 0, or a sequence cycled
    over the sources in code point order, nulls last. The token budget is ``share`` times the corpus
    size, split by weight. Each target is capped at ``max_repeats`` times its source's size, and the
    excess is redistributed by weight. Blocks hold ``block_tokens`` tokens, or fewer in a small
    corpus. Regardless of block size, a source with a positive target provides at least one token.

    A null source is treated as a separate source. A null size counts as 0, and such rows are never
    sampled. Tied quotients go to the earlier source. Duplicate rows and rows with null ids count as
    documents. Other columns are passed through, and empty input produces an empty mix. The result
    is independent of input partitioning.
    """
    if min(share, max_repeats, block_tokens, blocks_per_shard) <= 0:
        raise ValueError(
            "The share, the repeats and the block and shard sizes must be positive"
        )
    # Split the seeded order into hash ranges (stripes) to sum one source's sizes across many tasks.
    stripe_bits = (
        _STRIPES_PER_PARTITION * shuffle_partitions(documents.sparkSession)
    ).bit_length()
    rows = (
        documents.select(
            F.struct("*").alias("document"),
            _source_key(F.col("source")).alias("source_key"),
            F.zeroifnull(size).cast("long").alias("size"),
        )
        .withColumn("draw", F.xxhash64(F.lit(seed), "document.doc_id", "size"))
        .withColumn("stripe", F.shiftright("draw", 64 - stripe_bits))
    )
    stripes = settle(
        rows.groupBy("source_key", "stripe").agg(F.sum("size").alias("tokens"))
    )
    sources = settle(_compute_source_targets(stripes, weights, share, max_repeats))

    total, num_sources = (
        sources.filter("target > 0").agg(F.sum("target"), F.count("*")).first()
    )
    mean_target = round(total or 0, 3) / max(num_sources, 1)
    block_tokens = max(1, min(block_tokens, int(mean_target / _MIN_BLOCKS_PER_SOURCE)))
    blocks = _apportion_blocks(sources, block_tokens, num_sources)
    blocks = blocks.withColumn("shard", F.expr(f"block div {blocks_per_shard}"))
    quotas = blocks.groupBy("shard", "source_key", "source").agg(
        F.count("*").alias("blocks")
    )

    offsets = settle(
        _with_stripe_offsets(stripes, _select_runs(sources, quotas, block_tokens, seed))
    )
    row_offsets = _with_row_offsets(rows, offsets)
    return MixPlan(
        _with_tokens_taken(rows, offsets),
        blocks,
        quotas.drop("source_key"),
        row_offsets,
        block_tokens,
    )


def _source_key(source: Column) -> Column:
    """Build a non-null join key that sorts the null source after all named sources."""
    return F.coalesce(F.concat(F.lit("+"), source.cast("string")), F.lit("null"))


def _weight(weights: Weights) -> Column:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("There must be weights, and none below 0")
    weight_array = F.lit([float(value) for value in values])
    if isinstance(weights, Mapping):
        keys = F.array(*(_source_key(F.lit(source)) for source in weights))
        return F.zeroifnull(F.map_from_arrays(keys, weight_array)[F.col("source_key")])
    return weight_array[
        (F.row_number().over(Window.orderBy("source_key")) - 1) % len(values)
    ]


def _compute_source_targets(
    stripes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    """Compute each source's ``cap``, and its ``target`` by water-filling.

    Sources reach their caps in order of cap divided by weight. Assuming that all preceding sources
    are capped gives a candidate number of tokens per unit of weight, and the largest candidate is
    the correct one. The unpartitioned windows run in one task but see only one row per source.
    """
    fill_order = Window.orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), "source_key"
    )
    prior = fill_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = fill_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    budget = share * F.sum("source_size").over(all_rows) - F.zeroifnull(
        F.sum("cap").over(prior)
    )
    remaining_weight = F.sum("weight").over(all_rows) - F.zeroifnull(
        F.sum("weight").over(prior)
    )
    fair_share = F.zeroifnull(F.col("weight") * F.max("level").over(all_rows))
    return (
        stripes.groupBy("source_key")
        .agg(F.sum("tokens").alias("source_size"))
        .withColumns(
            {"weight": _weight(weights), "cap": max_repeats * F.col("source_size")}
        )
        .withColumn("level", F.try_divide(budget, remaining_weight))
        .select(
            "source_key",
            "source_size",
            "cap",
            F.least("cap", fair_share).alias("target"),
        )
    )


def _apportion_blocks(
    sources: DataFrame, block_tokens: int, num_sources: int
) -> DataFrame:
    """Assign each ``block`` a source and a ``seat``, its zero-based index within that source.

    A source gets no more blocks than its cap allows, and at most ``num_sources`` above its quota.
    Partial blocks are ranked first so that they are always allocated, then moved to the end.
    """
    active = sources.filter("target > 0").withColumn(
        "is_short", F.col("target") < block_tokens
    )
    num_short, tokens = active.selectExpr(
        "count_if(is_short)", "sum(if(is_short, 0, target))"
    ).first()
    num_blocks = num_short + math.floor(round(tokens or 0, 3) / block_tokens + 0.5)
    cap, quota = (F.ceil(F.col(column) / block_tokens) for column in ("cap", "target"))
    last_index = F.least(F.col("first") + _BIDS_PER_ROW, "bids") - 1
    limit = F.when(F.col("is_short"), 1).otherwise(
        F.least(cap, quota + num_sources - num_short)
    )
    quotients = (
        active.withColumn("bids", limit)
        .withColumn(
            "first", F.expr(f"explode(sequence(0L, bids - 1, {_BIDS_PER_ROW}))")
        )
        .repartition(shuffle_partitions(sources.sparkSession), "source_key", "first")
        .withColumn("seat", F.explode(F.sequence("first", last_index)))
        .selectExpr(
            "source_key", "seat", "is_short", "target / (2 * seat + 1) AS quotient"
        )
    )
    source = F.when(
        F.col("source_key").startswith("+"), F.substr("source_key", F.lit(2))
    )
    block = F.pmod(F.col("rank") - 1 - num_short, F.lit(max(num_blocks, 1)))
    return (
        number_rows(
            quotients,
            [F.desc("is_short"), F.desc("quotient"), F.asc("source_key")],
            "rank",
        )
        .filter(F.col("rank") <= num_blocks)
        .select(block.alias("block"), source.alias("source"), "source_key", "seat")
    )


def _select_runs(
    sources: DataFrame, quotas: DataFrame, block_tokens: int, seed: int
) -> DataFrame:
    """Select the token range (run) to sample from each source, with a seeded start and a cap."""
    block_counts = quotas.groupBy("source_key").agg(F.sum("blocks").alias("blocks"))
    num_starts = F.greatest(F.ceil(F.col("source_size") / block_tokens), F.lit(1))
    start = F.pmod(F.xxhash64(F.lit(seed), "source_key"), num_starts) * block_tokens
    per_block = F.least(
        F.greatest(F.round("target").cast("long"), F.lit(1)), F.lit(block_tokens)
    )
    end = start + F.least(F.zeroifnull("blocks") * per_block, "cap")
    return sources.join(block_counts, "source_key", "left").select(
        "source_key",
        "source_size",
        "target",
        start.alias("run_start"),
        end.alias("run_end"),
    )


def _sum_preceding_rows(column: str, window: WindowSpec) -> Column:
    return F.zeroifnull(
        F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1))
    )


def _with_stripe_offsets(stripes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each stripe's token ``offset`` within its source, joined with the source's run."""
    offset = _sum_preceding_rows(
        "tokens", Window.partitionBy("source_key").orderBy("stripe")
    )
    return stripes.select("source_key", "stripe", offset.alias("offset")).join(
        runs, "source_key"
    )


def _with_row_offsets(rows: DataFrame, stripes: DataFrame) -> DataFrame:
    """Add each row's token ``offset`` in its source, and the source's run. Shuffles the rows."""
    stripe_window = Window.partitionBy("source_key", "stripe").orderBy(
        "draw", "document.doc_id"
    )
    return rows.join(stripes, ["source_key", "stripe"]).withColumn(
        "offset", F.col("offset") + _sum_preceding_rows("size", stripe_window)
    )


def _with_tokens_taken(rows: DataFrame, stripes: DataFrame) -> DataFrame:
    """Add ``taken``, the number of tokens that the source's run samples from each row.

    All documents in a stripe are sampled equally often unless the run starts or ends there. Only
    those two boundary stripes per source are shuffled, provided the per-source table is small
    enough to broadcast.
    """

    def find_stripe(bound: str) -> Column:
        return F.expr(
            f"max(stripe) FILTER (WHERE offset <= try_mod({bound}, source_size))"
        )

    def count_taken(df: DataFrame, last_epoch_sql: Callable[[str], str]) -> DataFrame:
        start, end = (
            F.expr(
                f"if(size = 0, 0, {bound} div source_size * size + {last_epoch_sql(bound)})"
            )
            for bound in _RUN_COLUMNS
        )
        tokens = (end - start).alias("taken")
        return df.select("document", "size", "source_size", "target", tokens)

    def by_offset(bound: str) -> str:
        return f"least(greatest({bound} % source_size - offset, 0), size)"

    def by_stripe(bound: str) -> str:
        return f"if(stripe < {bound}_stripe, size, 0)"

    run_bounds = settle(
        stripes.groupBy("source_key", "source_size", "target", *_RUN_COLUMNS).agg(
            *(find_stripe(bound).alias(f"{bound}_stripe") for bound in _RUN_COLUMNS)
        )
    )
    if not is_smaller_than(run_bounds, REPLICATION_LIMIT_BYTES):
        return count_taken(_with_row_offsets(rows, stripes), by_offset)
    joined = rows.join(F.broadcast(run_bounds), "source_key")
    is_boundary = F.expr("stripe <=> run_start_stripe OR stripe <=> run_end_stripe")
    boundary_rows = _with_row_offsets(
        joined.filter(is_boundary).select(*rows.columns), stripes
    )
    return count_taken(joined.filter(~is_boundary), by_stripe).union(
        count_taken(boundary_rows, by_offset)
    )
