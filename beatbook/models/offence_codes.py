"""Predict an incident's offence code from its method codes.

The model is multinomial naive Bayes, stored as tables derived from counts. Each block of code sets
is joined only to the model rows it needs, so it scales to any number of codes and offences.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import has_method_codes, method_codes
from beatbook.models.training import read_training_and_scoring, weighted_examples
from beatbook.operators.aggregates import sum_of
from beatbook.operators.joins import join_with
from beatbook.sources import scratch
from beatbook.sources.tables import Source

_SMOOTHING = 0.1
# Approximate size of one scoring group. Blocks and bands are added as codes and offences grow.
_CODES_PER_BLOCK = 2**18
_OFFENCES_PER_BAND = 256


def suggest_offence_from_mo_codes(spark: SparkSession, source: Source) -> DataFrame:
    """Predict offences for the newer shard, to impute missing codes and detect miscoded records.

    The prediction is the most likely offence among those that co-occur with any of the row's method
    codes in training. Ties go to the smallest offence code. If all of a row's codes are unseen, it
    falls back to the most frequent offence.
    """
    training_df, scoring_df = read_training_and_scoring(spark, source)
    examples = weighted_examples(
        training_df.filter(has_method_codes() & F.col("crm_cd").isNotNull()),
        [method_codes().alias("codes"), F.col("crm_cd").alias("offence")],
    )
    likelihoods, priors = _fit_naive_bayes(examples)
    default_offence = priors.orderBy(F.desc("prior"), "offence").first().offence
    incident_baskets = scoring_df.filter(has_method_codes()).select(
        "dr_no", "crm_cd", F.array_join(method_codes(), " ").alias("basket")
    )
    predictions = _predict_offences(
        incident_baskets.select("basket").distinct(), likelihoods, priors
    )
    return join_with(
        incident_baskets, predictions, ["basket"], "salted", "left"
    ).select(
        "dr_no",
        "crm_cd",
        F.coalesce("offence", F.lit(default_offence)).alias("suggested_cd"),
    )


def _fit_naive_bayes(examples: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the log-likelihood and log-prior tables, up to an additive constant.

    Each offence has a log ``prior`` and a baseline log-likelihood, ``unseen``, for codes never
    observed with it. Each observed ``code`` adds its ``gain`` to that baseline.
    """
    likelihoods = scratch.materialize(
        examples.select("offence", "weight", F.explode("codes").alias("code"))
        .groupBy("code", "offence")
        .agg(F.log1p(F.sum("weight") / _SMOOTHING).alias("gain"))
    )
    vocab_size = likelihoods.select("code").distinct().count()
    code_count = F.sum(F.col("weight") * F.size("codes"))
    priors = examples.groupBy("offence").agg(
        F.log(sum_of("weight")).alias("prior"),
        F.log(_SMOOTHING / (code_count + _SMOOTHING * vocab_size)).alias("unseen"),
    )
    return likelihoods, scratch.materialize(priors)


def _predict_offences(
    baskets: DataFrame, likelihoods: DataFrame, priors: DataFrame
) -> DataFrame:
    """Predict the most likely ``offence`` for each basket with at least one known code.

    A common code co-occurs with nearly every offence, so one row per basket, code and offence would
    be far larger than the input. Instead, each block of baskets is cogrouped with each band of
    offences. A group receives the likelihoods of its codes once and returns one row per basket.
    """
    baskets, codes = scratch.materialize(baskets), F.split("basket", " ")
    num_blocks = (
        1 + (baskets.agg(F.sum(F.size(codes))).first()[0] or 0) // _CODES_PER_BLOCK
    )
    num_bands = 1 + priors.count() // _OFFENCES_PER_BAND
    block = F.pmod(F.xxhash64("basket"), F.lit(num_blocks))
    band = F.pmod(F.hash("offence"), F.lit(num_bands))
    block_codes = baskets.select(
        block.alias("block"), F.explode(codes).alias("code")
    ).distinct()
    model = join_with(
        join_with(block_codes, likelihoods, ["code"]), priors, ["offence"], "broadcast"
    )
    all_bands = F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1)))
    grouped_baskets, grouped_model = (
        df.repartition(num_blocks * num_bands, "block", "band").groupBy("block", "band")
        for df in (
            baskets.select("basket", block.alias("block"), all_bands.alias("band")),
            model.withColumn("band", band),
        )
    )
    return (
        _predict_band(grouped_baskets, grouped_model)
        .groupBy("basket")
        .agg(F.min(F.struct("cost", "offence"))["offence"].alias("offence"))
    )


def _predict_band(
    grouped_baskets: GroupedData, grouped_model: GroupedData
) -> DataFrame:
    """Find the lowest-cost offence for each basket within each band.

    Costs are rounded to single precision so that summation order doesn't affect tie-breaking.
    The UDF is nested so that executors don't need this package installed.
    """

    def score_baskets(baskets: pa.Table, model: pa.Table) -> pa.Table:
        codes = pc.split_pattern(baskets["basket"].combine_chunks(), " ")
        sizes = codes.value_lengths().to_numpy()
        encoded_codes = codes.flatten().dictionary_encode()
        basket_indices = np.repeat(np.arange(len(sizes)), sizes)
        code_indices = encoded_codes.indices.to_numpy()
        terms = model.select(["offence", "prior", "unseen", "gain"]).to_pandas()
        terms["place"] = pc.index_in(model["code"], encoded_codes.dictionary).to_numpy()
        min_cost = np.full(len(sizes), np.inf, np.float32)
        best_offence = np.zeros(len(sizes), np.int32)
        for (offence, prior, unseen), offence_terms in terms.groupby(
            ["offence", "prior", "unseen"]
        ):
            code_gains = np.bincount(
                offence_terms["place"],
                offence_terms["gain"],
                len(encoded_codes.dictionary),
            )
            basket_gains = np.bincount(basket_indices, code_gains[code_indices])
            cost = -(prior + sizes * unseen + basket_gains).astype(np.float32)
            is_better = (basket_gains > 0) & (cost < min_cost)
            min_cost[is_better], best_offence[is_better] = cost[is_better], offence
        scored = pa.table(
            {"basket": baskets["basket"], "cost": min_cost, "offence": best_offence}
        )
        return scored.filter(np.isfinite(min_cost))

    return grouped_baskets.cogroup(grouped_model).applyInArrow(
        score_baskets, "basket string, cost float, offence int"
    )
