"""Compute anomaly scores for incidents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from beatbook.functions.codes import method_codes
from beatbook.functions.dates import extract_hour
from beatbook.operators.aggregates import count_as
from beatbook.operators.joins import join_with
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents

FEATURES = ("offence", "place", "time", "weapon", "method")

_FEATURE_COLUMNS = ("offence", "aspect", "value")
_JOIN_KEYS = ("offence", "value")


def _scalar_features() -> list[Column]:
    """Return the offence, premises type, hour and weapon features of an incident.

    Values are hashed so that they share one data type and null is treated as its own category.
    """
    return [
        F.xxhash64(value)
        for value in ("crm_cd", "premis_cd", extract_hour(), "weapon_used_cd")
    ]


def _method_features() -> Column:
    return F.transform(method_codes(), lambda code: F.xxhash64(code))


def explode_features(
    incidents: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode each incident into one row per scalar feature and method code.

    The result has ``passthrough_cols``, ``offence``, ``aspect`` (the feature index) and ``value``.
    """
    features = F.concat(F.array(*_scalar_features()), _method_features())
    return incidents.select(
        *passthrough_cols,
        F.xxhash64("crm_cd").alias("offence"),
        F.posexplode(features).alias("aspect", "value"),
    ).withColumn("aspect", F.least("aspect", F.lit(FEATURES.index("method"))))


def compute_feature_surprisal(incidents: DataFrame) -> DataFrame:
    """Compute the surprisal in ``bits`` of each offence, and of other features given the offence.

    ``excess`` is the surprisal above the feature's mean, since some features, such as the hour,
    always have high surprisal.
    """
    row_count, bits = F.col("rows"), F.col("bits")
    is_offence = F.col("aspect") == FEATURES.index("offence")
    offence_count = F.sum(F.when(is_offence, row_count)).over(
        Window.partitionBy("offence")
    )
    total_count = F.when(is_offence, incidents.count()).otherwise(offence_count)
    feature_window = Window.partitionBy("aspect", F.when(~is_offence, F.col("offence")))
    mean_bits = F.sum(row_count * bits).over(feature_window) / F.sum(row_count).over(
        feature_window
    )
    return (
        explode_features(incidents)
        .groupBy(*_FEATURE_COLUMNS)
        .agg(count_as("rows"))
        .withColumn("bits", F.log2(total_count / row_count))
        .select(*_FEATURE_COLUMNS, "bits", (bits - mean_bits).alias("excess"))
    )


def unusual_incident_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Compute an anomaly score for each incident from its offence, place, time, weapon and method.

    ``score`` is in bits, so each extra bit halves the likelihood. It sums the surprisal of the
    offence and, conditional on that offence, of the premises type, hour, weapon and rarest method
    code. Each term has its own column, and ``oddest_aspect`` names the feature with the highest
    excess surprisal.
    """
    incidents = read_incidents(spark, source, with_shard=True)
    surprisal = scratch.materialize(compute_feature_surprisal(incidents))
    join_keys = {
        "offence": F.xxhash64("crm_cd"),
        "mocodes": F.coalesce("mocodes", F.lit("")),
    }
    scored = incidents.withColumns(join_keys)
    method_surprisal = scratch.materialize(_compute_method_surprisal(scored, surprisal))
    scored = join_with(scored, method_surprisal, list(join_keys), how="left").fillna(
        0, ["method_bits"]
    )
    for index, (feature, value) in enumerate(zip(FEATURES, _scalar_features())):
        lookup = surprisal.filter(F.col("aspect") == index).selectExpr(
            "offence", "value", f"bits AS {feature}_bits", f"excess AS {feature}_excess"
        )
        scored = join_with(
            scored.withColumn("value", value), lookup, _JOIN_KEYS, "broadcast"
        )

    score_cols = [f"{feature}_bits" for feature in FEATURES]
    excess_structs = ", ".join(
        f"struct({name}_excess AS excess, '{name}' AS name)" for name in FEATURES
    )
    return scored.selectExpr(
        "shard",
        "dr_no",
        "crm_cd",
        f"{' + '.join(score_cols)} AS score",
        f"greatest({excess_structs}).name AS oddest_aspect",
        *score_cols,
    )


def _compute_method_surprisal(incidents: DataFrame, surprisal: DataFrame) -> DataFrame:
    """Compute the surprisal of the rarest code for each distinct (``offence``, ``mocodes``) pair."""
    pairs = incidents.select("offence", "mocodes").distinct()
    lookup = surprisal.filter(F.col("aspect") == FEATURES.index("method"))
    return (
        join_with(
            pairs.withColumn("value", F.explode(_method_features())),
            lookup,
            _JOIN_KEYS,
            "broadcast",
        )
        .groupBy("offence", "mocodes")
        .agg(F.max("bits").alias("method_bits"), F.max("excess").alias("method_excess"))
    )
