"""Detect inconsistent field combinations in reports awaiting review."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.models.anomalies import FEATURES, explode_features
from beatbook.operators.aggregates import count_as
from beatbook.operators.joins import join_with
from beatbook.sources import scratch
from beatbook.sources.tables import Source, read_incidents, read_table

_REPORT_COLUMNS = (
    "dr_no",
    "crm_cd",
    "premis_cd",
    "time_occ",
    "weapon_used_cd",
    "mocodes",
)
# Smoothing pseudo-count added to each offence, spread according to the citywide distribution.
_PRIOR_ROWS = 10


def intake_mismatch_scores(spark: SparkSession, source: Source) -> DataFrame:
    """Score reports awaiting review by how inconsistent their features are with their offence.

    A mismatched report contains individually common values, so rarity alone can't detect it.
    Instead, each term of ``score`` is a log-likelihood ratio in bits: a value's probability across
    all filed incidents versus its probability given the report's offence. Method codes are
    averaged. A positive score means the values fit the citywide distribution better than the
    offence's. Unseen values and offences contribute 0.

    Only the two incident shards are used for training. Reports that are identical in every output
    column are collapsed into one row, with their count in ``row_count``.
    """
    training_features = explode_features(read_incidents(spark, source)).filter(
        "aspect > 0"
    )
    counts = scratch.materialize(
        training_features.groupBy(training_features.columns).agg(count_as("rows"))
    )
    intake = read_table(spark, source, "incidents_intake")
    reports = intake.groupBy(*_REPORT_COLUMNS).agg(count_as("row_count"))
    report_features = explode_features(reports, reports.columns).filter("aspect > 0")
    for name, keys in {
        "with_both": ["aspect", "offence", "value"],
        "with_offence": ["aspect", "offence"],
        "with_value": ["aspect", "value"],
        "in_all": ["aspect"],
    }.items():
        totals = counts.groupBy(*keys).agg(F.sum("rows").alias(name))
        report_features = join_with(report_features, totals, keys, "broadcast", "left")

    score_cols = {
        f"{feature}_bits": F.zeroifnull(
            F.avg(F.when(F.col("aspect") == index, _mismatch_bits()))
        )
        for index, feature in enumerate(FEATURES[1:], start=1)
    }
    return (
        report_features.groupBy(*reports.columns)
        .agg(*(bits.alias(name) for name, bits in score_cols.items()))
        .withColumn("score", F.expr(" + ".join(score_cols)))
    )


def _mismatch_bits() -> Column:
    citywide_prob = F.col("with_value") / F.col("in_all")
    smoothed_count = F.zeroifnull("with_both") + _PRIOR_ROWS * citywide_prob
    return F.zeroifnull(
        F.log2(citywide_prob * (F.col("with_offence") + _PRIOR_ROWS) / smoothed_count)
    )
