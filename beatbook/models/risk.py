"""Predict the probability that an incident involves a gun or ends in an arrest."""

from collections.abc import Mapping

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatbook.functions.codes import ARREST_STATUS, is_gun
from beatbook.functions.dates import get_day_part
from beatbook.models.training import read_training_and_scoring, weighted_examples
from beatbook.sources.tables import Source

# Feature hashing keeps the model size fixed regardless of category cardinality.
_NUM_FEATURES = 2**16
# Precision of the Gaussian (L2) prior on each coefficient. Shrinks rare categories to the mean.
_PRIOR_PRECISION = 2.0
_MAX_ITERATIONS = 1000
# Log-odds are clipped to this bound, and rounded to build the calibration histogram.
_MAX_LOG_ODDS = 30.0
_LOG_ODDS_DECIMALS = 2


def _feature_columns() -> dict[str, Column]:
    return {
        "offence": F.col("crm_cd"),
        "premise": F.col("premis_cd"),
        "day_part": get_day_part(),
        "precinct": F.col("area"),
    }


def with_probability(
    training_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
) -> DataFrame:
    """Fit a logistic regression on categorical features and add ``probability`` to ``scoring_df``.

    Rows with null labels are excluded from training. Null or unseen categories don't affect the
    score. The intercept is recalibrated so that the mean predicted probability matches the training
    positive rate, which stops overrepresented rows from biasing it. The ranking is unchanged.
    """
    examples_df = weighted_examples(
        training_df.filter(label.isNotNull()).withColumns(features),
        [*features, label.cast("double").alias("label")],
    )
    row_count, positive_count = examples_df.selectExpr(
        "sum(weight)", "sum(weight * label)"
    ).first()
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
        numFeatures=_NUM_FEATURES,
    )
    regression = LogisticRegression(
        family="binomial",
        weightCol="weight",
        regParam=_PRIOR_PRECISION / row_count,
        standardization=False,
        maxIter=_MAX_ITERATIONS,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, regression]).fit(examples_df)
    if model.stages[-1].summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The regression didn't converge in {_MAX_ITERATIONS} iterations"
        )
    raw_log_odds = vector_to_array(F.col("rawPrediction"))[1]
    log_odds = F.greatest(
        F.least(raw_log_odds, F.lit(_MAX_LOG_ODDS)), F.lit(-_MAX_LOG_ODDS)
    )
    scored_df = model.transform(scoring_df.withColumns(features))
    histogram = (
        scored_df.groupBy(F.round(log_odds, _LOG_ODDS_DECIMALS)).count().collect()
    )
    offset = _calibration_offset(
        np.reshape(histogram, (-1, 2)), positive_count / row_count
    )
    probability = 1 / (1 + F.exp(-log_odds - offset))
    return scored_df.select(*scoring_df.columns, probability.alias("probability"))


def _calibration_offset(histogram: np.ndarray, share: float) -> float:
    """Bisect for the log-odds offset that gives the histogram a mean probability of ``share``."""
    if share in (0, 1):
        return np.inf if share else -np.inf
    log_odds, counts = histogram.T
    low, high = -2 * _MAX_LOG_ODDS, 2 * _MAX_LOG_ODDS
    while high - low > 1e-9:
        mid = (low + high) / 2
        is_too_low = counts @ (1 / (1 + np.exp(-log_odds - mid)) - share) < 0
        low, high = (mid, high) if is_too_low else (low, mid)
    return low


def predict_gun_use(spark: SparkSession, source: Source) -> DataFrame:
    """Train a gun use model on the older shard and score the newer shard."""
    training_df, scoring_df = read_training_and_scoring(spark, source)
    gun_used = F.coalesce(is_gun(), F.lit(False))
    return with_probability(
        training_df, scoring_df, _feature_columns(), gun_used
    ).select("dr_no", gun_used.alias("gun_used"), "probability")


def predict_arrest(spark: SparkSession, source: Source) -> DataFrame:
    """Train an arrest model and score the newer shard. Victim attributes aren't used."""
    training_df, scoring_df = read_training_and_scoring(spark, source)
    arrested = F.col("status_cd") == ARREST_STATUS
    features = _feature_columns() | {"weapon_class": F.expr("weapon_used_cd div 100")}
    return with_probability(training_df, scoring_df, features, arrested).select(
        "dr_no", arrested.alias("arrested"), "probability"
    )
