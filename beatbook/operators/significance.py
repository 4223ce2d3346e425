"""Significance tests for counts, with multiple-testing correction."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.operators.numbering import number_rows

# Probability mass is negligible beyond this many standard deviations plus counts from the mean.
_REACH_DEVIATIONS, _REACH_COUNTS = 10, 60


def binomial_tail(successes_col: str, trials_col: str, p: float) -> Column:
    """Return the exact binomial upper tail, P(X >= successes), for success probability ``p``.

    The UDF and its helper are nested so that executors don't need this package installed.
    """

    def upper_tail(k: int, n: int) -> float:
        margin = _REACH_DEVIATIONS * math.sqrt(n * p * (1 - p)) + _REACH_COUNTS
        if k <= max(n * p - margin, 0) or p == 1:
            return 1.0
        if p == 0:
            return 0.0
        log_comb = math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
        pmf_k = math.exp(log_comb + k * math.log(p) + (n - k) * math.log1p(-p))
        counts = np.arange(k, min(n, int(max(k, n * p) + margin)))
        pmf_ratios = (n - counts) / (counts + 1) * p / (1 - p)
        return (
            min(1.0, pmf_k * (1 + pmf_ratios.cumprod().sum()))
            if pmf_k
            else float(k < n * p)
        )

    @F.pandas_udf("double")
    def upper_tail_udf(successes: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series(map(upper_tail, successes, trials), dtype=float)

    return upper_tail_udf(successes_col, trials_col)


def filter_significant(tests: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return the rows whose ``p_value`` is significant under the Benjamini-Hochberg procedure.

    The expected fraction of false positives in the result is at most ``false_discovery_rate``.
    ``tests`` should be materialized.
    """
    candidates = tests.filter(F.col("p_value") <= false_discovery_rate)
    ranked = number_rows(candidates, [F.asc("p_value")], "_rank")
    meets_threshold = (
        F.col("p_value") * tests.count() <= F.col("_rank") * false_discovery_rate
    )
    cutoff_rank = ranked.filter(meets_threshold).agg(F.max("_rank")).scalar()
    return ranked.filter(F.col("_rank") <= cutoff_rank).drop("_rank")
