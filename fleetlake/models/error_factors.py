"""Estimate the separate effects of firmware, device type and region on the error rate.

Events are pre-aggregated by factor combination, so the regression trains on a small number of
weighted rows regardless of event volume.
"""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import event_count_aggs, region
from fleetlake.models.logistic import INTERCEPT, fit_logistic, probability

FACTORS = ("firmware_version", "device_type", "region")

# Weak enough that the fitted error count for each factor level stays close to the observed count.
RIDGE_PENALTY = 0.02

_MAX_VOCAB_SIZE = 2**31 - 1


def count_by_factors(events: DataFrame) -> DataFrame:
    """Count events and errors for each combination of factors."""
    return (
        events.withColumn("region", region()).groupBy(*FACTORS).agg(*event_count_aggs())
    )


def fit_factor_effects(counts: DataFrame) -> DataFrame:
    """Fit the effect of each term, such as ``region=eu``, on the log-odds of an error."""
    with_terms = counts.withColumn("terms", _factor_terms())
    vectorizer = CountVectorizer(
        inputCol="terms", outputCol="features", vocabSize=_MAX_VOCAB_SIZE
    )
    encoder = vectorizer.fit(with_terms)
    error_count = F.col("error_count")
    weighted_labels = F.stack(
        F.lit(2), F.lit(1), error_count, F.lit(0), F.col("total_events") - error_count
    )
    examples = encoder.transform(with_terms).select(
        "features", weighted_labels.alias("label", "weight")
    )
    return fit_logistic(
        examples.filter(F.col("weight") > 0), encoder.vocabulary, RIDGE_PENALTY
    )


def with_fitted_rates(counts: DataFrame, effects: DataFrame) -> DataFrame:
    """Add ``fitted_rate``, the error rate the model predicts for each row's factor levels."""
    return (
        counts.withColumn("term", F.explode(F.array_append(_factor_terms(), INTERCEPT)))
        .join(effects, "term")
        .groupBy(*counts.columns)
        .agg(probability(F.sum("effect")).alias("fitted_rate"))
    )


def _factor_terms() -> Column:
    return F.array(*(F.concat(F.lit(f"{factor}="), factor) for factor in FACTORS))
