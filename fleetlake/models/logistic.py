"""Logistic regression that returns its log-odds coefficients as a ``term``/``effect`` table."""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.models.convergence import warn_if_not_converged
from fleetlake.session import materialize_with_metrics

INTERCEPT = "intercept"

MAX_NEWTON_STEPS = 100
MAX_LBFGS_STEPS = 1000


def fit_logistic(
    examples: DataFrame,
    terms: Sequence[str],
    ridge_penalty: float,
    *,
    newton: bool = False
) -> DataFrame:
    """Fit an ``effect`` for each ``term`` from rows of ``features``, ``label`` and ``weight``.

    ``terms`` names the features. ``ridge_penalty`` shrinks their coefficients toward 0 with the
    weight of about that many examples, which keeps them finite for a term seen with only one class.

    With few terms, ``newton`` needs fewer passes over the data than L-BFGS and converges to higher
    precision, but it requires strong regularization. Reaching the iteration limit emits a warning.
    """
    weight = F.col("weight")
    examples, stats = materialize_with_metrics(
        examples.select(
            "features", F.col("label").cast("double"), weight.cast("double")
        ),
        positive=F.coalesce(F.sum(weight * F.col("label")), F.lit(0.0)),
        negative=F.coalesce(F.sum(weight * (1 - F.col("label"))), F.lit(0.0)),
        heaviest=F.max(weight),
    )
    positive_weight = stats["positive"]
    negative_weight = stats["negative"]
    # Each solver normalizes its loss differently, so the penalty is scaled to match.
    if not (positive_weight and negative_weight):
        coefficients = [
            math.log((positive_weight + 0.5) / (negative_weight + 0.5)),
            *(0.0 for _ in terms),
        ]
    elif newton:
        # Normalize weights: large ones give Spark an extreme initial estimate, causing overshoot.
        normalized = examples.withColumn("weight", weight / stats["heaviest"])
        coefficients = _fit_newton(
            normalized,
            ridge_penalty / positive_weight + ridge_penalty / negative_weight,
        )
    else:
        coefficients = _fit_lbfgs(
            examples, ridge_penalty / (positive_weight + negative_weight)
        )
    coefficient_table = pa.table({"term": [INTERCEPT, *terms], "effect": coefficients})
    return examples.sparkSession.createDataFrame(coefficient_table).coalesce(1)


def probability(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _fit_newton(examples: DataFrame, reg_param: float) -> list[float]:
    model = GeneralizedLinearRegression(
        family="binomial",
        weightCol="weight",
        regParam=reg_param,
        maxIter=MAX_NEWTON_STEPS,
    ).fit(examples)
    warn_if_not_converged(
        "Newton's method", model.summary.numIterations, MAX_NEWTON_STEPS
    )
    return [model.intercept, *model.coefficients.toArray()]


def _fit_lbfgs(examples: DataFrame, reg_param: float) -> list[float]:
    model = LogisticRegression(
        weightCol="weight",
        regParam=reg_param,
        standardization=False,
        maxIter=MAX_LBFGS_STEPS,
        tol=1e-12,
    ).fit(examples)
    warn_if_not_converged("L-BFGS", model.summary.totalIterations, MAX_LBFGS_STEPS)
    return [model.intercept, *model.coefficients.toArray()]
