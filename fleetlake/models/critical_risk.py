"""Predict each device's probability of a critical event tomorrow, for maintenance planning.

Each recent device-day is one training example. The label is whether that day had a critical event,
and the features summarize the preceding day and the preceding week.
"""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import is_critical, is_error
from fleetlake.functions.times import DATE_COLUMN, DAY, utc_date
from fleetlake.models.logistic import INTERCEPT, fit_logistic, probability

DEFAULT_TRAINING_DAYS = 7
HISTORY_DAYS = 7
RIDGE_PENALTY = 2.0

_COUNT_NAMES = ("events", "warnings", "errors", "criticals")
FEATURES = tuple(
    f"{count}_{period}" for count in _COUNT_NAMES for period in ("yesterday", "usually")
)


def compute_daily_activity(events: DataFrame) -> DataFrame:
    """Count events, warnings, errors and critical events per device and date."""
    return events.groupBy("device_id", utc_date("event_ts").alias(DATE_COLUMN)).agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "warning").alias("warnings"),
        F.count_if(is_error()).alias("errors"),
        F.count_if(is_critical()).alias("criticals"),
    )


def train_risk_model(
    activity: DataFrame, forecast_date: date, training_days: int = DEFAULT_TRAINING_DAYS
) -> DataFrame:
    """Fit feature coefficients on labels from the ``training_days`` before ``forecast_date``.

    This caps the training set at ``training_days`` examples per device.
    """
    history = activity.filter(F.col(DATE_COLUMN) < forecast_date)
    examples = _build_labeled_examples(
        history, forecast_date - training_days * DAY, forecast_date - DAY
    ).select(
        array_to_vector(F.array(*FEATURES)).alias("features"),
        F.col("had_critical").alias("label"),
        F.lit(1).alias("weight"),
    )
    return fit_logistic(examples, FEATURES, RIDGE_PENALTY, newton=True)


def critical_risks(
    activity: DataFrame, model: DataFrame, forecast_date: date
) -> DataFrame:
    """Return ``probability`` and the label so far for each device seen before ``forecast_date``."""
    coefficients = dict(
        model.filter(F.col("term").isin(INTERCEPT, *FEATURES)).collect()
    )
    log_odds = sum(
        (F.col(name) * coefficients[name] for name in FEATURES),
        F.lit(coefficients[INTERCEPT]),
    )
    return _build_labeled_examples(activity, forecast_date, forecast_date).select(
        "device_id", probability(log_odds).alias("probability"), "had_critical"
    )


def _build_labeled_examples(
    activity: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build features and labels for each date in the inclusive range, for devices seen earlier."""
    age_days = F.date_diff("day", DATE_COLUMN)
    periods = {"yesterday": age_days == 1, "usually": age_days.between(1, HISTORY_DAYS)}
    means = {
        f"{count}_{period}": F.avg(F.when(in_period, F.col(count)))
        for count in _COUNT_NAMES
        for period, in_period in periods.items()
    }
    return (
        activity.withColumn(
            "day", F.explode(F.sequence(F.lit(start_date), F.lit(end_date)))
        )
        .filter(age_days >= 0)
        .groupBy("device_id", "day")
        .agg(
            *(F.log1p(F.zeroifnull(mean)).alias(name) for name, mean in means.items()),
            F.bool_or((age_days == 0) & (F.col("criticals") > 0)).alias("had_critical"),
            F.bool_or(age_days > 0).alias("known"),
        )
        .filter("known")
    )
