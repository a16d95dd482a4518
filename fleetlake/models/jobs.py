"""Daily model jobs. Each takes clean events and the run timestamp, and returns its results.

Jobs that persist a model write it to a table in ``zone`` and run inference from the stored copy.
"""

import logging
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import is_error
from fleetlake.functions.times import (
    DAY,
    WEEK,
    as_utc,
    to_timestamp_column,
    filter_since,
)
from fleetlake.models.code_guesses import (
    prediction_accuracy,
    predict_codes,
    fit_code_predictor,
)
from fleetlake.models.critical_risk import (
    DEFAULT_TRAINING_DAYS,
    critical_risks,
    compute_daily_activity,
    train_risk_model,
)
from fleetlake.models.error_factors import (
    count_by_factors,
    with_fitted_rates,
    fit_factor_effects,
)
from fleetlake.models.gauge_anomalies import (
    compute_anomaly_scores,
    extract_gauge_points,
    fit_baselines,
)
from fleetlake.models.peer_groups import compute_gauge_means, peer_groups
from fleetlake.models.templates import assign_templates, mine_templates
from fleetlake.models.volume import volume_forecast
from fleetlake.session import materialize
from fleetlake.sources.tables import Table, Zone

logger = logging.getLogger(__name__)


def forecast_critical_events(
    zone: Zone,
    events: DataFrame,
    as_of: datetime,
    training_days: int = DEFAULT_TRAINING_DAYS,
) -> DataFrame:
    """Predict each device's probability of a critical event on the ``as_of`` date.

    The model is trained on labels from the ``training_days`` before that date.
    """
    forecast_date = as_utc(as_of).date()
    activity = materialize(compute_daily_activity(events))
    coefficients = train_risk_model(activity, forecast_date, training_days)
    model = Table(zone, "model_critical_risk").replace(coefficients)
    return critical_risks(activity, model, forecast_date)


def forecast_volume(_: Zone, events: DataFrame, as_of: datetime) -> DataFrame:
    """Forecast each facility's hourly event volume on the ``as_of`` date from earlier days."""
    return volume_forecast(events, as_utc(as_of).date())


def explain_error_rates(zone: Zone, events: DataFrame, as_of: datetime) -> DataFrame:
    """Return the past week's error counts and fitted rates by firmware, device type and region."""
    counts = materialize(count_by_factors(filter_since(events, as_of - WEEK)))
    return with_fitted_rates(
        counts, Table(zone, "model_error_factors").replace(fit_factor_effects(counts))
    )


def group_peers(_: Zone, events: DataFrame, as_of: datetime) -> DataFrame:
    """Cluster devices into peer groups by their mean gauge readings over the past week."""
    clustered = peer_groups(compute_gauge_means(filter_since(events, as_of - WEEK)))
    return clustered.toDF(
        "device_id", "mean_cpu", "mean_mem", "mean_temp", "cluster_id"
    )


def impute_error_codes(
    zone: Zone, events: DataFrame, as_of: datetime, held_out: timedelta = 2 * DAY
) -> DataFrame:
    """Train on labeled errors before the holdout period and predict codes for all other errors.

    Accuracy on the labeled holdout errors is written to the ``model_code_accuracy`` table.
    """
    columns = ("event_id", "event_ts", "error_code", "message")
    errors = materialize(events.filter(is_error()).select(*columns))
    is_training_row = F.col("error_code").isNotNull() & (
        F.col("event_ts") < to_timestamp_column(as_of - held_out)
    )
    model = Table(zone, "model_code_clues").replace(
        fit_code_predictor(errors.filter(is_training_row))
    )
    scored_errors = predict_codes(errors.filter(~is_training_row), model)
    predictions = materialize(
        scored_errors.select("event_id", "error_code", "predicted_code")
    )
    accuracy_report = Table(zone, "model_code_accuracy").replace(
        prediction_accuracy(predictions)
    )
    logger.info(
        "Guessed the codes of held-out errors: %s", accuracy_report.first().asDict()
    )
    return predictions


def score_gauge_anomalies(zone: Zone, events: DataFrame, as_of: datetime) -> DataFrame:
    """Score the last 24 hours of events against per-device baselines fitted on earlier events."""
    training_points = extract_gauge_points(
        events.filter(F.col("event_ts") < to_timestamp_column(as_of - DAY))
    )
    baselines = Table(zone, "model_gauge_baselines").replace(
        fit_baselines(training_points)
    )
    return compute_anomaly_scores(
        extract_gauge_points(filter_since(events, as_of - DAY)), baselines
    )


def label_messages(zone: Zone, events: DataFrame, _: datetime) -> DataFrame:
    """Mine log templates from all messages and assign one to each event."""
    templates = Table(zone, "model_message_templates").replace(mine_templates(events))
    return assign_templates(events, templates)


DAILY_MODELS = {
    "critical_risks": forecast_critical_events,
    "volume_forecast": forecast_volume,
    "error_factors": explain_error_rates,
    "peer_groups": group_peers,
    "proposed_codes": impute_error_codes,
    "gauge_anomalies": score_gauge_anomalies,
    "message_templates": label_messages,
}
