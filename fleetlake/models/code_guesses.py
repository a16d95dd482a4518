"""Predict an error's code from its message.

The model is a decision list. Features (the ``clue`` column) are extracted at three levels: the full
message with digits removed, each word, and a constant fallback. Each feature seen in training maps
to its most frequent code. The prediction comes from the most specific matching feature, with ties
broken by reliability. The model is stored as a table, so it can scale with message cardinality.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.operators.joins import join_aggregate
from fleetlake.operators.picks import max_row_per_key

_FEATURE_KEYS = ["level", "clue"]


def fit_code_predictor(errors: DataFrame) -> DataFrame:
    """Learn each feature's ``predicted_code`` and ``reliability`` from errors that have a code."""
    text_counts = errors.groupBy(_text().alias("text"), "error_code").count()
    votes = (
        _explode_features(text_counts)
        .groupBy(*_FEATURE_KEYS, "error_code")
        .agg(F.sum("count").alias("votes"))
    )
    return votes.groupBy(*_FEATURE_KEYS).agg(
        F.min(F.struct(-F.col("votes"), "error_code"))["error_code"].alias(
            "predicted_code"
        ),
        # Smooth with a pseudocount of 1 in the denominator to down-weight rare features.
        (F.max("votes") / (F.sum("votes") + 1)).alias("reliability"),
    )


def predict_codes(errors: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_code``, which is null only if the model is empty."""
    normalized = errors.withColumn("text", _text())
    distinct_texts = (
        normalized.select("text").distinct().withColumn("digest", _message_hash())
    )
    matched_features = _explode_features(distinct_texts).join(model, _FEATURE_KEYS)
    candidates = matched_features.select(
        "digest", "level", "reliability", "predicted_code"
    )
    best_matches = max_row_per_key(candidates, ["digest"], ["level", "reliability"])
    predictions = join_aggregate(
        normalized.withColumn("digest", _message_hash()),
        best_matches,
        ["digest"],
        "left",
    )
    return predictions.select(*errors.columns, "predicted_code")


def prediction_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labeled errors and the prediction accuracy on them."""
    is_correct = (F.col("predicted_code") == F.col("error_code")).cast("int")
    return predictions.agg(
        F.count("error_code").alias("coded_errors"), F.avg(is_correct).alias("accuracy")
    )


def _text() -> Column:
    return F.regexp_replace(F.coalesce("message", F.lit("")), "[0-9]+", "")


def _message_hash() -> Column:
    """Hash the text into a compact join key, so long messages are not copied to every word row."""
    return F.sha2("text", 256)


def _explode_features(texts: DataFrame) -> DataFrame:
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0))
    feature_levels = F.array(F.array(F.lit("")), words, F.array("text"))
    by_level = texts.select(
        "*", F.posexplode(feature_levels).alias("level", "clues")
    ).drop("text")
    return by_level.withColumn("clue", F.explode("clues")).drop("clues")
