"""Declarative data quality rules for the raw zone.

To add custom checks, extend the list of rules::

    rules = [*build_standard_rules(as_of), RowRule("has_message", F.col("message").isNull())]
    build_rule_report(raw_df, rules)
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.events import has_required_fields, is_error, sum_columns
from fleetlake.functions.parsing import NUMERIC_OBJECT_PATTERN, matches_json_pattern
from fleetlake.functions.times import hour_partition_columns
from fleetlake.operators.picks import aggregate_by_key_hash
from fleetlake.schemas import EVENT_TYPES, SEVERITIES
from fleetlake.warehouse.staging import is_future


@dataclass(frozen=True, eq=False)
class RowRule:
    """Row-level check that fails when ``broken`` is true. A null result passes."""

    name: str
    broken: Column


@dataclass(frozen=True)
class UniqueRule:
    """Uniqueness check on ``column`` across all dates. All rows sharing a non-null value fail."""

    name: str
    column: str


Rule = RowRule | UniqueRule


def build_standard_rules(as_of: datetime) -> list[Rule]:
    expected_partition = hour_partition_columns("timestamp")
    return [
        RowRule("required_filled", ~has_required_fields()),
        RowRule("event_type_known", ~F.col("event_type").isin(*EVENT_TYPES)),
        RowRule("severity_known", ~F.col("severity").isin(*SEVERITIES)),
        RowRule("not_future", is_future(as_of)),
        UniqueRule("event_id_unique", "event_id"),
        RowRule("error_has_code", is_error() & F.col("error_code").isNull()),
        RowRule(
            "metrics_numeric",
            ~matches_json_pattern(F.col("metrics_json"), NUMERIC_OBJECT_PATTERN),
        ),
        RowRule(
            "filed_by_utc_hour",
            (expected_partition["dt"] != F.col("dt"))
            | (expected_partition["hour"] != F.col("hour")),
        ),
    ]


def build_rule_report(raw_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return total and failed row counts per date partition and rule.

    All row rules are evaluated in a single scan. That scan also provisionally counts every
    non-null value as a failure for uniqueness rules; values that occur once are then subtracted.
    """
    if len({rule.name for rule in rules}) < len(rules) or not rules:
        raise ValueError("Give at least one rule, and each a name of its own")

    def count_failures(rule: Rule) -> Column:
        condition = (
            rule.broken if isinstance(rule, RowRule) else F.col(rule.column).isNotNull()
        )
        failed_rows = F.count_if(condition).alias("failed_rows")
        return F.struct(F.lit(rule.name).alias("rule_name"), failed_rows)

    provisional_counts = (
        raw_df.groupBy("dt")
        .agg(
            F.count("*").alias("row_count"),
            F.array(*map(count_failures, rules)).alias("tallies"),
        )
        .select("dt", "row_count", F.inline("tallies"))
    )
    corrections = [
        _unique_value_corrections(raw_df, rule)
        for rule in rules
        if isinstance(rule, UniqueRule)
    ]
    combined_counts = reduce(DataFrame.unionByName, corrections, provisional_counts)
    return combined_counts.groupBy("dt", "rule_name").agg(
        *sum_columns("row_count", "failed_rows")
    )


def _unique_value_corrections(raw_df: DataFrame, rule: UniqueRule) -> DataFrame:
    values = raw_df.select(F.col(rule.column).alias("value"), "dt").filter(
        F.col("value").isNotNull()
    )
    value_counts = aggregate_by_key_hash(
        values, ["value"], F.count("*").alias("n"), F.min("dt").alias("dt")
    )
    return value_counts.filter(F.col("n") == 1).select(
        "dt",
        F.lit(0).alias("row_count"),
        F.lit(rule.name).alias("rule_name"),
        F.lit(-1).alias("failed_rows"),
    )
