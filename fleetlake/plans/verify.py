"""Post-load validation that reconciles the staging and fact table row counts."""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlake.sources.lake import CuratedZone, StagingZone

# Maximum allowed difference between the two row counts, as a fraction of the staging count.
MAX_COUNT_GAP = 0.05


class CountMismatchError(RuntimeError):
    """Raised when the fact and staging row counts differ by more than the threshold."""


def compare_counts(
    staging: DataFrame | int, facts_df: DataFrame, threshold: float = MAX_COUNT_GAP
) -> DataFrame:
    """Return one row with both counts, their relative difference ``delta`` and an ``ok`` flag.

    ``staging`` is the staging DataFrame or its precomputed row count. The check passes if
    staging is empty.
    """
    if isinstance(staging, int):
        counts = facts_df.agg(F.lit(staging).cast("long"), F.count("*"))
    else:
        tagged_df = staging.select(F.lit(True).alias("staged")).union(
            facts_df.select(F.lit(False))
        )
        counts = tagged_df.agg(F.count_if("staged"), F.count_if(~F.col("staged")))
    counts = counts.toDF("staging_count", "curated_count")
    abs_diff = F.abs(F.col("staging_count") - F.col("curated_count"))
    delta = F.coalesce(F.try_divide(abs_diff, "staging_count"), F.lit(0.0))
    return counts.withColumns(
        {"delta": delta, "threshold": F.lit(float(threshold)), "ok": delta <= threshold}
    )


def compare_stored_counts(
    staging: StagingZone,
    curated: CuratedZone,
    threshold: float = MAX_COUNT_GAP,
    staging_count: int | None = None,
) -> DataFrame:
    df_or_count = (
        staging.events_clean.read() if staging_count is None else staging_count
    )
    return compare_counts(df_or_count, curated.fct_events.read(), threshold)


def verify_load(
    staging: StagingZone,
    curated: CuratedZone,
    threshold: float = MAX_COUNT_GAP,
    staging_count: int | None = None,
) -> Row:
    """Compare the stored row counts and raise ``CountMismatchError`` if the check fails.

    Pass ``staging_count`` to avoid rescanning a staging table that has just been counted.
    """
    counts = compare_stored_counts(staging, curated, threshold, staging_count).first()
    if not counts.ok:
        raise CountMismatchError(
            f"Staging has {counts.staging_count} events but the facts have {counts.curated_count}: "
            f"a gap of {counts.delta:.2%}, where {threshold:.2%} is allowed"
        )
    return counts
