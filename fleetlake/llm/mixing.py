"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

If a source's target is 2.4 times its size, every document is emitted twice, and a third time if
its hash is below a threshold. The threshold comes from a histogram of word counts per hash bucket,
in which only the bucket containing the boundary is refined. Documents are never sorted, and a
large source is partially aggregated in each task before any shuffle.

Mixes of several sizes can be computed at once. They use the same hash, so each mix is a superset
of all smaller ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.words import WORD, text_or_empty
from fleetlake.operators.running import with_row_numbers
from fleetlake.sources.workspace import Workspace

_HASH_BITS = 60
_BUCKET_BITS = 10

# Above this many rows, per-source tables use a shuffle join, in which Spark splits skewed sources.
_MAX_BROADCAST_SOURCES = 100_000

# Adds ``weight`` to a DataFrame with one row per ``source``, a struct of ``is_null`` and ``name``.
Weights = Callable[[DataFrame], DataFrame]


def cyclic_weights(*cycle: float) -> Weights:
    """Assign the weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cycle_index = ((F.col("place") - 1) % len(cycle)).cast("int")
        weight = F.lit([float(weight) for weight in cycle])[cycle_index]
        numbered = with_row_numbers(sources, "place", ["source"])
        return numbered.withColumn("weight", weight).drop("place")

    return assign_weights


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weights:
    """Assign weights by source name. Null and unlisted sources default to ``others``."""
    names = F.lit(list(weights)).cast("array<string>")
    weight_map = F.map_from_arrays(names, F.lit([float(w) for w in weights.values()]))
    weight = F.coalesce(
        F.try_element_at(weight_map, F.col("source.name")), F.lit(float(others))
    )
    return lambda sources: sources.withColumn("weight", weight)


@dataclass(frozen=True)
class SourceMixture:
    """A weighted mixture of sources. A document's size is its word count, or 0 for a null text.

    A mix contains a ``share`` of the total word count, allocated to the sources by weight. Each
    target is capped at ``max_repeats`` times its source's size, and the excess is redistributed to
    the other sources. Documents are sampled whole, so a source misses its target by at most half a
    document.

    Null is treated as a regular source. Sampling depends only on id, text and ``seed``, so it is
    deterministic. Rows with the same id and text are each counted, but are sampled together.
    """

    weights: Weights
    max_repeats: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def plan(self, docs: DataFrame, shares: Sequence[float] = (1.0,)) -> DataFrame:
        """Return id, ``size``, ``source_size``, ``target`` and ``copies`` per row and ``share``."""
        sized_docs = Workspace(docs.sparkSession).store(
            self._sized(docs, F.col(self.id_col))
        )
        return sized_docs.join(self._quotas(sized_docs, shares), "source").select(
            F.col("row").alias(self.id_col),
            "share",
            "size",
            "source_size",
            "target",
            _copy_count(),
        )

    def apply(self, docs: DataFrame, share: float = 1.0) -> DataFrame:
        """Return the mix: each row, with all its columns, repeated as often as it is sampled."""
        sized_docs = self._sized(docs, F.struct("*"))
        with Workspace(docs.sparkSession) as workspace:
            quotas = self._quotas(workspace.store(sized_docs.drop("row")), [share])
        repeated_rows = F.array_repeat("row", _copy_count().cast("int"))
        return sized_docs.join(quotas, "source").select(F.inline(repeated_rows))

    def _sized(self, docs: DataFrame, row: Column) -> DataFrame:
        source_name = F.col(self.source_col).cast("string")
        text = text_or_empty(self.text_col)
        doc_hash = F.xxhash64(F.lit(self.seed), self.id_col, text)
        return docs.select(
            row.alias("row"),
            F.struct(
                source_name.isNull().alias("is_null"), source_name.alias("name")
            ).alias("source"),
            F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
            F.shiftrightunsigned(doc_hash, 64 - _HASH_BITS).alias("draw"),
        )

    def _quotas(self, sized_docs: DataFrame, shares: Sequence[float]) -> DataFrame:
        """Compute the full ``passes`` and the extra-copy ``threshold`` per source and share."""
        with Workspace(sized_docs.sparkSession) as workspace:
            sources, metrics = workspace.store_measured(
                self.weights(
                    sized_docs.groupBy("source").agg(F.sum("size").alias("source_size"))
                ),
                sources=F.count("*"),
                words=F.sum("source_size"),
            )
            can_broadcast = metrics["sources"] * len(shares) <= _MAX_BROADCAST_SOURCES
            maybe_broadcast = F.broadcast if can_broadcast else lambda df: df
            share_targets = [
                self._targets(sources, share, metrics["words"] or 0)
                for share in set(shares)
            ]
            passes = F.coalesce(
                F.floor(F.try_divide("target", "source_size")), F.lit(0)
            )
            targets = reduce(DataFrame.union, share_targets).withColumn(
                "passes", passes
            )
            thresholds = _compute_sampling_thresholds(
                sized_docs, targets, workspace, maybe_broadcast
            )
            quotas = targets.join(
                maybe_broadcast(thresholds), ["source", "share"], "left"
            )
            return maybe_broadcast(Workspace(sized_docs.sparkSession).store(quotas))

    def _targets(self, sources: DataFrame, share: float, words: int) -> DataFrame:
        """Allocate word targets by water-filling, so that uncapped sources absorb the excess."""
        cap = F.col("source_size") * self.max_repeats
        weight = F.col("weight")
        words_per_weight, prev_num_capped = 0.0, -1
        while True:
            is_capped = weight * words_per_weight >= cap
            num_capped, capped_words, uncapped_weight = sources.agg(
                F.count_if(is_capped),
                F.sum(F.when(is_capped, cap)),
                F.sum(F.when(~is_capped, weight)),
            ).first()
            if num_capped <= prev_num_capped or not uncapped_weight:
                target = F.least(weight * words_per_weight, cap.cast("double"))
                return sources.withColumns(
                    {"share": F.lit(float(share)), "target": target}
                )
            words_per_weight = (share * words - (capped_words or 0)) / uncapped_weight
            prev_num_capped = num_capped


def _compute_sampling_thresholds(
    sized_docs: DataFrame,
    targets: DataFrame,
    workspace: Workspace,
    maybe_broadcast: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Refine each boundary bucket to a single hash. Targets met by full passes produce no row."""
    remaining_words = F.col("target") - F.col("passes") * F.col("source_size")
    boundaries = targets.select(
        "source", "share", remaining_words.alias("wanted"), F.lit(0).alias("bucket")
    )
    bucket_window = Window.partitionBy("source", "share").orderBy("bucket")
    preceding_words = F.sum("words").over(bucket_window) - F.col("words")
    for shift in range(_HASH_BITS, 0, -_BUCKET_BITS):
        sub_bucket = F.shiftright("draw", shift - _BUCKET_BITS).alias("bucket")
        histogram = (
            sized_docs.withColumn("bucket", F.shiftright("draw", shift))
            .join(maybe_broadcast(boundaries), ["source", "bucket"])
            .groupBy("source", "share", "wanted", sub_bucket)
            .agg(
                F.sum("size").alias("words"),
                F.min("draw").alias("lowest"),
                F.max("draw").alias("highest"),
            )
        )
        boundary_buckets = histogram.withColumn(
            "wanted", F.col("wanted") - preceding_words
        ).filter((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))
        boundaries, metrics = workspace.store_measured(
            boundary_buckets, coarse=F.count_if(F.col("lowest") < F.col("highest"))
        )
        if not metrics["coarse"]:
            break
    should_round_up = 2 * F.col("wanted") >= F.col("words")
    threshold = F.col("lowest") + should_round_up.cast("long")
    return boundaries.select("source", "share", threshold.alias("threshold"))


def _copy_count() -> Column:
    extra_copy = F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)
    return (F.col("passes") + extra_copy).alias("copies")
