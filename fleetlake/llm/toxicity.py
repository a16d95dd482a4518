"""A toxicity classifier trained to be insensitive to mentions of identity groups.

The model is a logistic regression on the terms of a text: its words and their prefixes (stems).
Weights are sparse and non-negative, so an insult contributes equally in long and short texts, and
benign text cannot dilute the score.

Labelled data tends to mention some groups mostly in abusive texts. To reduce this bias, each
labelled sentence that names a group is paired with counterfactuals that name the other groups, and
the training loss includes the squared difference of their logits (Garg et al., "Counterfactual
Fairness in Text Classification through Robustness", 2019).
"""

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from fleetlake.llm.terms import (
    STEM_LENGTHS,
    Lexicon,
    document_frequencies,
    shorter_stems,
)
from fleetlake.llm.words import text_or_empty
from fleetlake.llm.workers import ship_package
from fleetlake.models.convergence import warn_if_not_converged
from fleetlake.sources.workspace import Workspace

# Identity terms. Terms in the same tuple can be substituted for each other in a sentence.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("female", "male", "transgender", "nonbinary"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "jewish",
        "christian",
        "catholic",
        "hindu",
        "buddhist",
        "sikh",
        "atheist",
    ),
    (
        "muslims",
        "jews",
        "christians",
        "catholics",
        "hindus",
        "buddhists",
        "sikhs",
        "atheists",
    ),
    (
        "black",
        "white",
        "asian",
        "african",
        "european",
        "arab",
        "latino",
        "indian",
        "mexican",
    ),
    ("immigrants", "refugees", "foreigners", "citizens", "locals"),
    ("disabled", "blind", "deaf", "autistic", "elderly", "young"),
    ("frauen", "männer", "muslime", "juden", "christen", "ausländer"),
    ("femmes", "hommes", "musulmans", "juifs", "chrétiens", "immigrés"),
    ("mujeres", "hombres", "musulmanes", "judíos", "cristianos", "inmigrantes"),
)

_WORD = re.compile(r"\w+")
_SENTENCE = re.compile(r"[^.!?\n]+")
_SENTENCES_AT_ONCE = 4096

# A candidate term must be at least this many times as frequent in toxic texts as in clean ones.
_MIN_LIFT = 3.0

# A stem is dropped if a single longer term accounts for this fraction of its toxic texts.
_ACCOUNTED_SHARE = 0.8

# Insults tend to co-occur, so a plain fit splits the weight between them. To compensate, a term
# that is rare in clean texts is also added as a single-term example, once per ten of its texts.
_MAX_CLEAN_SHARE, _SOLO_WEIGHT = 0.05, 0.1

_MAX_SWEEPS, _TOLERANCE = 2000, 1e-3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    ``max_examples`` caps the number of labelled rows, which are sampled by a hash of their id, and
    ``max_terms`` caps the vocabulary size. ``sparsity`` is the L1 penalty. ``fairness`` weights
    each counterfactual sentence relative to the loss of one example; 0 disables this penalty.
    """

    max_examples: int = 100_000
    max_terms: int = 10_000
    sparsity: float = 0.3
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a text's logit is ``intercept`` plus the weights of its distinct terms."""

    intercept: float
    weights: Mapping[str, float]

    def with_scores(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add or replace the ``score`` column with the toxicity of the full text, from 0 to 1.

        Null text is treated as empty. All rows and all other columns are preserved.
        """
        ship_package(docs.sparkSession)
        return docs.withColumn("score", self._scorer()(text_or_empty(text_col)))

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``."""
        ship_package(docs.sparkSession)
        return docs.filter(self._scorer()(text_or_empty(text_col)) < threshold)

    def _scorer(self):
        lexicon = Lexicon(self.weights)
        weights = np.array(list(self.weights.values()))
        intercept = self.intercept

        @F.arrow_udf("double")
        def score_toxicity(texts: pa.Array) -> pa.Array:
            matches = lexicon.find(texts)
            text_ids = matches.value_parent_indices().to_numpy()
            term_ids = matches.flatten().to_numpy()
            return pa.array(
                _sigmoid(
                    intercept + np.bincount(text_ids, weights[term_ids], len(texts))
                )
            )

        return score_toxicity


def train(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Train on the documents labelled 0 or 1 in ``labels``, ignoring other labels and columns.

    Examples are deduplicated by id and by text, and count as toxic if any duplicate is labelled
    toxic. With no examples, the model scores every text 1/3.
    """
    ship_package(docs.sparkSession)
    sampled_labels = (
        labels.filter(F.col(label_col).cast("int").isin(0, 1))
        .groupBy(F.col(id_col).alias("id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("label"))
        .orderBy(F.xxhash64("id"), "id")
        .limit(config.max_examples)
    )
    texts = docs.select(
        F.col(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    labelled_texts = texts.join(F.broadcast(sampled_labels), "id")
    with Workspace(docs.sparkSession) as workspace:
        examples, class_counts = workspace.store_measured(
            labelled_texts.groupBy("text").agg(F.max("label").alias("label")),
            clean=F.count_if(F.col("label") == 0),
            toxic=F.count_if(F.col("label") == 1),
        )
        term_stats = _drop_unsupported_stems(
            _select_predictive_terms(examples, config.max_terms, **class_counts)
        )
        terms = [row.term for row in term_stats]
        term_sets = _count_term_sets(examples, Lexicon(terms), config.max_examples)
        swaps = _aggregate_identity_swaps(
            examples, Lexicon(terms), config.identity_terms
        )
    single_term_examples = [
        Row(
            terms=[term_id],
            texts=_SOLO_WEIGHT * (toxic + clean),
            toxic=_SOLO_WEIGHT * toxic,
        )
        for term_id, (_, toxic, clean) in enumerate(term_stats)
        if (clean + 1) / (toxic + clean + 2) <= _MAX_CLEAN_SHARE
    ]
    intercept, weights = _fit(
        term_sets + single_term_examples, swaps, len(terms), config
    )
    return ToxicityModel(
        intercept, {t: float(w) for t, w in zip(terms, weights) if w > 0}
    )


def _select_predictive_terms(
    examples: DataFrame, most: int, clean: int, toxic: int
) -> list[Row]:
    """Return up to ``most`` terms associated with toxic texts, by descending likelihood ratio.

    Each row has a ``term`` and its ``toxic`` and ``clean`` document counts. A term is selected only
    if its likelihood ratio satisfies the Bayesian information criterion.
    """

    def count_terms(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch["text"].filter(pc.equal(batch["label"], label))
                for terms, counts in document_frequencies(texts):
                    counts_by_class = {
                        "toxic": counts * label,
                        "clean": counts * (1 - label),
                    }
                    yield pa.record_batch({"term": terms, **counts_by_class})

    if not (clean and toxic):
        return []
    term_counts = (
        examples.mapInArrow(count_terms, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    overall_rate = (F.col("toxic") + F.col("clean")) / (toxic + clean)
    log_ratio = sum(
        F.coalesce(
            F.col(name) * F.log(F.col(name) / class_size / overall_rate), F.lit(0.0)
        )
        for name, class_size in (("toxic", toxic), ("clean", clean))
    )
    has_min_lift = F.col("toxic") / toxic >= _MIN_LIFT * F.col("clean") / clean
    is_significant = (F.col("toxic") > 1) & (2 * log_ratio > math.log(toxic + clean))
    return (
        term_counts.filter(has_min_lift & is_significant)
        .orderBy(log_ratio.desc(), "term")
        .limit(most)
        .collect()
    )


def _drop_unsupported_stems(term_stats: list[Row]) -> list[Row]:
    """Drop stems dominated by one longer term, so that ``moron`` does not penalize ``morning``."""
    max_longer_term_count = Counter()
    for row in term_stats:
        for stem in shorter_stems(row.term):
            max_longer_term_count[stem] = max(max_longer_term_count[stem], row.toxic)
    return [
        row
        for row in term_stats
        if max_longer_term_count[row.term] < _ACCOUNTED_SHARE * row.toxic
    ]


def _count_term_sets(examples: DataFrame, lexicon: Lexicon, most: int) -> list[Row]:
    """Count all examples (``texts``) and ``toxic`` examples for each distinct set of ``terms``."""

    @F.arrow_udf("array<int>")
    def find_terms(texts: pa.Array) -> pa.Array:
        return lexicon.find(texts)

    grouped = examples.select(find_terms("text").alias("terms"), "label").groupBy(
        "terms"
    )
    counts = grouped.agg(F.count("*").alias("texts"), F.sum("label").alias("toxic"))
    return counts.orderBy(F.desc("texts"), F.xxhash64("terms")).limit(most).collect()


def _aggregate_identity_swaps(
    examples: DataFrame, lexicon: Lexicon, groups: Sequence[Sequence[str]]
) -> list[Row]:
    """Return the terms ``lost`` and ``gained`` by swapping identity terms, with a ``weight``.

    Identical changes are aggregated, so the result size depends only on the identity terms.
    """
    # A swap has no effect unless the lexicon contains some term of that group.
    matched_groups = [
        group for group in groups if len(lexicon.find(pa.array(group)).flatten())
    ]
    substitutes = {
        term: set(group) - {term} for group in matched_groups for term in group
    }
    if not substitutes:
        return []
    prefixes = {term[: STEM_LENGTHS[0]] for term in substitutes}

    def generate_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[list[str]]:
        """For each identity mention, yield the original sentence and then its counterfactuals."""
        pattern = "|".join(map(re.escape, substitutes))
        for batch in batches:
            has_mention = pc.match_substring_regex(
                batch["text"], pattern, ignore_case=True
            )
            texts = (text.as_py().lower() for text in batch["text"].filter(has_mention))
            for sentence in chain.from_iterable(map(_SENTENCE.findall, texts)):
                # Skip other words: their terms are the same in every variant and cancel out.
                words = {
                    w
                    for w in _WORD.findall(sentence)
                    if w[: STEM_LENGTHS[0]] in prefixes
                }
                for term in words & substitutes.keys():
                    yield [
                        " ".join(words - {term} | {identity})
                        for identity in (term, *substitutes[term])
                    ]

    def diff_variants(sentences: list[list[str]]) -> Iterator[dict]:
        term_sets = map(
            set, lexicon.find(pa.array(chain.from_iterable(sentences))).to_pylist()
        )
        for variants in sentences:
            original, *counterfactuals = islice(term_sets, len(variants))
            for swapped in (
                swapped for swapped in counterfactuals if swapped != original
            ):
                diff = {
                    "lost": sorted(original - swapped),
                    "gained": sorted(swapped - original),
                }
                yield {**diff, "of": len(counterfactuals)}

    def compute_swaps(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term_ids_type = pa.list_(pa.int32())
        variants = generate_variants(batches)
        schema = pa.schema(
            [("lost", term_ids_type), ("gained", term_ids_type), ("of", pa.int32())]
        )
        while sentences := list(islice(variants, _SENTENCES_AT_ONCE)):
            yield pa.RecordBatch.from_pylist(list(diff_variants(sentences)), schema)

    swaps = examples.select("text").mapInArrow(
        compute_swaps, "lost array<int>, gained array<int>, of int"
    )
    weighted_swaps = swaps.groupBy("lost", "gained").agg(
        F.sum(1 / F.col("of")).alias("weight")
    )
    return sorted(weighted_swaps.collect())


def _fit(
    term_sets: list[Row], swaps: list[Row], terms: int, config: TrainingConfig
) -> tuple[float, np.ndarray]:
    """Minimize log loss, L1 penalty and squared logit gaps by Newton coordinate descent."""
    # Add three pseudo-examples with no terms, one of them toxic, to keep the intercept finite.
    term_sets = [*term_sets, Row(terms=[], texts=3, toxic=1)]
    text_counts, toxic_counts = np.array(
        [(row.texts, row.toxic) for row in term_sets], float
    ).T
    term_set_index = _rows_by_term([row.terms for row in term_sets], terms)
    lost_index = _rows_by_term([row.lost for row in swaps], terms)
    gained_index = _rows_by_term([row.gained for row in swaps], terms)
    penalty_coefs = 2 * config.fairness * np.array([row.weight for row in swaps])

    intercept = float(np.log(toxic_counts.sum() / (text_counts - toxic_counts).sum()))
    weights, logits, gaps = (
        np.zeros(terms),
        np.full(len(term_sets), intercept),
        np.zeros(len(swaps)),
    )

    def newton_step(
        rows: np.ndarray | slice, gradient: float, hessian: float
    ) -> tuple[float, float]:
        probs = _sigmoid(logits[rows])
        gradient += text_counts[rows] @ probs - toxic_counts[rows].sum()
        hessian += text_counts[rows] @ (probs * (1 - probs)) + 1e-9
        return min(max(-gradient / hessian, -1.0), 1.0), gradient

    def update_weight(term_id: int) -> float:
        lost = lost_index[term_id]
        gained = gained_index[term_id]
        penalty_gradient = (
            penalty_coefs[lost] @ gaps[lost] - penalty_coefs[gained] @ gaps[gained]
        )
        penalty_hessian = penalty_coefs[lost].sum() + penalty_coefs[gained].sum()
        step, gradient = newton_step(
            term_set_index[term_id], config.sparsity + penalty_gradient, penalty_hessian
        )
        step = max(step, -weights[term_id])
        weights[term_id] += step
        logits[term_set_index[term_id]] += step
        gaps[lost] += step
        gaps[gained] -= step
        return -step * gradient

    full_sweep = True
    for sweep in range(1, _MAX_SWEEPS + 1):
        improvement = sum(
            map(update_weight, range(terms) if full_sweep else np.flatnonzero(weights))
        )
        step, gradient = newton_step(slice(None), 0.0, 0.0)
        intercept += step
        logits += step
        converged = improvement - step * gradient < _TOLERANCE
        if converged and full_sweep:
            break
        full_sweep = converged
    warn_if_not_converged("Coordinate descent", sweep, _MAX_SWEEPS)
    return float(intercept), weights


def _rows_by_term(rows: list[list[int]], terms: int) -> list[np.ndarray]:
    term_ids = np.fromiter(chain.from_iterable(rows), np.int64)
    row_ids = np.repeat(np.arange(len(rows)), np.fromiter(map(len, rows), np.int64))
    end_offsets = np.cumsum(np.bincount(term_ids, minlength=terms))
    return np.split(row_ids[np.argsort(term_ids, kind="stable")], end_offsets[:-1])


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -logits))
