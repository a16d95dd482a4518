"""Test the sampler against exact distributions, and the model against counts and held-out text."""

import math
from collections import Counter
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest

from fleetlake.llm import post, queries, seating, words
from fleetlake.llm.pitman_yor import PitmanYorModel, SamplingConfig
from fleetlake.llm.seating import PitmanYorPrior
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    make_table_df,
    split_words,
)

FAST_SAMPLING = SamplingConfig(burn_in=0, samples=2)
END_TOKEN = ""


@cache
def stirling(customers, tables, discount):
    if not 0 < tables < customers:
        return float(tables == customers)
    existing_table_term = (customers - 1 - discount * tables) * stirling(
        customers - 1, tables, discount
    )
    return stirling(customers - 1, tables - 1, discount) + existing_table_term


def seating_probability(prior, customers, tables):
    """Return the probability of one context's per-word table counts.

    Follows the Chinese restaurant process, excluding the parent distribution's factor.
    """
    numerator = math.prod(
        prior.strength + prior.discount * t for t in range(sum(tables))
    )
    denominator = math.prod(prior.strength + c for c in range(sum(customers)))
    stirling_product = math.prod(
        stirling(c, t, prior.discount) for c, t in zip(customers, tables)
    )
    return numerator * stirling_product / denominator


def predicted(prior, customers, tables, word, parent_prob):
    discounted_count = customers.get(word, 0) - prior.discount * tables.get(word, 0)
    backoff_weight = prior.strength + prior.discount * sum(tables.values())
    return (discounted_count + backoff_weight * parent_prob) / (
        prior.strength + sum(customers.values())
    )


def compute_exact_predictions(config, texts, bigrams):
    """Compute each bigram's posterior mean probability by enumerating all table counts."""
    counts = Counter(
        pair
        for text in texts
        for pair in pairwise([END_TOKEN, *split_words(text), END_TOKEN])
    )
    uniform_prob = 1 / (len({word for _, word in counts}) + 1)

    def enumerate_table_counts(customers):
        choices = product(*(range(1, n + 1) for n in customers.values()))
        return (dict(zip(customers, tables)) for tables in choices)

    def filter_by_context(bigram_counts, context):
        return {
            word: n for (first, word), n in bigram_counts.items() if first == context
        }

    total_weight = 0.0
    weighted_sums = np.zeros(len(bigrams))
    for tables in enumerate_table_counts(counts):
        context_weight = math.prod(
            seating_probability(
                config.contexts,
                *(filter_by_context(n, u).values() for n in (counts, tables)),
            )
            for u in {first for first, _ in counts}
        )
        parent_customers = Counter(
            word for (_, word), n in tables.items() for _ in range(n)
        )
        for parent_tables in enumerate_table_counts(parent_customers):
            weight = context_weight * seating_probability(
                config.parent, parent_customers.values(), parent_tables.values()
            )
            weight *= uniform_prob ** sum(parent_tables.values())
            total_weight += weight
            for index, (u, word) in enumerate(bigrams):
                parent_prob = predicted(
                    config.parent, parent_customers, parent_tables, word, uniform_prob
                )
                context_counts = filter_by_context(counts, u), filter_by_context(
                    tables, u
                )
                weighted_sums[index] += weight * predicted(
                    config.contexts, *context_counts, word, parent_prob
                )
    return weighted_sums / total_weight


@pytest.mark.parametrize("rate", [0.01, 1.0, 30.0])
def test_draw_tables_matches_exact_distribution_for_small_counts(rate):
    weights = np.array(
        [stirling(9, tables, 0.7) * rate**tables for tables in range(10)]
    )
    num_samples = 40_000
    rng = np.random.default_rng(0)
    samples = PitmanYorPrior(0.7, 1.0).draw_tables(
        np.full(num_samples, 9), np.full(num_samples, rate), rng
    )
    assert np.bincount(samples, minlength=10) / num_samples == pytest.approx(
        weights / weights.sum(), abs=0.01
    )


@pytest.mark.parametrize("discount", [0.3, 0.85])
@pytest.mark.parametrize("rate", [1e-6, 0.5, 20.0, 150.0, 300.0, 5000.0, 1e9])
def test_draw_tables_approximates_exact_mean_and_std_for_large_counts(discount, rate):
    customers, num_samples = 900, 20_000
    table_counts = np.arange(customers + 1)
    log_weights = seating._log_stirling(discount, customers)[
        customers
    ] + table_counts * math.log(rate)
    weights = np.exp(log_weights - log_weights.max())
    mean = np.average(table_counts, weights=weights)
    std = math.sqrt(np.average((table_counts - mean) ** 2, weights=weights))
    counts_and_rates = np.full(num_samples, customers), np.full(num_samples, rate)
    samples = PitmanYorPrior(discount, 1.0).draw_tables(
        *counts_and_rates, np.random.default_rng(0)
    )
    assert samples.mean() == pytest.approx(mean, rel=0.05)
    assert samples.std() == pytest.approx(std, rel=0.2, abs=0.05)


def test_averaged_samples_approximate_exact_posterior(spark):
    config = SamplingConfig(
        PitmanYorPrior(0.5, 2.0), PitmanYorPrior(0.4, 1.0), burn_in=2, samples=16
    )
    texts = ["a a a a b", "b a a", "a b"]
    model = PitmanYorModel.fit(documents(spark, texts), config)
    eval_texts = ["", "a", "b", "a a b", "b b", "new a"]
    scored = index_by_id(model.score(documents(spark, eval_texts)))
    for doc_id, text in enumerate(eval_texts):
        exact_probs = compute_exact_predictions(
            config, texts, list(pairwise([END_TOKEN, *split_words(text), END_TOKEN]))
        )
        assert scored[doc_id].score == pytest.approx(
            np.log10(exact_probs).sum(), abs=0.03 * len(exact_probs)
        )


def test_counts_and_baseline_are_exact_across_shards_hops_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(words, "BLOCK_BYTES", 3000)
    monkeypatch.setattr(post, "MAX_FAN_OUT", 7)
    train_texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, 200) for seed in range(12)),
        "one",
        "one",
    ]
    eval_rows = [
        *enumerate([*train_texts, generate_text(99, 30_000)]),
        (None, "unseen one"),
        (4, "one"),
    ]
    model = PitmanYorModel.fit(documents(spark, train_texts), FAST_SAMPLING)
    scored = model.score(make_table_df(spark, "documents", eval_rows)).collect()

    counts = Counter(
        token for text in train_texts for token in [*split_words(text), END_TOKEN]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert model.train_tokens == counts.total() and len(scored) == len(eval_rows)
    for row in scored:
        tokens = [*split_words(dict(eval_rows)[row.doc_id]), END_TOKEN]
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in counts for t in tokens),
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens)
        )
        assert -math.inf < row.score < 0
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens))


def test_scores_are_independent_of_partitioning(spark):
    docs = documents(
        spark, [generate_text(seed, 300, vocabulary=40) for seed in range(9)]
    )
    partitioned, coalesced = (
        index_by_id(PitmanYorModel.fit(df, FAST_SAMPLING).score(df))
        for df in (docs, docs.coalesce(1))
    )
    assert [partitioned[n].score for n in range(9)] == pytest.approx(
        [coalesced[n].score for n in range(9)]
    )


def test_model_fit_on_empty_corpus_scores_zero(spark):
    model = PitmanYorModel.fit(documents(spark, []), FAST_SAMPLING)
    (row,) = model.score(documents(spark, ["a b"])).collect()
    assert row == pytest.approx((0, 3, 0, 0.0, 0.0, 1.0))


def test_model_outperforms_baseline_on_held_out_documents(spark, corpus_dir):
    held_out = (
        queries.language_model_scores(spark, corpus_dir).filter("held_out").collect()
    )
    assert np.mean([row.score > row.base_score for row in held_out]) > 0.9
