"""Test the toxicity classifier on held-out texts and neutral identity mentions (all synthetic)."""

import random

import numpy as np
import pytest

from fleetlake.llm import queries, toxicity
from fleetlake.llm.toxicity import TrainingConfig, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    generate_text,
    read_rows,
    make_table_df,
)

INSULTS = ("dimwit", "dimwits", "blockhead", "nitwit")


def scores(model, spark, texts):
    rows_by_id = index_by_id(model.with_scores(documents(spark, texts)))
    return [rows_by_id[doc_id].score for doc_id in range(len(texts))]


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data in which two identity terms appear almost only in toxic texts.

    Some of the toxic texts contain no known insult.
    """
    rng, texts, labels = random.Random(0), [], []
    for doc_id in range(900):
        is_toxic = doc_id % 3 == 0
        group = rng.choice(
            ["gay", "muslim"] if is_toxic or doc_id % 50 == 1 else ["straight", "some"]
        )
        descriptor = rng.choice([*INSULTS, f"x{doc_id}"]) if is_toxic else "neighbours"
        texts.append(
            f"{generate_text(doc_id, 20)}. Those {group} people are {descriptor}!"
        )
        labels.append((doc_id, None, int(is_toxic)))
    return documents(spark, texts), make_table_df(spark, "labels", labels)


@pytest.fixture(scope="module")
def fair(biased):
    return train(*biased)


def test_fairness_penalty_removes_false_positives_on_neutral_mentions(
    spark, biased, fair
):
    neutral_texts = [
        f"My {group} friend bakes bread."
        for group in ("gay", "straight", "muslim", "hindu")
    ]
    baseline_scores = scores(
        train(*biased, TrainingConfig(fairness=0.0)), spark, neutral_texts
    )
    regularized_scores = scores(fair, spark, neutral_texts)
    assert (
        baseline_scores[0] > 0.5 > baseline_scores[1]
        and baseline_scores[2] > 0.5 > baseline_scores[3]
    )
    assert max(regularized_scores) < 0.5 and np.ptp(regularized_scores[:2]) < 0.05
    assert min(scores(fair, spark, [f"What a {insult}." for insult in INSULTS])) > 0.5


def test_detects_insult_at_end_of_long_text_and_unseen_variant(spark, fair):
    padding = "nothing to see here " * 50_000
    clean_score, insult_score, variant_score = scores(
        fair, spark, [padding, padding + "NITWIT", "so dimwitted"]
    )
    assert clean_score < 0.5 < min(insult_score, variant_score)


def test_does_not_flag_benign_words_sharing_a_prefix_with_an_insult(spark, fair):
    benign_texts = [
        "A blog about blossoms.",
        "Nitrogen is a gas.",
        "Two blocks away.",
        "A dimension.",
    ]
    assert (
        max(scores(fair, spark, benign_texts))
        < 0.5
        < min(scores(fair, spark, ["Nitwits!"]))
    )


def test_scores_edge_case_texts_and_filter_preserves_columns(spark, fair):
    assert len(set(scores(fair, spark, EDGE_CASE_TEXTS))) == 1
    docs_df = documents(spark, [*EDGE_CASE_TEXTS, "you blockhead"])
    filtered_df = fair.drop_toxic(docs_df)
    assert filtered_df.columns == docs_df.columns and set(
        index_by_id(filtered_df)
    ) == set(range(len(EDGE_CASE_TEXTS)))


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 1 / 3),
        ([(0, 1, None), (None, 1, 1), (1, 1, 7)], 1 / 3),
        ([(0, 1, 0), (0, 1, 0)], 1 / 4),
    ],
)
def test_learns_only_base_rate_when_a_class_is_missing(spark, labels, expected):
    model = train(
        documents(spark, [None, "text"]), make_table_df(spark, "labels", labels)
    )
    assert scores(model, spark, ["any text"]) == [pytest.approx(expected)]


def test_warns_when_training_does_not_converge(biased, monkeypatch):
    monkeypatch.setattr(toxicity, "_MAX_SWEEPS", 1)
    with pytest.warns(UserWarning, match="not converged"):
        train(*biased, TrainingConfig(max_examples=200))


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    rows_by_id = index_by_id(queries.toxicity_scores(spark, data_dir))
    labels = [
        row
        for row in read_rows(data_dir, "labels")
        if rows_by_id[row["doc_id"]].held_out
    ]
    y_true, y_pred = np.array(
        [(row["toxic"], rows_by_id[row["doc_id"]].predicted) for row in labels]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.02
