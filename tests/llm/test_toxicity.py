"""Test toxicity scoring on held-out documents. The insults and group names are fictional."""

import random

import numpy as np
import pytest

from quadloom.llm.factorization import FactorizationMachine, FitSettings
from quadloom.llm.queries import toxicity_scores
from quadloom.llm.toxicity import drop_toxic, score_toxicity, train_toxicity_model
from tests.llm.support import (
    to_multiset,
    create_df,
    make_edge_case_documents,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["zwrax", "qolch", "xyrg"]
GROUPS = ["wuvians", "hjelks", "yzmen"]


def generate_labeled_comments(count):
    """Yield labeled comments that are toxic only if they contain both an insult and a group name."""
    rng = random.Random(3)
    for doc_id in range(count):
        terms = rng.sample(INSULTS + GROUPS, 2)
        is_toxic = (terms[0] in INSULTS) != (terms[1] in INSULTS)
        if doc_id % 2:
            text = f"{generate_text(doc_id, 6)} {terms[0]}, {generate_text(-doc_id, 6)} {terms[1]}!"
            yield doc_id, text, int(is_toxic)
        else:
            yield doc_id, generate_text(doc_id, 14), 0


@pytest.fixture(scope="module")
def train(spark):
    labeled_df = create_df(
        spark, generate_labeled_comments(2400), "doc_id bigint, text string, toxic int"
    )
    return lambda **settings: train_toxicity_model(
        with_conflicting_columns(labeled_df),
        labeled_df.filter("doc_id < 2000"),
        settings=FitSettings(**settings),
    )


@pytest.fixture(scope="module")
def model(train):
    return train()


def test_learns_feature_interactions_that_linear_model_misses(spark, train, model):
    held_out_rows = [row for row in generate_labeled_comments(2400) if row[0] >= 2000]
    docs_df = create_df(spark, held_out_rows, "doc_id bigint, text string, toxic int")

    def compute_accuracy(fitted_model):
        return score_toxicity(docs_df, fitted_model).filter(
            "predicted = toxic"
        ).count() / len(held_out_rows)

    assert compute_accuracy(model) > 0.98 and compute_accuracy(train(rank=0)) < 0.9


def test_edge_case_documents_are_scored_without_truncation(spark, model):
    toxic_suffix_row = (1, "the " * 300_000 + "ZWRAX wuvians")
    docs_df = with_conflicting_columns(
        create_df(spark, [toxic_suffix_row, *make_edge_case_documents()])
    )
    scored_rows = score_toxicity(docs_df, model).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert len({row.score for row in scored_rows if not row.text}) == 1
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    non_toxic_rows = to_multiset(
        (row.doc_id, row.text) for row in scored_rows if not row.predicted
    )
    assert to_multiset(filtered_df.select("doc_id", "text").collect()) == non_toxic_rows
    assert toxic_suffix_row not in non_toxic_rows and (900, None) in non_toxic_rows
    assert score_toxicity(create_df(spark, []), model).collect() == []


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(900, 0), (910, 0), (911, None)], 0.25)]
)
def test_falls_back_to_prior_when_a_class_is_missing(spark, labels, score):
    docs_df = create_df(spark, make_edge_case_documents())
    scored_df = score_toxicity(
        docs_df, train_toxicity_model(docs_df, create_df(spark, labels, LABELS_SCHEMA))
    )
    assert {row.score for row in scored_df.collect()} == {score}


def test_false_positive_rate_and_recall_on_held_out_sample(spark, sample):
    labels = dict(read_rows(sample, "labels", "doc_id", "toxic"))
    held_out_rows = [
        row for row in toxicity_scores(spark, sample).collect() if row.held_out
    ]
    non_toxic_preds, toxic_preds = (
        [row.predicted for row in held_out_rows if labels.get(row.doc_id) == y]
        for y in (0, 1)
    )
    assert np.mean(non_toxic_preds) < 0.03 and np.mean(toxic_preds) > 0.7


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    fm = FactorizationMachine(-1, rng.normal(size=4), rng.normal(size=(4, 3)))
    factors = fm.factors
    log_odds = -1 + fm.weights[1:].sum() + factors[1] @ (factors[2] + factors[3])
    expected = 1 / (1 + np.exp(-log_odds - factors[2] @ factors[3]))
    assert fm.probabilities(np.array([[0, 1, 1, 1]]))[0] == pytest.approx(expected)
