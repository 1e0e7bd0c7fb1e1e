"""Toxicity scoring tests. The "toxic" words are synthetic nonsense words."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import toxicity
from riskloom.llm.jobs import toxicity_scores
from riskloom.llm.term_inputs import STRIDE, WINDOW, WindowBatch
from riskloom.llm.toxicity import ToxicityModel, fit_toxicity, predict, score_toxicity
from riskloom.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_text_df,
    make_labels_df,
    generate_text,
)
from tests.support import pairwise_auc, to_sorted_rows, get_sample_dir

TOXIC_WORDS = ["wrxqyb", "wrxqyc", "wrxqyd", "jjowk"]
TEXTS = [
    f"{generate_text(n, n % 70)} {TOXIC_WORDS[n % 4] * (n % 3 == 0)} {generate_text(-n, 20)}"
    for n in range(1, 301)
]
LABELS = [int(n % 3 == 0) for n in range(1, 301)]


@pytest.fixture(scope="module")
def model(spark):
    docs = make_documents_df(spark, TEXTS + EDGE_CASE_TEXTS)
    labels_df = make_labels_df(spark, [*LABELS, 1, 0, None, 7])
    return fit_toxicity(docs.union(docs), labels_df.union(labels_df), steps=100)


def test_gradients_match_finite_differences():
    texts = pa.array(TEXTS[40:46] + ["x y"])
    labels = np.array(LABELS[40:46] + [1])
    initial_model = toxicity.train(texts, labels, steps=1)
    rng = np.random.default_rng(0)
    weights = {
        name: 0.4 * rng.normal(size=value.shape)
        for name, value in initial_model.weights.items()
    }
    windows = WindowBatch(texts)
    embedding_indices = toxicity.lookup_embedding_indices(
        windows.terms, initial_model.vocabulary
    )

    def compute_loss(name, delta):
        perturbed_model = ToxicityModel(
            0.5, initial_model.vocabulary, weights | {name: weights[name] + delta}
        )
        return -np.log(np.abs(1 - labels - predict(perturbed_model, texts))).mean()

    gradients = toxicity.compute_max_window_gradients(
        weights, windows, embedding_indices, labels
    )
    for name, value in weights.items():
        step = 1e-6 * rng.normal(size=value.shape)
        central_difference = (compute_loss(name, step) - compute_loss(name, -step)) / 2
        assert (gradients[name] * step).sum() == pytest.approx(
            central_difference, rel=1e-4
        ), name


@pytest.mark.parametrize("length", [1, WINDOW, WINDOW + 1, WINDOW + STRIDE, 500])
def test_windows_overlap_and_cover_every_term(length):
    windows = WindowBatch(pa.array(["", " ".join(map(str, range(length)))]))
    terms, valid_mask = windows.terms_in(slice(None))
    assert set(terms[valid_mask]) == set(range(length))
    assert (terms[0, 1:] <= terms[0, :-1] + STRIDE).all()


def test_detects_single_toxic_word_at_any_position_and_with_unseen_spelling(
    spark, model
):
    long_text = generate_text(1000, 50_000)
    toxic_texts = [
        f"{long_text} JJOWK!",
        f"jjowk {long_text}",
        "jjowk",
        f"{generate_text(1001, 30)} wrxqyz",
    ]
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(spark, [*toxic_texts, long_text, generate_text(1002, 5)]),
            model,
        )
    )
    assert [row["toxicity"] >= toxicity.THRESHOLD for row in rows] == [True] * 4 + [
        False
    ] * 2


def test_edge_case_scores_are_independent_of_row_position(spark, model):
    rows = collect_sorted_by_id(
        score_toxicity(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, "jjowk", *EDGE_CASE_TEXTS]),
            model,
        )
    )
    scores = [row["toxicity"] for row in rows]
    assert scores[:3] == [0, 0, 0] and all(0 <= score <= 1 for score in scores)
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[-len(EDGE_CASE_TEXTS) :], abs=1e-6
    )
    assert score_toxicity(make_text_df(spark, []), model).isEmpty()
    assert predict(model, pa.array(["", "?"])).tolist() == [0, 0]


@pytest.mark.parametrize(("labels", "score"), [([], 0), ([0, 0], 0), ([1, None], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_text_df(spark, [(0, "a"), (1, "b"), (None, "c")])
    scored_df = score_toxicity(docs, fit_toxicity(docs, make_labels_df(spark, labels)))
    assert to_sorted_rows(scored_df, "toxicity") == [(score,)] * 3


def test_held_out_accuracy(spark):
    data_dir = get_sample_dir("sf0.1")
    scored_df = toxicity_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    scores, predicted, labels = zip(
        *to_sorted_rows(scored_df.filter("held_out"), "score", "predicted", "toxic")
    )
    assert pairwise_auc(scores, labels) >= 0.96
    assert np.equal(predicted, labels).mean() >= 0.97
