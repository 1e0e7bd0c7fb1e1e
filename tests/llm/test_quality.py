"""Quality scoring tests. The low-quality texts are synthetic, deliberately corrupted prose."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm.jobs import quality_scores, read_training_labels
from riskloom.llm.learning import sigmoid
from riskloom.llm.quality import THRESHOLD, fit_temperature, fit_quality, score_quality
from riskloom.llm.sampling import held_out, sample_labelled_documents
from riskloom.llm.word_vectors import DIMENSIONS, fit_word_vectors, pool_word_vectors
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


def make_quality_variants(seed, num_words):
    """Return a clean text, an all-caps variant with exclamation marks and a repeated-word variant."""
    text = generate_text(seed, num_words)
    return [
        text,
        text.upper().replace(" ", "!! "),
        "".join(f"{w} " * 4 for w in text.split()),
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts = [text for n in range(80) for text in make_quality_variants(n, 20 + n)]
    docs = make_documents_df(spark, texts + EDGE_CASE_TEXTS)
    return fit_quality(
        docs.union(docs), make_labels_df(spark, [*[1, 0, 0] * 80, 1, 0, 1, None, 7])
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    texts = [f"we feed the {pet} every day" for pet in ("cat", "dog")] + [
        "prices of oil fell hard"
    ]
    docs = make_documents_df(spark, texts * 3)
    vectors = fit_word_vectors(docs)
    cat, dog, oil, unseen = pool_word_vectors(
        pa.array(["cat", "dog", "oil", "yak"]), vectors
    )[:, :DIMENSIONS]
    assert cat @ dog == pytest.approx(1) and abs(cat @ oil) < 0.5 and not unseen.any()
    assert (fit_word_vectors(docs.repartition(2)) == vectors).all()


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_scores_unseen_documents_on_full_text(spark, model):
    text_with_clean_prefix = (
        f"{generate_text(1, 5000)} {make_quality_variants(2, 50_000)[1]}"
    )
    texts = [
        *make_quality_variants(1000, 60),
        generate_text(3, 50_000),
        text_with_clean_prefix,
    ]
    rows = collect_sorted_by_id(score_quality(make_documents_df(spark, texts), model))
    assert [row["quality"] >= THRESHOLD for row in rows] == [
        True,
        False,
        False,
        True,
        False,
    ]


def test_blank_texts_get_the_base_rate(spark, model):
    rows = collect_sorted_by_id(
        score_quality(make_documents_df(spark, EDGE_CASE_TEXTS * 2), model)
    )
    scores = [row["quality"] for row in rows]
    assert scores[:3] == pytest.approx([1 / 3] * 3) and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[: len(EDGE_CASE_TEXTS)] == pytest.approx(
        scores[len(EDGE_CASE_TEXTS) :]
    )
    assert score_quality(make_text_df(spark, []), model).isEmpty()


@pytest.mark.parametrize(("labels", "score"), [([], 1), ([0, 0], 0), ([1, None], 1)])
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = make_text_df(spark, [(0, "a"), (1, "b"), (None, "c")])
    scored_df = score_quality(docs, fit_quality(docs, make_labels_df(spark, labels)))
    assert to_sorted_rows(scored_df, "quality") == [(score,)] * 3


def test_sample_size_is_bounded_and_stratification_keeps_minority_class(spark):
    docs = make_documents_df(spark, ["a"] * 1000)
    labels_df = make_labels_df(spark, [1] * 5 + [0] * 995)
    assert (
        30
        <= sample_labelled_documents(docs, labels_df, 50, per_label=False).count()
        <= 50
    )
    sampled_labels = to_sorted_rows(
        sample_labelled_documents(docs, labels_df, 50, per_label=True), "label"
    )
    assert sampled_labels.count((1,)) == 5 and 30 <= sampled_labels.count((0,)) <= 70


def test_held_out_accuracy_and_calibration(spark):
    data_dir = get_sample_dir("sf0.1")
    assert read_training_labels(spark, data_dir, "quality").filter(held_out()).isEmpty()
    scored_df = quality_scores(spark, data_dir).join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    held_out_df = scored_df.filter("held_out")
    scores, predicted, labels = zip(
        *to_sorted_rows(held_out_df, "score", "predicted", "quality")
    )
    assert pairwise_auc(scores, labels) >= 0.99
    assert np.equal(predicted, labels).mean() >= 0.99
    assert np.mean(scores) == pytest.approx(np.mean(labels), abs=0.01)
