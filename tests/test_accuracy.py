"""Model quality tests on the largest sample, which has over 2,000 fraud cases for training."""

import json
from functools import cache
from pathlib import Path

import numpy as np
import pytest

from riskloom.catalog import JOBS
from riskloom.functions.numeric import get_common_numeric_columns
from riskloom.models import challengers, training
from riskloom.names import CARD, ID, LABEL, PROBABILITY, SECONDS, SPLITS
from riskloom.plans.silver import read_joined_split
from riskloom.sources.tables import read_table
from tests.support import pairwise_auc, run_duckdb_query, to_sorted_rows, get_sample_dir

REPORTED_FRAUD_SQL = (
    "SELECT TransactionID FROM fraud_reports WHERE lower(trim(verdict)) = 'fraud'"
)
JOINED_TEST_IDS_SQL = (
    f"SELECT {ID} FROM test_transaction LEFT JOIN test_identity USING ({ID})"
)
FRAUD_RATE_SQL = f"SELECT avg(coalesce({LABEL}, 0)) FROM train_transaction"


@pytest.fixture(scope="module")
def data_dir():
    return get_sample_dir("sf0.1")


@pytest.fixture(scope="module")
def run(spark, data_dir, tmp_path_factory):
    """Provide a runner that executes each job once and returns its rows and output directory."""

    @cache
    def run_job(name):
        output_dir = str(tmp_path_factory.mktemp(name))
        return JOBS[name](spark, data_dir, output_dir).toArrow(), output_dir

    return run_job


def is_reported(data_dir, predictions):
    return np.isin(
        predictions[ID], run_duckdb_query(data_dir, REPORTED_FRAUD_SQL)[ID].drop_null()
    )


def auc_on_reports(data_dir, predictions):
    return pairwise_auc(predictions[PROBABILITY], is_reported(data_dir, predictions))


@pytest.mark.parametrize(
    ("name", "least_auc"),
    [
        ("scoring_fit_and_predict", 0.8),
        ("end_to_end_scoring", 0.8),
        ("class_weighted_scoring", 0.8),
        ("categorical_model_scoring", 0.8),
        ("boosted_trees_scoring", 0.8),
        ("behaviour_model_scoring", 0.8),
        ("per_product_models", 0.78),
    ],
)
def test_model_scores_every_test_row_and_meets_min_auc(run, data_dir, name, least_auc):
    predictions, _ = run(name)
    assert to_sorted_rows(predictions, ID) == to_sorted_rows(
        run_duckdb_query(data_dir, JOINED_TEST_IDS_SQL)
    )
    assert auc_on_reports(data_dir, predictions) >= least_auc


@pytest.mark.parametrize(
    ("name", "saved_in"),
    [
        ("scoring_fit_and_predict", "artifacts/scoring"),
        ("end_to_end_scoring", "artifacts/scoring"),
        ("class_weighted_scoring", "."),
        ("categorical_model_scoring", "."),
        ("boosted_trees_scoring", "."),
        ("behaviour_model_scoring", "."),
    ],
)
def test_reloaded_model_reproduces_predictions(spark, run, data_dir, name, saved_in):
    predictions, output_dir = run(name)
    model, spec = training.load_model(spark, f"{output_dir}/{saved_in}")
    test_df = read_joined_split(spark, data_dir, "test")
    if name == "behaviour_model_scoring":
        test_df = test_df.join(read_table(spark, output_dir, "test_behaviour"), ID)
    scoring_df = spec.scoring_rows(test_df, *challengers.CATEGORY_COLUMNS)
    if name == "categorical_model_scoring":
        scoring_df = challengers.with_category_codes(scoring_df, output_dir)
    assert to_sorted_rows(training.predict(model, scoring_df)) == to_sorted_rows(
        predictions, ID, PROBABILITY
    )


@pytest.mark.parametrize("name", ["scoring_fit_and_predict", "end_to_end_scoring"])
def test_mean_probability_is_near_fraud_rate(run, data_dir, name):
    ((fraud_rate,),) = to_sorted_rows(run_duckdb_query(data_dir, FRAUD_RATE_SQL))
    assert fraud_rate / 2 <= np.mean(run(name)[0][PROBABILITY]) <= 2 * fraud_rate


def test_class_weighted_alerts_meet_min_recall(run, data_dir):
    predictions, _ = run("class_weighted_scoring")
    assert (
        predictions["alert"].to_numpy()[is_reported(data_dir, predictions)].mean()
        >= 0.55
    )


@pytest.mark.parametrize(
    "name", ["categorical_model_scoring", "behaviour_model_scoring"]
)
def test_additional_features_improve_auc_over_baseline(run, data_dir, name):
    baseline, challenger = (run(job)[0] for job in ("scoring_fit_and_predict", name))
    assert auc_on_reports(data_dir, challenger) > auc_on_reports(data_dir, baseline)


def test_retrained_model_scores_rows_after_cutoff_and_meets_min_auc(run, data_dir):
    predictions, _ = run("retrain_with_reports")
    post_cutoff_ids = run_duckdb_query(
        data_dir, f"{JOINED_TEST_IDS_SQL} WHERE TransactionDT >= 22377600"
    )
    assert to_sorted_rows(predictions, ID) == to_sorted_rows(post_cutoff_ids)
    assert auc_on_reports(data_dir, predictions) >= 0.78


def test_backtest_stores_metrics_and_meets_min_auc_in_periods_with_enough_fraud(
    spark, run
):
    scores, output_dir = run("walk_forward_backtest")
    scores_by_period = dict(list(scores.to_pandas().groupby("period_no")))
    aucs = {
        period: pairwise_auc(rows[PROBABILITY], rows[LABEL])
        for period, rows in scores_by_period.items()
    }
    metrics_df = read_table(spark, output_dir, "period_metrics")
    assert dict(to_sorted_rows(metrics_df, "period_no", "roc_auc")) == pytest.approx(
        aucs
    )
    assert (
        min(
            aucs[period]
            for period, rows in scores_by_period.items()
            if rows[LABEL].sum() >= 200
        )
        >= 0.78
    )


def test_shift_model_auc_is_comparable_to_best_single_feature(spark, run, data_dir):
    scores, output_dir = run("train_test_shift_model")
    scores_pdf = scores.to_pandas()
    auc = pairwise_auc(scores_pdf.test_probability, scores_pdf.split == "test")
    assert json.loads(Path(output_dir, "drift.json").read_text())[
        "roc_auc"
    ] == pytest.approx(auc)
    assert not scores_pdf.duplicated(["split", ID]).any()

    split_dfs = [
        read_table(spark, data_dir, f"{split}_transaction") for split in SPLITS
    ]
    features = get_common_numeric_columns(*split_dfs, exclude=(ID, SECONDS, CARD))
    train_pdf, test_pdf = (
        df.toArrow().to_pandas().drop_duplicates(ID) for df in split_dfs
    )
    values = np.nan_to_num(np.vstack([train_pdf[features], test_pdf[features]]))
    feature_aucs = [
        pairwise_auc(column, np.arange(len(values)) >= len(train_pdf))
        for column in values.T
    ]
    assert auc >= max(*feature_aucs, 1 - min(feature_aucs)) - 0.02


def test_gated_release_challenger_meets_min_auc_and_best_model_is_published(
    run, data_dir
):
    published, _ = run("gated_model_release")
    ((champion_auc, challenger_auc, model_id),) = set(
        to_sorted_rows(published, "champion_auc", "challenger_auc", "model_id")
    )
    ((champion_id,),) = to_sorted_rows(
        run_duckdb_query(data_dir, "SELECT max(model_id) FROM saved_models")
    )
    assert challenger_auc >= 0.82
    assert model_id == champion_id + (challenger_auc > champion_auc)
    assert to_sorted_rows(published, ID) == to_sorted_rows(
        run_duckdb_query(data_dir, JOINED_TEST_IDS_SQL)
    )
