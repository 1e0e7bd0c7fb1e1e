"""Tests for fitted models using closed-form results, optimality conditions and holdout accuracy."""

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.sql.functions import col, desc, lit

from riskloom.catalog import JOBS
from riskloom.drift.shift_model import compute_adversarial_scores
from riskloom.errors import ContractError, TrainingError
from riskloom.evaluation.backtest import run_walk_forward_backtest
from riskloom.features.device_velocity import compute_device_velocity
from riskloom.features.spec import FeatureSpec
from riskloom.functions.clock import DAY
from riskloom.models import challengers, ridge, saved, training
from riskloom.models.anomalies import NormalProfile, flag_anomalies
from riskloom.models.behaviour import build_behaviour_features
from riskloom.models.linear import LinearModel
from riskloom.models.per_product import model_folder, score_by_product
from riskloom.models.retraining import build_retraining_set
from riskloom.models.selection import select_features
from riskloom.names import DATASETS, ID, LABEL, PROBABILITY, SPLITS
from riskloom.sources.tables import create_local_df, read_table, read_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    timestamp_at,
    make_capture,
    create_input_df,
    make_payment,
    to_sorted_rows,
    settings,
)


def create_grouped_df(spark, column_ddl, class_counts):
    """Create a DataFrame with the given (fraud, non-fraud) row counts for each column value."""
    samples = [
        (label, value)
        for value, (fraud_count, legit_count) in class_counts.items()
        for label in [1] * fraud_count + [0] * legit_count
    ]
    rows = [
        (transaction_id, *sample, 1.0) for transaction_id, sample in enumerate(samples)
    ]
    return create_local_df(
        spark, rows, f"{ID} bigint, {LABEL} int, {column_ddl}, constant double"
    )


def get_scores_by_value(scored_df, column):
    return {
        value: round(score, 3)
        for value, score in to_sorted_rows(scored_df, column, PROBABILITY)
    }


class TestBaseline:
    def fit_and_score(self, train_df):
        spec = FeatureSpec.of(train_df)
        model = training.fit(
            training.build_baseline_regression(), spec.training_rows(train_df), spec
        )
        return training.predict(
            model, spec.scoring_rows(train_df), col("`a.b`").alias("flag")
        )

    def test_predicts_fraud_rate_per_group(self, spark, either_plan):
        train_df = create_grouped_df(spark, "`a.b` int", {None: (1, 9), 1: (3, 2)})
        assert get_scores_by_value(self.fit_and_score(train_df), "flag") == {
            0: 0.1,
            1: 0.6,
        }

    @pytest.mark.parametrize("label", [0, 1])
    def test_single_class_training_predicts_that_class(self, spark, label):
        train_df = create_grouped_df(
            spark, "`a.b` int", {0: (label, 1 - label), 1: (label, 1 - label)}
        )
        assert to_sorted_rows(self.fit_and_score(train_df), PROBABILITY) == [
            (label,),
            (label,),
        ]

    @pytest.mark.parametrize(
        ("column", "lack"), [("`a.b` int", "row"), ("s string", "feature")]
    )
    def test_requires_rows_and_features(self, spark, column, lack):
        with pytest.raises(TrainingError, match=f"no {lack}"):
            self.fit_and_score(
                create_local_df(spark, [], f"{ID} bigint, {LABEL} int, {column}")
            )


@pytest.mark.parametrize("name", ["boosted_trees_scoring", "forest_feature_selection"])
def test_tree_models_are_independent_of_input_partitioning(spark, tmp_path, name):
    """Use more rows than MLlib samples when computing split candidates."""
    rng = np.random.default_rng(1)
    amounts, day_deltas = rng.normal(size=(2, 18_000)).tolist()
    labels = (
        (np.add(amounts, day_deltas) + rng.normal(size=len(day_deltas)) > 2)
        .astype(int)
        .tolist()
    )
    rows = [
        make_payment(n, n, isFraud=label, TransactionAmt=amount, D1=day_delta)
        for n, (label, amount, day_delta) in enumerate(zip(labels, amounts, day_deltas))
    ]
    columns = ID, LABEL, "TransactionDT", "TransactionAmt", "D1"
    payments_df = create_input_df(spark, "train_transaction", rows).select(*columns)
    results = []
    for num_files, conf_overrides in ((1, {}), (7, LARGE_INPUT_SETTINGS)):
        data_dir = tmp_path / f"files-{num_files}"
        for split in SPLITS:
            payments_df.repartition(num_files).write.parquet(
                str(data_dir / f"{split}_transaction")
            )
            payments_df.select(ID).limit(1).write.parquet(
                str(data_dir / f"{split}_identity")
            )
        with settings(spark, conf_overrides):
            results.append(JOBS[name](spark, str(data_dir)).toArrow())
    assert_same_rows(*results)


def test_model_is_not_saved_when_predictions_fail_validation(spark, folder):
    train_df = create_grouped_df(spark, "flag int", {0: (1, 2), 1: (2, 1)})
    spec = FeatureSpec.of(train_df)
    model = training.fit(
        training.build_baseline_regression(), spec.training_rows(train_df), spec
    )
    null_id_df = training.predict(
        model, train_df.withColumn(ID, lit(None).cast("bigint"))
    )
    with pytest.raises(ContractError):
        training.save_model_and_predictions(model, spec, null_id_df, folder)
    assert not Path(folder).exists()


def test_class_weights_balance_class_totals(spark):
    train_df = create_grouped_df(spark, "flag int", {0: (1, 12), 1: (3, 4)})
    spec = FeatureSpec.of(train_df)
    model, weights = challengers.fit_class_weighted(spec.training_rows(train_df), spec)
    assert weights["frauds"] * 4 == weights["legit"] * 16
    assert get_scores_by_value(training.predict(model, train_df, "flag"), "flag") == {
        0: 0.25,
        1: 0.75,
    }


def test_one_hot_encoding_ignores_case_and_zeroes_unseen_values(
    spark, folder, either_plan
):
    class_counts = {"a": (1, 1), " A": (0, 2), None: (2, 1), "": (1, 0)}
    train_df = create_grouped_df(spark, "card4 string", class_counts)
    model = challengers.fit_with_categories(
        train_df, FeatureSpec.of(train_df), folder, ["card4"]
    )
    known_df, unseen_df = (
        challengers.with_category_codes(df, folder, ["card4"])
        for df in (train_df, create_grouped_df(spark, "card4 string", {"new": (0, 1)}))
    )
    scored_df = training.predict(model, known_df, "card4")
    assert get_scores_by_value(scored_df, "card4") == {
        "a": 0.25,
        " A": 0.25,
        None: 0.75,
        "": 0.75,
    }
    assert {
        row.card4_indicators.numNonzeros()
        for row in model.transform(known_df).collect()
    } == {1}
    assert model.transform(unseen_df).first().card4_indicators.numNonzeros() == 0
    assert to_sorted_rows(read_table(spark, folder, "vocabulary"), "value") == [
        ("(none)",),
        ("a",),
    ]


def test_behaviour_features_do_not_leak_future_data(spark, odd_dir):
    *tables, reports_df = read_tables(spark, odd_dir, *DATASETS, "fraud_reports")
    train_tables = tuple(tables[:2])
    test_tables = tuple(tables[2:])
    velocity_df = compute_device_velocity(*test_tables).join(test_tables[0], ID)
    target_payment = velocity_df.orderBy(desc("recent_payments"), ID).first()
    cutoff = target_payment.TransactionDT
    is_target = col(ID) == target_payment[ID]
    as_of_reports_df = reports_df.where(col("reported_at") <= timestamp_at(cutoff))
    # Some edge-case reports predate their payment, so that payment is already known at the cutoff.
    reported_ids = [key for (key,) in to_sorted_rows(as_of_reports_df, ID)]
    paid_by_cutoff = col("TransactionDT") <= cutoff
    captured_by_cutoff = col("captured_at") <= timestamp_at(cutoff)
    as_of_tables = [
        (
            payments_df.where(paid_by_cutoff | col(ID).isin(reported_ids)),
            identity_df.where(captured_by_cutoff | is_target),
        )
        for payments_df, identity_df in (train_tables, test_tables)
    ]
    # A payment's own captures identify its device even if late, so only other payments' are withheld.
    late_captures_df = test_tables[1].where(~captured_by_cutoff & ~is_target)
    complete_df = (
        test_tables[0].where(paid_by_cutoff).join(late_captures_df, ID, "left_anti")
    )
    as_of_features, full_features = (
        build_behaviour_features(*inputs).join(complete_df, ID, "left_semi").toArrow()
        for inputs in (
            (*as_of_tables, as_of_reports_df),
            (train_tables, test_tables, reports_df),
        )
    )
    assert 0 < as_of_features.num_rows < test_tables[0].select(ID).distinct().count()
    assert_same_rows(full_features, as_of_features)


@pytest.mark.parametrize(("captured", "on_device"), [(99, 1), (100, 0), (10 * DAY, 0)])
def test_windows_span_both_splits_and_exclude_late_captures(spark, captured, on_device):
    train_tables, test_tables = (
        (
            create_input_df(
                spark, f"{split}_transaction", [make_payment(key, paid_at, card1=7)]
            ),
            create_input_df(
                spark,
                f"{split}_identity",
                [make_capture(key, captured_at, DeviceKey="kiosk")],
            ),
        )
        for split, key, paid_at, captured_at in (
            ("train", 1, 0, captured),
            ("test", 2, 100, 100),
        )
    )
    row = build_behaviour_features(
        train_tables, test_tables, create_input_df(spark, "fraud_reports", [])
    ).first()
    counts = np.expm1(
        [row.count_1h, row.prior_count, row.recent_payments, row.recent_cards]
    )
    assert counts.tolist() == pytest.approx([1, 1, on_device, on_device])


def test_rare_and_unseen_products_fall_back_to_global_model(spark, folder):
    train_df = create_grouped_df(
        spark, "ProductCD string", {"a/b": (2, 6), "rare": (1, 7), None: (5, 4)}
    )
    products = dict.fromkeys(["a/b", "A/B", "rare", None], (0, 1))
    scored_df = score_by_product(
        train_df, create_grouped_df(spark, "ProductCD string", products), folder, 2
    )
    results = [
        (name, row_count, round(score, 3))
        for _, name, row_count, score in to_sorted_rows(scored_df)
    ]
    assert results == [("a/b", 8, 0.25)] + [("(all)", 25, 0.32)] * 3
    assert all(
        training.load_model(spark, model_folder(folder, name)) for name in ("a/b", None)
    )


class TestBacktest:
    def test_trains_only_on_earlier_periods(self, spark):
        periods = {0: (0, 3), 10: (1, 1), 20: (4, 1), 50: (1, 0)}
        train_df = create_grouped_df(spark, "moment bigint", periods)
        timestamped_df = train_df.withColumn(
            "TransactionDT", col("moment").cast("string")
        ).drop("moment")
        assert get_scores_by_value(
            run_walk_forward_backtest(timestamped_df, interval=10), "train_rows"
        ) == {5: 0.2, 10: 0.5}


class TestRetraining:
    def test_uses_only_mature_payments_and_reports_before_cutoff(self, spark):
        cutoff = 40 * DAY
        schema = f"{ID} bigint, TransactionDT bigint"
        train_df = create_local_df(
            spark, [(1, 0, 1), (2, 0, 1), (3, 0, None)], f"{schema}, {LABEL} int"
        )
        test_df = create_local_df(
            spark, [(4, 10 * DAY - 1), (5, 10 * DAY), (6, 0)], schema
        )
        verdicts = [
            (1, "cleared", -1),
            (2, "cleared", 0),
            (4, "cleared", -5),
            (4, " FRAUD", -5),
        ]
        reports = [
            {
                "report_id": report_id,
                ID: key,
                "verdict": verdict,
                "reported_at": timestamp_at(cutoff + offset),
            }
            for report_id, (key, verdict, offset) in enumerate(verdicts)
        ]
        reports_df = create_input_df(spark, "fraud_reports", reports)
        retraining_df = build_retraining_set(
            train_df, test_df, reports_df, FeatureSpec.of(train_df), cutoff
        )
        assert to_sorted_rows(retraining_df, ID, LABEL) == [
            (1, 0),
            (2, 1),
            (3, 0),
            (4, 1),
            (6, 0),
        ]


class TestRidge:
    @pytest.fixture
    def rows(self):
        rng = np.random.default_rng(1)
        signal = rng.normal(size=300)
        card = np.arange(300) % 17
        columns = {
            ID: np.arange(300),
            LABEL: (signal + rng.normal(size=300) > 2).astype("int32"),
            "card1": card,
            "signal": signal,
            "twin": signal,
            "constant": 0.1,
            "long_tail": np.exp(3 * signal),
            "in_one_fold": (card % 3 == 1) * rng.normal(size=300),
        }
        return pd.DataFrame(columns)

    def test_odds_ratios_satisfy_optimality_conditions(self, spark, rows, folder):
        report = ridge.compute_odds_ratios(
            spark.createDataFrame(rows), folder
        ).toPandas()
        values = rows[report.feature]
        odds_ratios = dict(zip(report.feature, report.odds_ratio))
        np.testing.assert_allclose(report.mean_value, values.mean())
        np.testing.assert_allclose(report.std_dev, values.std(), atol=1e-12)
        assert odds_ratios["constant"] == 1 and odds_ratios["signal"] == pytest.approx(
            odds_ratios["twin"]
        )

        model = ridge.RidgeModel.load(spark, folder).on_raw_values()
        empty_identity_df = create_local_df(spark, [], f"{ID} bigint")
        scores_df = saved.score(spark.createDataFrame(rows), empty_identity_df, model)
        residuals = (
            np.array([score for _, score in to_sorted_rows(scores_df)]) - rows[LABEL]
        )
        standardised = ((values - values.mean()) / values.std()).assign(constant=0)
        gradient = residuals @ standardised / len(rows) + 0.01 * np.log(
            report.odds_ratio.to_numpy()
        )
        np.testing.assert_allclose([residuals.mean(), *gradient], 0, atol=1e-9)

    def test_single_class_yields_unit_odds_ratios(self, spark, rows, folder):
        report_df = ridge.compute_odds_ratios(
            spark.createDataFrame(rows.assign(isFraud=1)), folder
        )
        assert set(to_sorted_rows(report_df, "odds_ratio")) == {(1,)}

    def test_penalty_search_matches_separate_mllib_fits(self, spark, rows, folder):
        train_df = spark.createDataFrame(rows).coalesce(2)
        trials = to_sorted_rows(
            ridge.search_penalty(train_df, folder, penalties=[0.001, 1.0])
        )
        vectors_df = training.build_assembler(
            FeatureSpec.of(train_df).features
        ).transform(train_df)
        assert len(trials) == 6
        for penalty, fold, row_count, loss, is_selected in trials:
            holdout_df = vectors_df.where(col("card1") % 3 == fold)
            regression = LogisticRegression(labelCol=LABEL, regParam=penalty, tol=1e-12)
            scored_df = regression.fit(
                vectors_df.where(col("card1") % 3 != fold)
            ).transform(holdout_df)
            losses = [
                -math.log(row.probability[row[LABEL]]) for row in scored_df.collect()
            ]
            assert (row_count, loss) == (
                len(losses),
                pytest.approx(np.mean(losses), rel=1e-5),
            )
            assert is_selected == (penalty == 0.001)
        refitted_model = ridge.RidgeModel.load(spark, folder)
        assert refitted_model.penalty == 0.001
        np.testing.assert_allclose(
            refitted_model.means, rows[refitted_model.features].mean()
        )

    def test_skips_validation_fold_containing_all_fraud(self, spark, folder):
        train_df = create_grouped_df(spark, "card1 bigint", {None: (2, 2), -2: (0, 3)})
        trials_df = ridge.search_penalty(train_df, folder, penalties=[0.1, 1.0])
        assert to_sorted_rows(trials_df, "penalty", "fold", "chosen") == [
            (0.1, 1, False),
            (1.0, 1, True),
        ]


def test_saved_model_returns_valid_probabilities_for_extreme_values(spark):
    rows = [(1, 1.7e308, 1.7e308), (2, 1.7e308, 0.0), (3, None, 1.7e308)]
    transactions_df = create_local_df(
        spark, rows, f"{ID} bigint, up double, down double"
    )
    model = LinearModel(0.0, {"up": 50.0, "down": -50.0, "retired": 1.0})
    scores_df = saved.score(
        transactions_df, create_local_df(spark, [], f"{ID} bigint"), model
    )
    assert to_sorted_rows(scores_df) == [(1, 0.5), (2, 1.0), (3, 0.0)]


class TestShiftModel:
    def test_returns_neutral_score_when_training_fold_is_missing_a_split(self, spark):
        train_df = create_local_df(
            spark, [(1, 0.0), (2, -1e12), (2, -1e12)], f"{ID} bigint, x double"
        )
        scores = dict(
            to_sorted_rows(
                compute_adversarial_scores(train_df, train_df.where(f"{ID} = 2")),
                ID,
                "test_probability",
            )
        )
        assert scores == {1: pytest.approx(0.5), 2: 0.5}


def test_feature_selection_keeps_informative_features(spark, folder):
    noise = np.random.default_rng(1).normal(size=(1500, 15))
    pdf = pd.DataFrame(noise).add_prefix("x").assign(TransactionID=range(1500))
    pdf = pdf.assign(
        TransactionDT=pdf[ID], isFraud=((pdf.x3 > 0) & (pdf.x9 > 0)).astype(int)
    )
    report = select_features(spark.createDataFrame(pdf), folder).toPandas()
    assert set(report[report.selected].feature) == {"x3", "x9"}
    assert report.importance.sum() == pytest.approx(1) and report.auc_selected[0] > 0.98
    assert FeatureSpec.load(spark, folder).features == ("x3", "x9")


def test_flags_outliers_and_unseen_combinations_as_anomalies(spark, folder):
    rng = np.random.default_rng(1)
    latent_factor = rng.normal(size=1000)
    columns = {
        ID: range(1000),
        "a": latent_factor,
        "b": latent_factor,
        "c": rng.normal(size=1000),
        "fixed": 0.0,
    }
    train_df = spark.createDataFrame(pd.DataFrame(columns))
    rows = [(1, 1.0, 1.0, None, 0.0), (2, 1.0, -1.0, 0.0, 0.0), (3, 0.0, 0.0, 1e6, 0.0)]
    flagged_df = flag_anomalies(
        train_df, create_local_df(spark, rows, train_df.schema), folder
    )
    assert to_sorted_rows(flagged_df, ID, "is_anomaly") == [
        (1, False),
        (2, True),
        (3, True),
    ]
    assert to_sorted_rows(flagged_df, ID, "top_feature")[2] == (3, "c")
    assert (
        NormalProfile.load(spark, folder).score(train_df).where("is_anomaly").count()
        == 10
    )
