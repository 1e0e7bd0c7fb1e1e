"""Scoring layer: fit the baseline on the gold training table and score the gold test table."""

import logging

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.spec import FeatureSpec
from riskloom.models import training
from riskloom.parallel import run_concurrently
from riskloom.plans.gold import store_features
from riskloom.plans.silver import read_joined_splits
from riskloom.sources import files
from riskloom.sources.tables import StoredTable, read_parquet, read_tables, write_table
from riskloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def scoring_folder(artifacts_dir: str) -> str:
    return files.join(artifacts_dir, "scoring")


def predictions_path(artifacts_dir: str) -> str:
    return files.join(scoring_folder(artifacts_dir), training.PREDICTIONS_FOLDER)


def fit_and_predict(
    spark: SparkSession,
    gold_dir: str,
    artifacts_dir: str,
    model_dir: str | None = None,
    predictions_dir: str | None = None,
) -> list[StoredTable]:
    """Fit and score using the stored feature metadata, overwriting the model and predictions.

    Both are written under ``artifacts_dir`` unless ``model_dir`` or ``predictions_dir`` is set.
    """
    spec = FeatureSpec.load(spark, artifacts_dir)
    train, test = read_tables(spark, gold_dir, "train_features", "test_features")
    row_counts = run_concurrently(spark, train.count, test.count)
    log.info(
        "Fitting on %d rows to score %d rows, with %d features",
        *row_counts,
        len(spec.features)
    )
    model = training.fit(
        training.build_baseline_regression(spec.label_column), train, spec
    )
    predictions = training.predict(model, test, key=spec.id_column)
    stored, _ = run_concurrently(
        spark,
        lambda: write_table(
            predictions, predictions_dir or predictions_path(artifacts_dir)
        ),
        lambda: training.save_model(
            spark, model, spec, model_dir or scoring_folder(artifacts_dir)
        ),
    )
    return [stored]


def predict_with_saved_model(df: DataFrame, model_dir: str) -> DataFrame:
    """Score joined or gold rows with the most recently saved model, without retraining."""
    model, spec = training.load_model(df.sparkSession, model_dir)
    return training.predict(model, spec.scoring_rows(df), key=spec.id_column)


def scoring_fit_and_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build gold from the typed tables, run the scoring layer and return its stored predictions."""
    folder = resolve_output_folder(spark, output_dir, "scoring")
    gold_dir = files.join(folder, "gold")
    artifacts_dir = files.join(folder, "artifacts")
    store_features(*read_joined_splits(spark, data_dir), gold_dir, artifacts_dir)
    fit_and_predict(spark, gold_dir, artifacts_dir)
    return read_parquet(spark, predictions_path(artifacts_dir))
