"""Calibration curves and isotonic recalibration of predicted fraud probabilities."""

from collections.abc import Mapping

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, least, lit

from riskloom.evaluation.cases import MODEL, read_cases
from riskloom.names import ID, LABEL
from riskloom.operators.reshape import union_by_name
from riskloom.operators.roc import SCORE
from riskloom.parallel import map_concurrently
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.workspace import materialize, resolve_output_folder

NUM_BINS = 10
CALIBRATED = "calibrated"


def compute_calibration_curve(
    cases_df: DataFrame, num_bins: int = NUM_BINS
) -> DataFrame:
    """Compute predicted and observed fraud rates per equal-width score bin, and ECE per model."""
    score, label = col(SCORE), col(LABEL)
    bin_index = least(floor(score * num_bins), lit(num_bins - 1)).cast("int")
    model_window = Window.partitionBy(MODEL)
    weighted_error = col("cases") * F.abs(col("mean_score") - col("fraud_rate"))
    return (
        cases_df.groupBy(MODEL, bin_index.alias("bin_no"))
        .agg(
            count("*").alias("cases"),
            F.sum(label).alias("frauds"),
            avg(score).alias("mean_score"),
            avg(label).alias("fraud_rate"),
            avg((score - label) * (score - label)).alias("brier"),
        )
        .withColumn(
            "model_ece",
            F.sum(weighted_error).over(model_window)
            / F.sum("cases").over(model_window),
        )
    )


def fit_calibrators(
    cases_df: DataFrame, folder: str
) -> dict[int, IsotonicRegressionModel]:
    """Fit and save an isotonic regression from score to fraud rate for each model.

    Tied scores are aggregated first. MLlib then pools adjacent violators within each range
    partition in parallel, so only the few pooled points are collected for the final pass.
    """
    fraud_rates_df = cases_df.groupBy(MODEL, SCORE).agg(
        avg(LABEL).alias("rate"), count("*").alias("cases")
    )

    def fit_and_save(model_id: int) -> tuple[int, IsotonicRegressionModel]:
        estimator = IsotonicRegression(
            featuresCol=SCORE,
            labelCol="rate",
            weightCol="cases",
            predictionCol=CALIBRATED,
        )
        calibrator = estimator.fit(fraud_rates_df.filter(col(MODEL) == model_id))
        calibrator.write().overwrite().save(files.join(folder, f"{MODEL}={model_id}"))
        return model_id, calibrator

    model_rows = collect_bounded(cases_df.select(MODEL).distinct(), "models")
    return dict(
        map_concurrently(
            cases_df.sparkSession,
            fit_and_save,
            (model_id for (model_id,) in model_rows),
        )
    )


def load_calibrators(
    spark: SparkSession, folder: str
) -> dict[int, IsotonicRegressionModel]:
    return {
        int(name.removeprefix(f"{MODEL}=")): IsotonicRegressionModel.load(
            files.join(folder, name)
        )
        for name in files.list_names(spark, folder)
    }


def calibrate(
    scores: DataFrame, calibrators: Mapping[int, IsotonicRegressionModel]
) -> DataFrame:
    """Add a ``calibrated`` column from ``model_id`` and ``score``; null for unknown models."""
    unmatched_df = scores.filter(~col(MODEL).isin(*calibrators))
    calibrated_dfs = (
        calibrator.transform(scores.filter(col(MODEL) == model_id))
        for model_id, calibrator in calibrators.items()
    )
    return union_by_name(
        [*calibrated_dfs, unmatched_df.withColumn(CALIBRATED, lit(None).cast("double"))]
    )


def calibration_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each deployed model's probabilities match the observed fraud rates."""
    return compute_calibration_curve(read_cases(spark, data_dir))


def score_recalibration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recalibrate historical scores to observed fraud rates, preserving each model's ordering."""
    folder = files.join(
        resolve_output_folder(spark, output_dir, "recalibration"), "mappings"
    )
    cases_df = materialize(read_cases(spark, data_dir))
    return calibrate(
        cases_df.select(MODEL, ID, SCORE), fit_calibrators(cases_df, folder)
    )
