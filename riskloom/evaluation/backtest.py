"""Out-of-time backtest: score each period with a baseline retrained on all earlier periods."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.evaluation.metrics import compute_classifier_metrics
from riskloom.features.spec import FeatureSpec
from riskloom.functions.clock import WEEK, period_no
from riskloom.models import training
from riskloom.names import ID, LABEL, PROBABILITY
from riskloom.operators.reshape import union_by_name
from riskloom.operators.roc import SCORE, class_counts
from riskloom.parallel import map_concurrently
from riskloom.plans.silver import read_joined_split
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.tables import create_local_df, store, write_table
from riskloom.sources.workspace import resolve_output_folder

PERIOD = "period_no"
RETRAINING_INTERVAL = 4 * WEEK
SCORES_SCHEMA = f"{PERIOD} bigint, {ID} bigint, {LABEL} int, train_rows bigint, {PROBABILITY} double"


def run_walk_forward_backtest(
    train_df: DataFrame, interval: int = RETRAINING_INTERVAL
) -> DataFrame:
    """Score each period with a model trained only on earlier periods, if they have both classes."""
    spark = train_df.sparkSession
    spec = FeatureSpec.of(train_df)
    features_df = spec.training_rows(
        train_df.withColumn(PERIOD, period_no(interval)), PERIOD
    )
    vectors_df = training.prepare_training_vectors(
        features_df, training.build_assembler(spec.features), ID, LABEL, PERIOD
    )
    train_sizes = _count_train_rows_by_period(vectors_df)

    def fit_and_score(period: int) -> DataFrame:
        history_df = vectors_df.filter(col(PERIOD) < period)
        model = training.fit_pipeline_on_vectors(
            training.build_baseline_regression(), history_df
        )
        train_size = lit(train_sizes[period]).alias("train_rows")
        return training.predict(
            model, vectors_df.filter(col(PERIOD) == period), PERIOD, LABEL, train_size
        )

    scored_periods = map_concurrently(spark, fit_and_score, train_sizes)
    return union_by_name([create_local_df(spark, [], SCORES_SCHEMA), *scored_periods])


def _count_train_rows_by_period(vectors_df: DataFrame) -> dict[int, int]:
    """Return the number of earlier rows for each period whose history contains both classes."""
    period_counts = collect_bounded(
        vectors_df.groupBy(PERIOD).agg(*class_counts()), "periods"
    )
    train_sizes, fraud_count, legit_count = {}, 0, 0
    for row in sorted(period_counts):
        if fraud_count and legit_count:
            train_sizes[row[PERIOD]] = fraud_count + legit_count
        fraud_count = fraud_count + row.frauds
        legit_count = legit_count + row.legit
    return train_sizes


def walk_forward_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain the baseline every four weeks on prior data only; save its scores and metrics."""
    folder = resolve_output_folder(spark, output_dir, "backtest")
    train_df = read_joined_split(spark, data_dir, "train")
    scores_df = store(run_walk_forward_backtest(train_df), files.join(folder, "scores"))
    metrics_df = compute_classifier_metrics(
        scores_df.withColumnRenamed(PROBABILITY, SCORE), [PERIOD]
    )
    write_table(metrics_df, files.join(folder, "period_metrics"))
    return scores_df
