"""Point-in-time retraining, using only the labels known at a cutoff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, timestamp_seconds

from riskloom.features.spec import FeatureSpec
from riskloom.functions.clock import DAY, LABEL_MATURITY, ORIGIN_SECONDS
from riskloom.models import training
from riskloom.names import ID, LABEL, SECONDS
from riskloom.operators.joins import lookup_join
from riskloom.operators.outcomes import get_latest_verdicts
from riskloom.operators.reshape import union_by_name
from riskloom.operators.roc import class_counts
from riskloom.plans.silver import read_joined_splits
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import resolve_output_folder

DEFAULT_CUTOFF = 259 * DAY


def build_retraining_set(
    train_df: DataFrame,
    test_df: DataFrame,
    reports_df: DataFrame,
    spec: FeatureSpec,
    cutoff: int,
) -> DataFrame:
    """Union the mature rows of both splits, labelled by their latest pre-cutoff verdict, if any."""
    train_df, test_df = (
        df.filter(col(SECONDS) < cutoff - LABEL_MATURITY) for df in (train_df, test_df)
    )
    cutoff_time = timestamp_seconds(lit(ORIGIN_SECONDS + cutoff))
    known_reports_df = reports_df.filter(col("reported_at") < cutoff_time)
    verdicts_df = get_latest_verdicts(known_reports_df).select(
        ID, col("label").alias("_verdict")
    )
    # Join before the union, while each split is partitioned by id, to avoid reshuffling wide rows.
    train_df, test_df = (
        lookup_join(df, verdicts_df, [ID]) for df in (train_df, test_df)
    )
    combined_df = union_by_name(
        [
            spec.training_rows(train_df, "_verdict"),
            spec.scoring_rows(test_df, "_verdict"),
        ]
    )
    return combined_df.withColumn(LABEL, coalesce("_verdict", LABEL, lit(0))).drop(
        "_verdict"
    )


def retrain_with_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = DEFAULT_CUTOFF,
) -> DataFrame:
    """Refit the baseline as of ``cutoff`` (transaction seconds); score test rows from then on."""
    folder = resolve_output_folder(spark, output_dir, "retrained")
    train_df, test_df = read_joined_splits(spark, data_dir)
    spec = FeatureSpec.of(train_df)
    reports_df = read_table(spark, data_dir, "fraud_reports")
    assembler = training.build_assembler(spec.features)
    vectors_df = training.prepare_training_vectors(
        build_retraining_set(train_df, test_df, reports_df, spec, cutoff),
        assembler,
        LABEL,
    )
    fraud_count, legit_count = vectors_df.agg(*class_counts()).first()
    row_counts = {"train_rows": fraud_count + legit_count, "train_frauds": fraud_count}
    model = training.fit_pipeline_on_vectors(
        training.build_baseline_regression(), vectors_df, assembler
    )
    predictions_df = training.predict(
        model,
        spec.scoring_rows(test_df.filter(col(SECONDS) >= cutoff)),
        *(lit(count).cast("bigint").alias(name) for name, count in row_counts.items()),
    )
    return training.save_model_and_predictions(
        model, spec, predictions_df, folder, {"cutoff": cutoff, **row_counts}
    )
