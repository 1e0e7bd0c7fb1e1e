"""Classification metrics per model, overall and by business segment."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, try_divide, when

from riskloom.evaluation.cases import MODEL, read_cases
from riskloom.functions.scores import negative_log_likelihood
from riskloom.functions.text import normalize_category
from riskloom.names import ID, NETWORK, PRODUCT
from riskloom.operators import roc
from riskloom.sizing import with_join_hint
from riskloom.sources import files
from riskloom.sources.tables import read_table, store
from riskloom.sources.workspace import resolve_output_folder


def compute_classifier_metrics(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute exact ROC AUC, PR AUC, recall, precision, false positive rate and log loss per group.

    Ratios with a zero denominator are null.
    """
    frauds = col("frauds")
    legit = col("legit")
    score = col(roc.SCORE)
    true_positives = roc.alert_count("frauds")
    total_loss = F.sum(
        frauds * negative_log_likelihood(score)
        + legit * negative_log_likelihood(1 - score)
    )
    return (
        roc.compute_score_curve(cases, keys)
        .groupBy(*keys)
        .agg(
            F.sum(frauds + legit).alias("cases"),
            F.sum(frauds).alias("frauds"),
            roc.roc_auc(),
            roc.pr_auc(),
            roc.alert_rate("frauds").alias("recall"),
            try_divide(true_positives, true_positives + roc.alert_count("legit")).alias(
                "precision"
            ),
            roc.alert_rate("legit").alias("false_alarm_rate"),
            (total_loss / F.sum(frauds + legit)).alias("log_loss"),
        )
    )


def compute_metrics_by_segment(
    cases: DataFrame, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Run ``compute_classifier_metrics`` per model, dimension and segment in a single pass."""
    segments = array(
        *(
            struct(lit(name).alias("dimension"), segment.alias("segment"))
            for name, segment in dimensions.items()
        )
    )
    segmented = cases.select("*", inline(segments))
    return compute_classifier_metrics(segmented, [MODEL, "dimension", "segment"])


def model_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write ROC AUC, PR AUC, recall, precision and log loss for every deployed model."""
    metrics = compute_classifier_metrics(read_cases(spark, data_dir), [MODEL]).drop(
        "false_alarm_rate"
    )
    folder = resolve_output_folder(spark, output_dir, "evaluation")
    return store(metrics, files.join(folder, "model_metrics"))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics by product, card network and identity coverage."""
    identity = read_table(spark, data_dir, "train_identity")
    identity_flags = with_join_hint(
        identity.select(ID, lit(True).alias("identified")).distinct()
    )
    cases = read_cases(spark, data_dir, PRODUCT, NETWORK).join(
        identity_flags, ID, "left"
    )
    dimensions = {
        "product": normalize_category(PRODUCT),
        "network": normalize_category(NETWORK),
        "identity": when(col("identified"), "yes").otherwise("no"),
    }
    return compute_metrics_by_segment(cases, dimensions).drop(
        "pr_auc", "precision", "log_loss"
    )
