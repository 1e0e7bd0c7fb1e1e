"""Drift in a model's score distribution between consecutive runs."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, try_divide, when

from riskloom.functions.scores import is_alert, is_valid_probability
from riskloom.names import PROBABILITY
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import contains_quantile, with_running_aggregates
from riskloom.sizing import collect_bounded
from riskloom.sources.tables import create_local_df, read_tables


def compute_score_drift(predictions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Summarize each run's valid scores and measure their distance from the model's previous run.

    The distance is the exact two-sample Kolmogorov-Smirnov statistic.
    """
    scores_df = predictions_df.filter(is_valid_probability()).select(
        col("run_id").alias("source"), PROBABILITY
    )
    run_pairs_df = _with_previous_run(runs_df, scores_df)
    run_roles_df = union_by_name(
        run_pairs_df.select(
            "run_id", col(source_col).alias("source"), lit(1).alias(role)
        )
        for role, source_col in [("now", "run_id"), ("before", "previous_run_id")]
    )
    histogram_df = (
        lookup_join(scores_df, run_roles_df, ["source"], "inner")
        .groupBy("run_id", PROBABILITY)
        .agg(count("now").alias("now"), count("before").alias("before"))
    )

    def empirical_cdf(role: str) -> Column:
        return try_divide(f"{role}_so_far", f"{role}_total")

    current_count = col("now")
    probability = col(PROBABILITY)
    metric_exprs = {
        "scores": F.sum(current_count),
        "mean_score": F.sum(current_count * probability) / F.sum(current_count),
        "p99_score": F.max(when(contains_quantile("now", 99, 100), probability)),
        "alert_rate": F.sum(when(is_alert(), current_count).otherwise(0))
        / F.sum(current_count),
    }
    ks_distance = F.max(F.abs(empirical_cdf("now") - empirical_cdf("before"))).alias(
        "ks_distance"
    )
    return (
        with_running_aggregates(
            histogram_df, ["run_id"], [PROBABILITY], sums=["now", "before"]
        )
        .groupBy("run_id")
        .agg(*(expr.alias(name) for name, expr in metric_exprs.items()), ks_distance)
        .join(run_pairs_df, "run_id")
        .select("run_id", "model_id", *metric_exprs, "previous_run_id", "ks_distance")
    )


def _with_previous_run(runs_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Return the runs that have scores, each with the ID of its model's previous scored run."""
    scored_runs_df = scores_df.select(col("source").alias("run_id")).distinct()
    previous_run_id = lag("run_id").over(
        Window.partitionBy("model_id").orderBy("run_id")
    )
    run_pairs_df = (
        runs_df.join(scored_runs_df, "run_id")
        .select("run_id", "model_id")
        .withColumn("previous_run_id", previous_run_id)
    )
    return create_local_df(
        runs_df.sparkSession, collect_bounded(run_pairs_df, "runs"), run_pairs_df.schema
    )


def score_drift_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's scores with the model's previous run to detect drift without labels."""
    return compute_score_drift(
        *read_tables(spark, data_dir, "past_predictions", "scoring_runs")
    )
