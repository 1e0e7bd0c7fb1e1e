"""Feature ablation: the impact on a saved model if a feature silently became 0."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, expr, get, isnotnull, when

from riskloom.functions.numeric import array_sql, fill_zero
from riskloom.functions.scores import softplus
from riskloom.models.linear import LinearModel
from riskloom.models.saved import read_scoring_inputs
from riskloom.names import LABEL
from riskloom.operators.joins import left_join
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_numeric,
    map_positions_to_names,
)
from riskloom.sizing import spread


def ablate_features(df: DataFrame, model: LinearModel) -> DataFrame:
    """Compute the log loss with and without each feature, and count alerts lost and gained.

    Each row is scored once; ablating a feature only subtracts its contribution from the log-odds.
    """

    def log_loss(log_odds: Column) -> Column:
        return softplus(log_odds * (1 - 2 * col(LABEL)))

    (terms,) = model.bind(df)
    features = list(model.weights)
    weights = expr(array_sql(f"{weight!r}D" for weight in model.weights.values()))
    base_log_odds = col("_log_odds")
    ablated_log_odds = base_log_odds - fill_zero(VALUE) * get(weights, POSITION)
    scored_df = (
        df.filter(isnotnull(LABEL))
        .withColumn("_log_odds", model.log_odds(model.partial_sum(terms)))
        .withColumn("_loss", log_loss(base_log_odds))
    )
    alert_changes = {
        "alerts_lost": (base_log_odds > 0) & (ablated_log_odds <= 0),
        "alerts_gained": (base_log_odds <= 0) & (ablated_log_odds > 0),
    }
    stats_df = (
        unpivot_numeric(scored_df, features, LABEL, "_log_odds", "_loss")
        .groupBy(POSITION)
        .agg(
            avg("_loss").alias("base_log_loss"),
            avg(
                when(ablated_log_odds == base_log_odds, col("_loss")).otherwise(
                    log_loss(ablated_log_odds)
                )
            ).alias("log_loss"),
            *(
                count_if(condition).alias(name)
                for name, condition in alert_changes.items()
            ),
        )
    )
    return map_positions_to_names(stats_df, features, "feature").fillna(
        0, list(alert_changes)
    )


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how zeroing each feature in turn degrades the latest saved model."""
    transactions_df, identity_df, model = read_scoring_inputs(spark, data_dir, "train")
    return ablate_features(left_join(spread(transactions_df), identity_df), model)
