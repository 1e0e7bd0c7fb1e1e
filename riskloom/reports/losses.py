"""Expected loss reports: the daily review queue and the fraud loss rollup."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    grouping,
    isnotnull,
    row_number,
    when,
)

from riskloom.functions.clock import DAY, payment_unix_seconds, period_no, utc_month
from riskloom.functions.numeric import fill_zero, nan_to_null
from riskloom.functions.scores import is_alert
from riskloom.functions.text import normalize_category
from riskloom.names import (
    AMOUNT,
    CARD,
    ID,
    LABEL,
    NETWORK,
    PROBABILITY,
    PRODUCT,
    SECONDS,
)
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.outcomes import get_latest_scores
from riskloom.operators.reshape import union_by_name
from riskloom.operators.roc import SCORE
from riskloom.sizing import with_join_hint
from riskloom.sources.tables import create_local_df, read_tables

DAILY_REVIEWS = 20
SUBTOTAL = "(all)"


def build_daily_review_queue(
    predictions_df: DataFrame,
    transactions_df: DataFrame,
    queue_size: int = DAILY_REVIEWS,
) -> DataFrame:
    """Return the top ``queue_size`` payments per day by expected loss (score times amount).

    Each task keeps only its top rows per day before the shuffle, so busy days do not cause skew.
    """
    payments_df = deduplicate_transactions(
        transactions_df.filter(nan_to_null(AMOUNT) > 0), SECONDS, CARD, AMOUNT
    )
    rank_window = Window.partitionBy("day_no").orderBy(desc("expected_loss"), ID)
    return (
        payments_df.join(with_join_hint(get_latest_scores(predictions_df)), ID)
        .withColumns(
            {"day_no": period_no(DAY), "expected_loss": col(SCORE) * col(AMOUNT)}
        )
        .withColumn("queue_rank", row_number().over(rank_window))
        .filter(col("queue_rank") <= queue_size)
        .select(
            "day_no",
            "queue_rank",
            ID,
            CARD,
            col(SCORE).alias(PROBABILITY),
            "expected_loss",
        )
    )


def build_loss_rollup(
    predictions_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Sum expected and actual fraud loss by month, product and card network, with subtotals."""
    dimensions = {
        "month": utc_month(payment_unix_seconds()),
        "product": normalize_category(PRODUCT),
        "network": normalize_category(NETWORK),
    }
    amount = fill_zero(AMOUNT)
    measures: dict[str, Column] = {
        "transactions": count("*"),
        "alerts": count_if(is_alert(SCORE)),
        "amount": F.sum(amount),
        "expected_loss": F.sum(col(SCORE) * amount),
        "fraud_loss": F.sum(when(col(LABEL) == 1, amount)),
    }
    aggregated_df = (
        deduplicate_transactions(
            transactions_df, SECONDS, PRODUCT, NETWORK, AMOUNT, LABEL
        )
        .join(with_join_hint(get_latest_scores(predictions_df)), ID)
        .groupBy(*(dimension.alias(name) for name, dimension in dimensions.items()))
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    # A rollup of empty input returns no rows, so add a placeholder row to guarantee a grand total.
    placeholder_df = create_local_df(
        aggregated_df.sparkSession, [(None,)], "month string"
    )
    return (
        union_by_name([aggregated_df, placeholder_df])
        .rollup(*dimensions)
        .agg(
            grouping("month").alias("grand"),
            *(F.sum(name).alias(name) for name in measures)
        )
        .filter(isnotnull("month") | (col("grand") == 1))
        .drop("grand")
        .fillna(SUBTOTAL)
        .fillna(0)
    )


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top twenty payments by expected loss for analyst review."""
    return build_daily_review_queue(
        *read_tables(spark, data_dir, "past_predictions", "train_transaction")
    )


def expected_loss_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report expected and actual fraud loss by month, product and network, with subtotals."""
    return build_loss_rollup(
        *read_tables(spark, data_dir, "past_predictions", "train_transaction")
    )
