"""Measure the reliability of each fraud reporting channel as a label source."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, try_divide, when

from riskloom.functions.scores import verdict_to_label
from riskloom.functions.text import normalize_category
from riskloom.names import ID
from riskloom.operators.outcomes import get_latest_verdicts
from riskloom.sources.tables import read_table


def compute_channel_reliability(reports_df: DataFrame) -> DataFrame:
    """Count distinct transaction reports, verdicts and reversals per channel.

    A verdict is reversed if the latest decisive report for its transaction contradicts it.
    """
    count_exprs = {
        "reports": count("*"),
        "fraud_verdicts": count_if(col("said") == 1),
        "cleared_verdicts": count_if(col("said") == 0),
    }
    per_transaction_df = (
        reports_df.filter(isnotnull(ID))
        .withColumns(
            {"channel": normalize_category("channel"), "said": verdict_to_label()}
        )
        .select("report_id", ID, "channel", "said")
        .distinct()
        .groupBy(ID, "channel")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    fraud_count = col("fraud_verdicts")
    cleared_count = col("cleared_verdicts")
    reversed_count = F.sum(
        when(col("label") == 1, cleared_count).otherwise(fraud_count)
    )
    return (
        per_transaction_df.join(get_latest_verdicts(reports_df), ID, "left")
        .groupBy("channel")
        .agg(
            *(F.sum(name).alias(name) for name in count_exprs),
            reversed_count.alias("reversed_verdicts"),
            try_divide(reversed_count, F.sum(fraud_count + cleared_count)).alias(
                "reversal_rate"
            ),
        )
    )


def report_channel_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each channel's verdicts are reversed by a later report."""
    return compute_channel_reliability(read_table(spark, data_dir, "fraud_reports"))
