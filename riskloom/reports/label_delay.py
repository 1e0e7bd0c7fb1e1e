"""Measure fraud reporting delay to assess the label maturity of weekly cohorts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, unix_micros, when

from riskloom.functions.clock import (
    DAY,
    MICROS_PER_SECOND,
    WEEK,
    payment_unix_micros,
    period_no,
)
from riskloom.names import ID, SECONDS
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.outcomes import filter_decisive_reports
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running import with_running_aggregates
from riskloom.sources.tables import read_tables

HORIZON_DAYS = (7, 30, 60)


def build_delay_cohorts(payments_df: DataFrame, reports_df: DataFrame) -> DataFrame:
    """Compute weekly reported fraud counts and delays. ``payments_df`` must be deduplicated."""
    first_reports_df = (
        filter_decisive_reports(reports_df)
        .filter(col("label") == 1)
        .groupBy(ID)
        .agg(unix_micros(F.min("reported_at")).alias("reported_micros"))
    )
    delay_micros = col("reported_micros") - payment_unix_micros()
    delay_days = when(delay_micros < 0, 0).otherwise(delay_micros) / (
        DAY * MICROS_PER_SECOND
    )
    histogram_df = (
        payments_df.join(first_reports_df, ID, "left")
        .groupBy(period_no(WEEK).alias("week_no"), delay_days.alias("delay"))
        .agg(
            count("*").alias("transactions"), count("reported_micros").alias("reported")
        )
    )
    delay = col("delay")
    reported_count = col("reported")
    cumulative_count = col("reported_so_far")
    total_count = col("reported_total")
    # The median falls in one histogram bin, or possibly between two when the count is even.
    is_median_bin = total_count.between(
        2 * (cumulative_count - reported_count), 2 * cumulative_count
    )
    return (
        with_running_aggregates(histogram_df, ["week_no"], ["delay"], sums=["reported"])
        .groupBy("week_no")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum(reported_count).alias("reported"),
            *(
                F.sum(when(delay <= days, reported_count).otherwise(0)).alias(
                    f"within_{days}d"
                )
                for days in HORIZON_DAYS
            ),
            avg(when(is_median_bin, delay)).alias("median_delay_days"),
        )
    )


def label_delay_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fraud reporting delay by week to show when each cohort's labels are mature."""
    *split_dfs, reports_df = read_tables(
        spark, data_dir, "train_transaction", "test_transaction", "fraud_reports"
    )
    return build_delay_cohorts(
        union_by_name(deduplicate_transactions(df, SECONDS) for df in split_dfs),
        reports_df,
    )
