"""Audit scoring runs for output contract violations and transaction coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    zeroifnull,
)

from riskloom.functions.clock import DAY, period_no
from riskloom.functions.scores import is_valid_probability
from riskloom.names import ID, POSTED_AT
from riskloom.operators import contract
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_by_name
from riskloom.sources.tables import read_tables


def build_contract_report(predictions_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Report contract violations, duplicate IDs and a verdict per run. Duplicates are allowed."""
    contract.require_columns(predictions_df)
    count_columns = ["row_count", "null_ids", "invalid_probabilities"]
    per_id_df = predictions_df.groupBy("run_id", ID).agg(*contract.violation_counts())
    is_duplicate = col(ID).isNotNull() & (col("row_count") > 1)
    violation = contract.first_violation(
        col("null_ids") > 0, col("invalid_probabilities") > 0
    )
    return (
        union_by_name([per_id_df, runs_df.select("run_id")])
        .groupBy("run_id")
        .agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in count_columns),
            count_if(is_duplicate).alias("repeated_ids"),
        )
        .withColumn("verdict", coalesce(violation, lit("pass")))
    )


def compute_run_coverage(
    predictions_df: DataFrame, runs_df: DataFrame, transactions_df: DataFrame
) -> DataFrame:
    """Count the scored, missed and late-arriving transactions in each run's day range."""
    transaction_days_df = transactions_df.select(
        ID, POSTED_AT, period_no(DAY).alias("day")
    )
    expected_df = lookup_join(
        transaction_days_df,
        _explode_run_days(runs_df, transaction_days_df),
        ["day"],
        "inner",
    ).select("run_id", ID, (col(POSTED_AT) >= col("started_at")).alias("late"))
    actual_df = predictions_df.filter(isnotnull(ID)).select(
        "run_id", ID, is_valid_probability().alias("valid")
    )
    per_id_df = (
        union_by_name([expected_df, actual_df])
        .groupBy("run_id", ID)
        .agg(F.max("late").alias("late"), (count_if("valid") > 0).alias("valid"))
    )
    is_late = col("late")
    is_valid = col("valid")
    is_expected = isnotnull("late")
    per_run_df = per_id_df.groupBy("run_id").agg(
        count_if(is_expected).alias("expected"),
        count_if(is_expected & is_valid).alias("scored"),
        count_if(is_late & ~is_valid).alias("missed_late"),
        count_if(~is_late & ~is_valid).alias("missed_other"),
        count_if(~is_expected).alias("unexpected"),
    )
    return runs_df.select("run_id").join(per_run_df, "run_id", "left").fillna(0)


def _explode_run_days(runs_df: DataFrame, transaction_days_df: DataFrame) -> DataFrame:
    """Explode each run into one row per day, turning the range join into an equi-join.

    Ranges are clamped to the data's day range, so an open-ended run yields a bounded row count.
    """
    min_day, max_day = transaction_days_df.agg(
        zeroifnull(F.min("day")), zeroifnull(F.max("day"))
    ).first()
    start_day = greatest("from_day", lit(min_day))
    end_day = least("to_day", lit(max_day))
    days = explode(sequence(start_day, end_day).cast("array<bigint>"))
    return runs_df.filter(start_day <= end_day).select(
        "run_id", "started_at", days.alias("day")
    )


def prediction_contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each past run against the output contract and report what blocks publishing."""
    return build_contract_report(
        *read_tables(spark, data_dir, "past_predictions", "scoring_runs")
    )


def run_coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scored with expected transactions to detect empty, truncated and premature runs."""
    table_names = ("past_predictions", "scoring_runs", "train_transaction")
    return compute_run_coverage(*read_tables(spark, data_dir, *table_names))
