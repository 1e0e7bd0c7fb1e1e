"""Measure the cardinality of the identity join without running it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when, zeroifnull

from riskloom.names import CAPTURED_AT, ID, SPLITS
from riskloom.operators.reshape import union_by_name, union_with_source
from riskloom.sources.tables import read_split


def audit_keys(transactions_df: DataFrame, identity_df: DataFrame) -> DataFrame:
    """Return one row of duplicate, null and orphaned join key counts from one aggregation by ID."""
    payment_count = col("payments")
    identity_count = col("captures")
    key_dfs = [
        transactions_df.select(ID, lit(1).alias("payments")),
        identity_df.select(ID, lit(1).alias("captures"), CAPTURED_AT),
    ]
    per_id_df = (
        union_by_name(key_dfs)
        .groupBy(ID)
        .agg(
            F.count(payment_count).alias("payments"),
            F.count(identity_count).alias("captures"),
            (F.min(CAPTURED_AT) < F.max(CAPTURED_AT)).alias("conflicting"),
        )
    )

    def sum_or_zero(count: Column, condition: Column | None = None) -> Column:
        return zeroifnull(F.sum(count if condition is None else when(condition, count)))

    has_key = col(ID).isNotNull()
    has_payment = has_key & (payment_count > 0)
    fanout = payment_count * greatest(when(has_key, identity_count), lit(1))
    return per_id_df.agg(
        sum_or_zero(payment_count).alias("transaction_rows"),
        count_if(has_payment).alias("transaction_ids"),
        sum_or_zero(identity_count).alias("identity_rows"),
        count_if(has_payment & (identity_count > 0)).alias("matched_ids"),
        count_if(has_payment & col("conflicting")).alias("conflicting_ids"),
        sum_or_zero(identity_count, ~has_key).alias("null_key_rows"),
        sum_or_zero(identity_count, has_key & ~has_payment).alias("orphan_rows"),
        sum_or_zero(fanout).alias("joined_rows"),
        zeroifnull(F.max(fanout)).alias("max_fanout"),
    )


def join_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate, null and orphaned join keys and the join fan-out for each split."""
    audits = {
        split: audit_keys(*read_split(spark, data_dir, split)) for split in SPLITS
    }
    return union_with_source("split", audits)
