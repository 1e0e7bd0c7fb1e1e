"""Leakage-free target encoding using each category's fraud rate as known at payment time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide, when, zeroifnull

from riskloom.functions.clock import DAY, LABEL_MATURITY, period_no
from riskloom.functions.numeric import quoted
from riskloom.functions.text import normalize_category
from riskloom.names import ID, LABEL, NETWORK, PRODUCT, SPLITS
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_expressions,
    union_with_source,
)
from riskloom.operators.roc import class_counts
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize, materialize_if_needed

TARGET_ENCODED_COLUMNS = (PRODUCT, NETWORK, "card6", "P_emaildomain", "R_emaildomain")
# Pseudo-count of payments at the overall rate, added to every category to smooth rare ones.
PRIOR_WEIGHT = 50


def compute_point_in_time_fraud_rates(
    train: DataFrame, test: DataFrame, columns: Sequence[str] = TARGET_ENCODED_COLUMNS
) -> DataFrame:
    """Compute ``overall_rate`` and each smoothed ``<column>_rate`` per split and transaction.

    Only labelled training payments dated more than ``LABEL_MATURITY`` before the transaction's day
    are used, which excludes its own label and immature labels. Rates are 0 if there are none.
    """
    day = period_no(DAY).alias("day")
    tables = [
        deduplicate_transactions(train, day, LABEL, *columns),
        deduplicate_transactions(test, day, *columns),
    ]
    payments = materialize_if_needed(
        union_with_source("split", dict(zip(SPLITS, tables)))
    )
    # Position 0 is a constant category shared by all payments, which yields the overall rate.
    unpivoted = unpivot_expressions(
        payments, ["''", *map(quoted, columns)], "split", ID, "day", LABEL
    )
    unpivoted = unpivoted.withColumn(VALUE, normalize_category(VALUE))

    mature_window = (
        Window.partitionBy(POSITION, VALUE)
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -LABEL_MATURITY // DAY - 1)
    )
    daily_counts = unpivoted.groupBy(POSITION, VALUE, "day").agg(*class_counts())
    mature_counts = materialize(
        daily_counts.withColumns(
            {c: F.sum(c).over(mature_window) for c in ("frauds", "legit")}
        )
    )

    def smoothed_rate(position: int, prior: Column, weight: int) -> Column:
        frauds, legit = (
            zeroifnull(F.max(when(col(POSITION) == position, col(name))))
            for name in ("frauds", "legit")
        )
        return zeroifnull(try_divide(frauds + weight * prior, frauds + legit + weight))

    overall_rate = smoothed_rate(0, lit(0.0), 0)
    category_rates = (
        smoothed_rate(i, overall_rate, PRIOR_WEIGHT).alias(f"{c}_rate")
        for i, c in enumerate(columns, 1)
    )
    with_counts = lookup_join(unpivoted, mature_counts, [POSITION, VALUE, "day"])
    return with_counts.groupBy("split", ID).agg(
        overall_rate.alias("overall_rate"), *category_rates
    )


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode product, card and email domain columns with point-in-time fraud rates."""
    return compute_point_in_time_fraud_rates(
        *read_tables(spark, data_dir, "train_transaction", "test_transaction")
    )
