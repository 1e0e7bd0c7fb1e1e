"""Mine interpretable fraud rules with high support and lift.

Rules are the cells of a cube over the categorical columns, built a few columns at a time. Each row
holds a partial rule over the processed columns, the conditions for the remaining columns, and its
counts. Each step expands rules with and without the next conditions, aggregates identical rows,
and prunes rules below the minimum fraud support, since extending a rule cannot increase its
support. The transactions are scanned once, and all counts are exact.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    col,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    size,
    when,
    zeroifnull,
)

from riskloom.functions.numeric import quoted
from riskloom.functions.text import normalize_text_or_null
from riskloom.names import LABEL, NETWORK, PRODUCT
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.joins import lookup_join
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize

MATCH_CHECKS = tuple(f"M{i}" for i in range(1, 10))
RULE_COLUMNS = (
    PRODUCT,
    NETWORK,
    "card6",
    "P_emaildomain",
    "R_emaildomain",
    *MATCH_CHECKS,
)
# Each step expands a row into at most 2 ** COLUMNS_PER_STEP rows before aggregation.
COLUMNS_PER_STEP = 3


def mine_rules(
    transactions_df: DataFrame,
    columns: Sequence[str] = RULE_COLUMNS,
    min_frauds: int = 5,
    min_fraud_share: Fraction = Fraction(1, 100),
    min_lift: Fraction = Fraction(3),
) -> DataFrame:
    """Return each set of ``column=value`` conditions that meets all three thresholds, with counts.

    Each labelled transaction counts once. Values are normalised; null or empty values match no
    condition. Lift is the rule's fraud rate divided by the overall rate, compared without rounding.
    """
    conditions = {f"condition_{i}": _condition(name) for i, name in enumerate(columns)}
    labelled_df = transactions_df.filter(col(LABEL).isNotNull()).withColumns(conditions)
    cube_df = materialize(
        deduplicate_transactions(labelled_df, LABEL, *conditions)
        .groupBy(*conditions)
        .agg(
            count("*").alias("transactions"), count_if(col(LABEL) == 1).alias("frauds")
        )
    )
    total_transactions, total_frauds = cube_df.agg(*_count_aggregates()).first()
    min_support = max(min_frauds, math.ceil(min_fraud_share * total_frauds), 1)
    cube_df = cube_df.withColumn("rule", array().cast("array<string>"))
    condition_columns = list(conditions)
    for start in range(0, len(condition_columns), COLUMNS_PER_STEP):
        cube_df = _extend_rules(
            cube_df, condition_columns[start : start + COLUMNS_PER_STEP], min_support
        )

    lift_numerator = col("frauds").cast("decimal(19, 0)") * total_transactions
    lift_denominator = col("transactions").cast("decimal(19, 0)") * total_frauds
    meets_min_lift = (
        lift_numerator * min_lift.denominator >= lift_denominator * min_lift.numerator
    )
    return cube_df.filter((size("rule") > 0) & meets_min_lift).select(
        array_join("rule", " & ").alias("rule"),
        size("rule").alias("conditions"),
        "transactions",
        "frauds",
        (lift_numerator.cast("double") / lift_denominator.cast("double")).alias("lift"),
    )


def _condition(column: str) -> Column:
    return concat(lit(f"{column}="), normalize_text_or_null(col(quoted(column))))


def _count_aggregates() -> list[Column]:
    return [zeroifnull(F.sum(name)).alias(name) for name in ("transactions", "frauds")]


def _extend_rules(
    cube_df: DataFrame, condition_columns: Sequence[str], min_support: int
) -> DataFrame:
    """Extend rules with every subset of the conditions and prune those with too few frauds."""
    for name in condition_columns:
        base_and_extended = array("rule", array_append("rule", col(name)))
        candidates = when(isnull(name), array("rule")).otherwise(base_and_extended)
        cube_df = cube_df.withColumn("rule", explode(candidates)).drop(name)
    cube_df = materialize(
        cube_df.groupBy(*cube_df.drop("transactions", "frauds").columns).agg(
            *_count_aggregates()
        )
    )
    support_df = (
        cube_df.filter(col("frauds") > 0).groupBy("rule").agg(*_count_aggregates())
    )
    frequent_rules_df = materialize(
        support_df.filter(col("frauds") >= min_support).select("rule")
    )
    return lookup_join(cube_df, frequent_rules_df, ["rule"], "inner")


def fraud_rule_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """List combinations of product, card, email and match values with a fraud lift of at least 3."""
    return mine_rules(read_table(spark, data_dir, "train_transaction"))
