"""Exact ranking metrics, computed as aggregates over a curve with one row per distinct score."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, desc, lit, try_divide, when

from riskloom.functions.scores import is_alert
from riskloom.names import LABEL
from riskloom.operators.running import with_running_aggregates

SCORE = "score"


def class_counts() -> list[Column]:
    """Return the count aggregates ``frauds`` (label 1) and ``legit`` (label 0)."""
    return [
        count_if(col(LABEL) == 1).alias("frauds"),
        count_if(col(LABEL) == 0).alias("legit"),
    ]


def compute_score_curve(cases: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``class_counts`` per group and ``score``, with running sums by descending score."""
    counts = cases.groupBy(*keys, SCORE).agg(*class_counts())
    return with_running_aggregates(
        counts, keys, [desc(SCORE)], sums=["frauds", "legit"]
    )


def roc_auc() -> Column:
    """Return ROC AUC: the probability that a fraud outranks a legitimate row; ties count half."""
    u_statistic = F.sum(col("legit") * (col("frauds_so_far") - col("frauds") / 2))
    return try_divide(
        u_statistic, F.sum("frauds").cast("double") * F.sum("legit")
    ).alias("roc_auc")


def pr_auc() -> Column:
    """Return average precision: the mean of the precision at each fraud's score."""
    precision = col("frauds_so_far") / (col("frauds_so_far") + col("legit_so_far"))
    return try_divide(F.sum(col("frauds") * precision), F.sum("frauds")).alias("pr_auc")


def alert_count(count_col: str) -> Column:
    """Sum ``count_col`` (``frauds`` or ``legit``) over the scores that raise an alert."""
    return F.sum(when(is_alert(SCORE), col(count_col)).otherwise(0))


def alert_rate(count_col: str) -> Column:
    return try_divide(alert_count(count_col), F.sum(count_col))


def compute_overall_auc(df: DataFrame, score: Column, label: Column) -> float | None:
    """Compute ``roc_auc`` over the whole table, or return None if either class is missing."""
    cases = df.select(lit(0).alias("_all"), score.alias(SCORE), label.alias(LABEL))
    return compute_score_curve(cases, ["_all"]).agg(roc_auc()).first()[0]
