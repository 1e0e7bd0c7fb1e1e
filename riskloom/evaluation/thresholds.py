"""Alert threshold selection by score, false positive rate (FPR), review capacity or cost."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    rint,
    sequence,
    struct,
    try_divide,
    when,
)

from riskloom.evaluation.cases import MODEL, read_cases
from riskloom.functions.numeric import to_cents, fill_zero
from riskloom.names import AMOUNT, ID, LABEL
from riskloom.operators.roc import SCORE, class_counts, compute_score_curve
from riskloom.operators.running import quantile_index_range, with_running_aggregates

BASIS_POINTS = 10_000
FPR_BUDGETS_BPS = (10, 50, 100, 500)
REVIEW_COSTS_IN_CENTS = (100, 500, 2_500)


def compute_confusion_by_threshold(cases: DataFrame) -> DataFrame:
    """Compute the confusion matrix at each integer percent threshold from 0 to 100.

    A case is flagged when its score is strictly above the threshold. Cases are pre-aggregated by
    the highest threshold that flags them, so at most 102 rows per model are exploded.
    """
    nearest_pct = rint(col(SCORE) * 100)
    max_flagged_pct = when(col(SCORE) > nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    is_flagged = col("threshold_pct") <= col("last_flagging")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    tp, fp, fn = col("tp"), col("fp"), col("fn")
    return (
        cases.groupBy(MODEL, max_flagged_pct.alias("last_flagging"))
        .agg(*class_counts())
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy(MODEL, "threshold_pct")
        .agg(
            sum_if("frauds", is_flagged).alias("tp"),
            sum_if("legit", is_flagged).alias("fp"),
            sum_if("frauds", ~is_flagged).alias("fn"),
            sum_if("legit", ~is_flagged).alias("tn"),
        )
        .withColumns(
            {
                "precision": try_divide(tp, tp + fp),
                "recall": try_divide(tp, tp + fn),
                "f1": try_divide(2 * tp, 2 * tp + fp + fn),
            }
        )
    )


def select_thresholds_by_fpr(
    cases: DataFrame, budgets_bps: Sequence[int] = FPR_BUDGETS_BPS
) -> DataFrame:
    """Select each model's lowest score threshold within each FPR budget, in basis points."""
    within_budget = col("legit_so_far") * BASIS_POINTS <= col("legit_total") * col(
        "budget_bp"
    )

    def count_flagged(column: str) -> Column:
        return F.max(when(within_budget, col(f"{column}_so_far")).otherwise(0))

    return (
        compute_score_curve(cases, [MODEL])
        .withColumn("budget_bp", explode(lit(list(budgets_bps))))
        .groupBy(MODEL, "budget_bp")
        .agg(
            F.min(when(within_budget, col(SCORE))).alias("threshold"),
            count_flagged("frauds").alias("caught"),
            count_flagged("legit").alias("false_alarms"),
            try_divide(count_flagged("frauds"), F.sum("frauds")).alias("recall"),
        )
    )


def compute_cumulative_gains(cases: DataFrame) -> DataFrame:
    """Compute the fraud count and amount in the top 1 to 100 percent of each model's cases."""
    measures = cases.select(
        MODEL,
        SCORE,
        ID,
        lit(1).alias("cases"),
        col(LABEL).alias("frauds"),
        (col(LABEL) * greatest(fill_zero(AMOUNT), lit(0.0))).alias("loss"),
    )
    ranked = with_running_aggregates(
        measures, [MODEL], [desc(SCORE), ID], sums=["cases", "frauds", "loss"]
    )
    first_pct, last_pct = quantile_index_range("cases", 100)

    def fraud_rate(suffix: str) -> Column:
        return col(f"frauds_{suffix}") / col(f"cases_{suffix}")

    return ranked.filter(first_pct <= last_pct).select(
        MODEL,
        explode(sequence(first_pct, last_pct).cast("array<int>")).alias("top_pct"),
        col("cases_so_far").alias("reviewed"),
        col(SCORE).alias("min_score"),
        col("frauds_so_far").alias("frauds_caught"),
        col("loss_so_far").alias("fraud_amount_caught"),
        try_divide(fraud_rate("so_far"), fraud_rate("total")).alias("lift"),
    )


def select_thresholds_by_savings(
    cases: DataFrame, review_costs: Sequence[int] = REVIEW_COSTS_IN_CENTS
) -> DataFrame:
    """Select the threshold that maximizes net savings for each model and review cost.

    Net savings are the prevented fraud amount minus the cost of reviews. Ties go to the threshold
    with fewer alerts. The threshold is null if none yields positive savings.
    """
    prevented_cents = F.sum(col(LABEL) * greatest(to_cents(AMOUNT), lit(0))).alias(
        "stopped"
    )
    per_score = cases.groupBy(MODEL, SCORE).agg(
        count("*").alias("alerts"), prevented_cents
    )
    net_savings = col("stopped_so_far") - col("review_cents") * col("alerts_so_far")
    candidate = struct(
        net_savings.alias("saved_cents"),
        col(SCORE).alias("threshold"),
        col("alerts_so_far").alias("alerts"),
        col("stopped_so_far").alias("stopped_cents"),
    )
    return (
        with_running_aggregates(
            per_score, [MODEL], [desc(SCORE)], sums=["alerts", "stopped"]
        )
        .withColumn("review_cents", explode(lit(list(review_costs))))
        .groupBy(MODEL, "review_cents")
        .agg(F.max(when(net_savings > 0, candidate)).alias("best"))
        .select(MODEL, "review_cents", "best.*")
        .fillna(0, ["saved_cents", "alerts", "stopped_cents"])
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix across thresholds for every deployed model."""
    return compute_confusion_by_threshold(read_cases(spark, data_dir))


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the exact thresholds that maximize recall within fixed FPR budgets."""
    return select_thresholds_by_fpr(read_cases(spark, data_dir))


def cumulative_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each deployed model's cumulative gains from reviewing cases by descending score."""
    return compute_cumulative_gains(read_cases(spark, data_dir, AMOUNT))


def cost_optimal_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the threshold that maximizes savings net of review costs for each deployed model."""
    return select_thresholds_by_savings(read_cases(spark, data_dir, AMOUNT))
