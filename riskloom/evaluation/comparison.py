"""Champion/challenger comparison on shared cases, using the paired test of DeLong et al. (1988)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from riskloom.evaluation.cases import MODEL, read_cases
from riskloom.functions.scores import is_alert
from riskloom.names import ID, LABEL
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_with_source
from riskloom.operators.roc import SCORE, compute_score_curve
from riskloom.sources.workspace import materialize

PAIR = ["model_a", "model_b"]
SIDES = ("a", "b")


def compare_models(cases_df: DataFrame) -> DataFrame:
    """Compute AUCs, the standard error of their difference, and alert disagreements per model pair.

    Only cases scored by both models are compared.
    """
    placements_df = _with_placement_values(materialize(_build_paired_cases(cases_df)))
    is_fraud = col(LABEL) == 1
    placement_diff = col("placement_a") - col("placement_b")

    def variance_of_mean(condition: Column) -> Column:
        return try_divide(
            var_samp(when(condition, placement_diff)), count_if(condition)
        )

    alert_only_a = is_alert("score_a") & ~is_alert("score_b")
    alert_only_b = is_alert("score_b") & ~is_alert("score_a")
    return placements_df.groupBy(*PAIR).agg(
        count("*").alias("shared"),
        *(
            avg(when(is_fraud, col(f"placement_{side}"))).alias(f"auc_{side}")
            for side in SIDES
        ),
        sqrt(variance_of_mean(is_fraud) + variance_of_mean(~is_fraud)).alias(
            "diff_std_error"
        ),
        count_if(is_fraud & alert_only_a).alias("frauds_only_a"),
        count_if(is_fraud & alert_only_b).alias("frauds_only_b"),
        count_if(~is_fraud & alert_only_a).alias("false_only_a"),
        count_if(~is_fraud & alert_only_b).alias("false_only_b"),
    )


def _build_paired_cases(cases_df: DataFrame) -> DataFrame:
    """Return one row per transaction and pair of models that scored it.

    The list collected for each transaction holds only one entry per model.
    """
    other_model_scores = F.filter(
        "scores", lambda other: other[MODEL] > col("a")[MODEL]
    )
    return (
        cases_df.groupBy(ID, LABEL)
        .agg(collect_list(struct(MODEL, SCORE)).alias("scores"))
        .withColumn("a", explode("scores"))
        .withColumn("b", explode(other_model_scores))
        .select(
            *(col(side)[MODEL].alias(f"model_{side}") for side in SIDES),
            *(col(side)[SCORE].alias(f"score_{side}") for side in SIDES),
            LABEL,
        )
    )


def _with_placement_values(paired_df: DataFrame) -> DataFrame:
    """Add the DeLong placement value for each model in the pair.

    This is the fraction of opposite-class cases against which a case is ranked correctly.
    """
    dfs_by_side = {
        side: paired_df.withColumnRenamed(f"score_{side}", SCORE) for side in SIDES
    }
    curves_df = materialize(
        compute_score_curve(union_with_source("side", dfs_by_side), [*PAIR, "side"])
    )

    def fraction_above(count_col: str) -> Column:
        return try_divide(
            col(f"{count_col}_so_far") - col(count_col) / 2, f"{count_col}_total"
        )

    placement_by_label = array(
        fraction_above("frauds"), 1 - fraction_above("legit")
    ).alias("by_label")
    for side in SIDES:
        score_col = f"score_{side}"
        curve_df = curves_df.filter(col("side") == side)
        lookup_df = curve_df.select(
            *PAIR, col(SCORE).alias(score_col), placement_by_label
        )
        paired_df = lookup_join(paired_df, lookup_df, [*PAIR, score_col])
        paired_df = paired_df.withColumn(
            f"placement_{side}", get("by_label", LABEL)
        ).drop("by_label")
    return paired_df


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare deployed models on their shared cases to inform promotion decisions."""
    return compare_models(read_cases(spark, data_dir))
