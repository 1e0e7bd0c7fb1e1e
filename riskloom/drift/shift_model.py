"""Adversarial validation: detect multivariate drift with a train-versus-test classifier."""

import logging
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from riskloom.functions.numeric import (
    feature_sql,
    get_common_numeric_columns,
    signed_log_sql,
)
from riskloom.models import training
from riskloom.names import CARD, ID, LABEL, SECONDS
from riskloom.operators import roc
from riskloom.operators.dedupe import keep_first_per_id
from riskloom.operators.reshape import union_by_name
from riskloom.parallel import map_concurrently
from riskloom.sources import files
from riskloom.sources.tables import read_tables, store
from riskloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)

FOLDS = (0, 1)
NEUTRAL_PROBABILITY = 0.5


def compute_adversarial_scores(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Predict the out-of-fold probability that each transaction belongs to the test set.

    Time and card number are excluded because they would leak the split.
    """
    features = get_common_numeric_columns(
        train_df, test_df, exclude=(ID, LABEL, SECONDS, CARD)
    )
    combined_df = union_by_name(
        [
            _prepare_features(train_df, features, is_test=0),
            _prepare_features(test_df, features, is_test=1),
        ]
    )
    passthrough_cols = (ID, "is_test", "fold")
    assembler = training.build_assembler(
        [name for name in combined_df.columns if name not in passthrough_cols]
    )
    vectors_df = training.prepare_training_vectors(
        combined_df, assembler, *passthrough_cols
    )
    fold_class_pairs = {
        tuple(row) for row in vectors_df.select("fold", "is_test").distinct().collect()
    }

    def score_fold(fold: int) -> DataFrame:
        holdout_df = vectors_df.filter(col("fold") == fold)
        fit_df = vectors_df.filter(col("fold") != fold)
        if not {(1 - fold, 0), (1 - fold, 1)} <= fold_class_pairs:
            return holdout_df.select(
                *passthrough_cols, lit(NEUTRAL_PROBABILITY).alias("test_probability")
            )
        estimator = LogisticRegression(labelCol="is_test", regParam=0.01, maxIter=20)
        scored_df = training.fit_pipeline_on_vectors(estimator, fit_df).transform(
            holdout_df
        )
        return scored_df.select(
            *passthrough_cols, training.class_probability().alias("test_probability")
        )

    split = when(col("is_test") == 1, "test").otherwise("train")
    scored_df = union_by_name(
        map_concurrently(train_df.sparkSession, score_fold, FOLDS)
    )
    return scored_df.select(split.alias("split"), ID, "fold", "test_probability")


def _prepare_features(
    transactions_df: DataFrame, features: Sequence[str], is_test: int
) -> DataFrame:
    """Deduplicate by ID, assign folds, and apply a signed log transform to compress long tails."""
    feature_exprs = (feature_sql(transactions_df.schema[name]) for name in features)
    return keep_first_per_id(transactions_df).selectExpr(
        ID,
        f"{is_test} AS is_test",
        f"INT(pmod({ID}, {len(FOLDS)})) AS fold",
        *(
            f"{signed_log_sql(expr)} AS input_{i}"
            for i, expr in enumerate(feature_exprs)
        ),
    )


def compute_adversarial_auc(scored_df: DataFrame) -> float | None:
    """Compute the ROC AUC of adversarial scores: 0.5 means no drift, 1 fully separable splits."""
    is_test = (col("split") == "test").cast("int")
    return roc.compute_overall_auc(scored_df, col("test_probability"), is_test)


def train_test_shift_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score transactions by adversarial validation and save the ROC AUC as a drift metric."""
    folder = resolve_output_folder(spark, output_dir, "shift")
    tables = read_tables(spark, data_dir, "train_transaction", "test_transaction")
    scored_df = store(
        compute_adversarial_scores(*tables), files.join(folder, "novelty")
    )
    auc = compute_adversarial_auc(scored_df)
    log.info("Test is told from train with a ROC AUC of %s", auc)
    files.write_json(spark, files.join(folder, "drift.json"), {"roc_auc": auc})
    return scored_df
