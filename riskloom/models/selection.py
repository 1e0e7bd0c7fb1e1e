"""Select the smallest feature subset, by random forest importance, with near full-model AUC."""

from collections.abc import Sequence
from dataclasses import replace
from math import ceil

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from riskloom.features.spec import FeatureSpec
from riskloom.models import training
from riskloom.names import LABEL, SECONDS
from riskloom.operators import roc
from riskloom.parallel import map_concurrently
from riskloom.plans.silver import read_joined_split
from riskloom.sources.tables import create_local_df
from riskloom.sources.workspace import resolve_output_folder

SHORTLIST_FRACTIONS = (1 / 8, 1 / 4, 1 / 2)
AUC_TOLERANCE = 0.005
# Evaluation is out-of-time because a deployed model scores future data. The last such fraction of
# the time range is the test set, and the one before it is the validation set used for selection.
HOLDOUT_FRACTION = 0.2


def select_features(
    train_df: DataFrame, folder: str, tolerance: float = AUC_TOLERANCE
) -> DataFrame:
    """Rank the features, evaluate top-k subsets, and save the smallest qualifying one as metadata.

    All features are kept if no subset is within ``tolerance`` of the full model's validation ROC
    AUC, or if the validation set lacks a class. The reported AUCs come from a separate test set.
    """
    spark = train_df.sparkSession
    spec = FeatureSpec.of(train_df)
    max_time = F.max(SECONDS)
    holdout_duration = (F.max(SECONDS) - F.min(SECONDS)) * HOLDOUT_FRACTION
    validation_cutoff, test_cutoff = train_df.agg(
        max_time - 2 * holdout_duration, max_time - holdout_duration
    ).first()
    split_col = (
        when(col(SECONDS) > lit(test_cutoff), "report")
        .when(col(SECONDS) > lit(validation_cutoff), "choose")
        .otherwise("fit")
    )
    split_df = spec.training_rows(train_df.withColumn("role", split_col), "role")
    vectors_df = training.prepare_tree_training_vectors(
        split_df, training.build_assembler(spec.features), LABEL, "role"
    )

    feature_indices = range(len(spec.features))
    full_model, baseline_auc = _fit_and_evaluate_forest(vectors_df, feature_indices)
    importances = full_model.stages[-1].featureImportances.toArray().tolist()
    ranked_indices = sorted(feature_indices, key=lambda i: -importances[i])
    subsets = [
        ranked_indices[: ceil(fraction * len(ranked_indices))]
        for fraction in SHORTLIST_FRACTIONS
    ]
    selected_indices, selected_model = ranked_indices, full_model
    if baseline_auc is not None:
        trials = map_concurrently(
            spark,
            lambda subset: (subset, *_fit_and_evaluate_forest(vectors_df, subset)),
            subsets,
        )
        qualifying_trials = (
            (subset, model)
            for subset, model, auc in trials
            if auc >= baseline_auc - tolerance
        )
        selected_indices, selected_model = next(
            qualifying_trials, (selected_indices, selected_model)
        )
    full_auc, selected_auc = map_concurrently(
        spark,
        lambda m: _compute_auc(m, vectors_df, "report"),
        [full_model, selected_model],
    )
    replace(
        spec, features=tuple(spec.features[i] for i in sorted(selected_indices))
    ).save(spark, folder)
    return create_local_df(
        spark,
        (
            (
                spec.features[i],
                importances[i],
                rank,
                rank <= len(selected_indices),
                full_auc,
                selected_auc,
            )
            for rank, i in enumerate(ranked_indices, start=1)
        ),
        "feature string, importance double, importance_rank int, selected boolean, "
        "auc_all_features double, auc_selected double",
    )


def _fit_and_evaluate_forest(
    vectors_df: DataFrame, feature_indices: Sequence[int]
) -> tuple[PipelineModel, float | None]:
    """Fit a random forest on ``feature_indices`` and return it with its validation ROC AUC."""
    slicer = VectorSlicer(
        inputCol=training.FEATURES_COL,
        outputCol="offered",
        indices=sorted(feature_indices),
    )
    forest = RandomForestClassifier(
        featuresCol="offered",
        labelCol=LABEL,
        numTrees=30,
        maxDepth=7,
        minInstancesPerNode=10,
        impurity="entropy",
        seed=1,
    )
    model = training.fit_pipeline_on_vectors(
        forest, slicer.transform(vectors_df.filter("role = 'fit'")), slicer
    )
    return model, _compute_auc(model, vectors_df, "choose")


def _compute_auc(
    model: PipelineModel, vectors_df: DataFrame, split: str
) -> float | None:
    scored_df = model.transform(vectors_df.filter(col("role") == split))
    return roc.compute_overall_auc(scored_df, training.class_probability(), col(LABEL))


def forest_feature_selection(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank all features by random forest importance and flag a subset with comparable AUC."""
    folder = resolve_output_folder(spark, output_dir, "feature-selection")
    return select_features(read_joined_split(spark, data_dir, "train"), folder)
