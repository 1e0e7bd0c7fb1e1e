"""Challenger models that share the baseline's inputs and output contract."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from riskloom.errors import TrainingError
from riskloom.features.categories import fit_vocabulary, with_codes
from riskloom.features.spec import FeatureSpec
from riskloom.functions.scores import is_alert
from riskloom.models import training
from riskloom.names import LABEL
from riskloom.operators.roc import class_counts
from riskloom.plans.silver import read_joined_splits
from riskloom.sources import files
from riskloom.sources.tables import read_parquet, store
from riskloom.sources.workspace import resolve_output_folder

# String columns whose cardinality is low enough for one-hot encoding.
CATEGORY_COLUMNS = (
    "ProductCD",
    "card4",
    "card6",
    "P_emaildomain",
    "R_emaildomain",
    *(f"M{number}" for number in range(1, 10)),
    "DeviceType",
)
VOCABULARY_FOLDER = "vocabulary"


def fit_class_weighted(
    train_df: DataFrame, spec: FeatureSpec
) -> tuple[PipelineModel, dict[str, float]]:
    """Fit the baseline with balanced class weights and return the model and the weights."""
    assembler = training.build_assembler(spec.features)
    vectors_df = training.prepare_training_vectors(train_df, assembler, LABEL)
    counts = vectors_df.agg(*class_counts()).first().asDict()
    class_weights = {
        name: sum(counts.values()) / (2 * max(n, 1)) for name, n in counts.items()
    }
    weight_col = when(col(LABEL) == 1, class_weights["frauds"]).otherwise(
        class_weights["legit"]
    )
    regression = training.build_baseline_regression(weightCol="weight")
    return (
        training.fit_pipeline_on_vectors(
            regression, vectors_df.withColumn("weight", weight_col), assembler
        ),
        class_weights,
    )


def fit_with_categories(
    train_df: DataFrame,
    spec: FeatureSpec,
    folder: str,
    columns: Sequence[str] = CATEGORY_COLUMNS,
) -> PipelineModel:
    """Fit the baseline on the features plus the one-hot encoded string ``columns``.

    The vocabulary is stored as a table in ``folder``, so there is no limit on its size.
    """
    vocabulary_df = store(
        fit_vocabulary(train_df, columns), files.join(folder, VOCABULARY_FOLDER)
    )
    if vocabulary_df.isEmpty():
        raise TrainingError("There is no row to train on")
    code_cols, indicator_cols = (
        [f"{name}_{suffix}" for name in columns] for suffix in ("code", "indicators")
    )
    max_codes_df = (
        vocabulary_df.groupBy()
        .pivot("column", list(columns))
        .max("code")
        .toDF(*code_cols)
    )
    # Unseen values map to an extra last category, which is dropped, so they encode as all zeros.
    one_hot = OneHotEncoder(
        inputCols=code_cols, outputCols=indicator_cols, handleInvalid="keep"
    )
    feature_stages = [
        one_hot.fit(max_codes_df),
        training.build_assembler([*spec.features, *indicator_cols]),
    ]
    indexed_df = with_category_codes(
        spec.training_rows(train_df, *columns), folder, columns
    )
    vectors_df = training.prepare_training_vectors(
        indexed_df, PipelineModel(feature_stages), LABEL
    )
    return training.fit_pipeline_on_vectors(
        training.build_baseline_regression(), vectors_df, *feature_stages
    )


def with_category_codes(
    df: DataFrame, folder: str, columns: Sequence[str] = CATEGORY_COLUMNS
) -> DataFrame:
    """Add the ``<column>_code`` that the model in ``folder`` expects for each string column."""
    vocabulary_df = read_parquet(df.sparkSession, files.join(folder, VOCABULARY_FOLDER))
    return with_codes(df, vocabulary_df, columns)


def build_gbt_classifier() -> GBTClassifier:
    """Build a GBT with few shallow trees and a large step size, as each tree level costs a pass."""
    return GBTClassifier(
        labelCol=LABEL,
        maxIter=20,
        maxDepth=4,
        stepSize=0.25,
        minInstancesPerNode=20,
        seed=1,
    )


def class_weighted_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with a class-weighted model, which inflates probabilities to raise fraud recall."""
    folder = resolve_output_folder(spark, output_dir, "class-weighted")
    train_df, test_df = read_joined_splits(spark, data_dir)
    spec = FeatureSpec.of(train_df)
    model, class_weights = fit_class_weighted(spec.training_rows(train_df), spec)
    predictions_df = training.predict(model, spec.scoring_rows(test_df)).withColumn(
        "alert", is_alert()
    )
    return training.save_model_and_predictions(
        model, spec, predictions_df, folder, {"class_weights": class_weights}
    )


def categorical_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with the categorical product, card, email and match columns that the baseline drops."""
    folder = resolve_output_folder(spark, output_dir, "categorical")
    train_df, test_df = read_joined_splits(spark, data_dir)
    spec = FeatureSpec.of(train_df)
    model = fit_with_categories(train_df, spec, folder)
    scoring_df = with_category_codes(
        spec.scoring_rows(test_df, *CATEGORY_COLUMNS), folder
    )
    predictions_df = training.predict(model, scoring_df)
    return training.save_model_and_predictions(
        model, spec, predictions_df, folder, {"categories": CATEGORY_COLUMNS}
    )


def boosted_trees_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score with gradient-boosted trees, which learn thresholds and interactions."""
    folder = resolve_output_folder(spark, output_dir, "boosted-trees")
    train_df, test_df = read_joined_splits(spark, data_dir)
    spec = FeatureSpec.of(train_df)
    assembler = training.build_assembler(spec.features)
    vectors_df = training.prepare_tree_training_vectors(
        spec.training_rows(train_df), assembler, LABEL
    )
    model = training.fit_pipeline_on_vectors(
        build_gbt_classifier(), vectors_df, assembler
    )
    return training.save_model_and_predictions(
        model, spec, training.predict(model, spec.scoring_rows(test_df)), folder
    )
