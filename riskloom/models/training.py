"""Steps shared by all model jobs: vector assembly, fitting, scoring and saving."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, get, xxhash64

from riskloom.errors import TrainingError
from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import quoted
from riskloom.names import ID, LABEL, PROBABILITY
from riskloom.operators.contract import validate_and_store, validate_predictions
from riskloom.parallel import run_concurrently
from riskloom.sources import files
from riskloom.sources.tables import store
from riskloom.sources.workspace import cached, checkpoint

FEATURES_COL = "features"
MODEL_FOLDER = "model"
MODEL_CARD = "model_card.json"
PREDICTIONS_FOLDER = "predictions.parquet"

BASELINE_ITERATIONS = 20
# Partitioning for tree models. It affects sampling just as the seed does, so is not configurable.
TREE_PARTITIONS, TREE_PARTITION_ROWS = 4, 250_000


def build_baseline_regression(
    label_col: str = LABEL, **params: Any
) -> LogisticRegression:
    """Build the production baseline: unpenalised, with an intercept and a fixed iteration limit."""
    return LogisticRegression(labelCol=label_col, maxIter=BASELINE_ITERATIONS, **params)


def build_assembler(
    columns: Sequence[str], output_col: str = FEATURES_COL
) -> VectorAssembler:
    if not columns:
        raise TrainingError("There is no feature to train on")
    input_cols = [name if name.isidentifier() else quoted(name) for name in columns]
    return VectorAssembler(inputCols=input_cols, outputCol=output_col)


def prepare_training_vectors(
    df: DataFrame, encoder: Transformer, *passthrough_cols: str
) -> DataFrame:
    """Checkpoint ``passthrough_cols`` and the feature vector for reuse across training passes."""
    return checkpoint(encoder.transform(df).select(*passthrough_cols, FEATURES_COL))


def prepare_tree_training_vectors(
    df: DataFrame, encoder: Transformer, *passthrough_cols: str
) -> DataFrame:
    """Run ``prepare_training_vectors`` with deterministic partitioning and row order.

    MLlib's trees sample per partition, so rows are partitioned and sorted by a content hash.
    Otherwise the model would depend on file sizes, core counts and join plans.
    """
    row_hash = xxhash64(*map(quoted, df.columns))
    num_partitions = TREE_PARTITIONS + df.count() // TREE_PARTITION_ROWS
    repartitioned_df = df.withColumn("_place", row_hash).repartition(
        num_partitions, "_place"
    )
    return prepare_training_vectors(
        repartitioned_df.sortWithinPartitions("_place"), encoder, *passthrough_cols
    )


def fit_pipeline_on_vectors(
    estimator: Estimator, vectors_df: DataFrame, *feature_stages: Transformer
) -> PipelineModel:
    """Fit on prepared vectors and return a pipeline of ``feature_stages`` followed by the model."""
    if vectors_df.isEmpty():
        raise TrainingError("There is no row to train on")
    model = estimator.fit(vectors_df)
    if getattr(model, "hasSummary", False):
        # The summary would serialize the session into every scoring task, which Spark 4.1 may reject.
        model._java_obj.setSummary(vectors_df.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([*feature_stages, model])


def fit(estimator: Estimator, train_df: DataFrame, spec: FeatureSpec) -> PipelineModel:
    """Fit a linear model on ``spec.training_rows``; the result scores ``spec.scoring_rows``.

    MLlib reads the input twice and caches its own blocks, so prefer a materialized table.
    """
    assembler = build_assembler(spec.features)
    return fit_pipeline_on_vectors(estimator, assembler.transform(train_df), assembler)


def class_probability(label: Column | int = 1) -> Column:
    """Extract the probability of class ``label`` from a classifier's output."""
    return get(vector_to_array(col("probability")), label)


def predict(
    model: Transformer, df: DataFrame, *passthrough_cols: Column | str, key: str = ID
) -> DataFrame:
    """Return the id, ``passthrough_cols`` and fraud probability of each row."""
    scored_df = model.transform(df)
    return scored_df.select(
        col(key).alias(ID), *passthrough_cols, class_probability().alias(PROBABILITY)
    )


def store_predictions(predictions_df: DataFrame, folder: str) -> DataFrame:
    """Validate the predictions, write them alongside their model and return the stored table."""
    return validate_and_store(predictions_df, files.join(folder, PREDICTIONS_FOLDER))


def save_model(
    spark: SparkSession,
    model: PipelineModel,
    spec: FeatureSpec,
    folder: str,
    metadata: Mapping[str, Any] | None = None,
) -> None:
    """Save the model and its feature spec, and write any training ``metadata`` to a model card."""
    model.write().overwrite().save(files.join(folder, MODEL_FOLDER))
    spec.save(spark, folder)
    if metadata:
        files.write_json(spark, files.join(folder, MODEL_CARD), dict(metadata))


def save_model_and_predictions(
    model: PipelineModel,
    spec: FeatureSpec,
    predictions_df: DataFrame,
    folder: str,
    metadata: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Validate the predictions, then save them with their model and return the stored table.

    If validation fails, the previous model and predictions are left unchanged.
    """
    spark = predictions_df.sparkSession
    with cached(predictions_df):
        validate_predictions(predictions_df)
        stored_df, _ = run_concurrently(
            spark,
            lambda: store(predictions_df, files.join(folder, PREDICTIONS_FOLDER)),
            lambda: save_model(spark, model, spec, folder, metadata),
        )
    return stored_df


def load_model(spark: SparkSession, folder: str) -> tuple[PipelineModel, FeatureSpec]:
    """Load the model and feature spec that ``save_model`` wrote to ``folder``."""
    path = files.join(folder, MODEL_FOLDER)
    files.require_exists(spark, path, "model")
    return PipelineModel.load(path), FeatureSpec.load(spark, folder)
