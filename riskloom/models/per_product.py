"""One model per product line, with a shared fallback model for rare or unseen products."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, least, lit, when

from riskloom.features.spec import FeatureSpec
from riskloom.models import training
from riskloom.names import ID, LABEL, PRODUCT
from riskloom.operators.reshape import union_by_name
from riskloom.operators.roc import class_counts
from riskloom.parallel import map_concurrently, run_concurrently
from riskloom.plans.silver import read_joined_splits
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.workspace import resolve_output_folder

SHARED_MODEL = "(all)"
MIN_ROWS_PER_CLASS = 150


def model_folder(folder: str, product: str | None) -> str:
    """Return the folder of a product's model, or of the shared model if ``product`` is ``None``."""
    name = SHARED_MODEL if product is None else f"product={quote(product, safe='')}"
    return files.join(folder, "models", name)


def score_by_product(
    train_df: DataFrame,
    test_df: DataFrame,
    folder: str,
    min_rows_per_class: int = MIN_ROWS_PER_CLASS,
) -> DataFrame:
    """Fit and save the models, and score each test row with the model for its product.

    The data can be heavily skewed towards one product, so each fit is a separate distributed job.
    """
    spark = train_df.sparkSession
    spec = FeatureSpec.of(train_df)
    assembler = training.build_assembler(spec.features)
    train_vectors_df, test_vectors_df = run_concurrently(
        spark,
        lambda: training.prepare_training_vectors(
            spec.training_rows(train_df, PRODUCT), assembler, LABEL, PRODUCT
        ),
        lambda: training.prepare_training_vectors(
            spec.scoring_rows(test_df, PRODUCT), assembler, ID, PRODUCT
        ),
    )
    counts_df = (
        train_vectors_df.filter(isnotnull(PRODUCT))
        .groupBy(PRODUCT)
        .agg(*class_counts())
    )
    eligible_df = counts_df.filter(least("frauds", "legit") >= min_rows_per_class)
    eligible_products = collect_bounded(
        eligible_df, "products with a model of their own"
    )
    row_counts = {name: frauds + legit for name, frauds, legit in eligible_products}
    model_key = when(col(PRODUCT).isin(list(row_counts)), col(PRODUCT))

    def fit_and_score(product: str | None) -> DataFrame:
        vectors_df = (
            train_vectors_df
            if product is None
            else train_vectors_df.filter(col(PRODUCT) == product)
        )
        model = training.fit_pipeline_on_vectors(
            training.build_baseline_regression(), vectors_df, assembler
        )
        metadata = {
            "model_name": SHARED_MODEL if product is None else product,
            "train_rows": (
                train_vectors_df.count() if product is None else row_counts[product]
            ),
        }
        training.save_model(spark, model, spec, model_folder(folder, product), metadata)
        scoring_df = test_vectors_df.filter(model_key.eqNullSafe(product))
        metadata_cols = (lit(value).alias(name) for name, value in metadata.items())
        return training.predict(model.stages[-1], scoring_df, *metadata_cols)

    scores_df = union_by_name(
        map_concurrently(spark, fit_and_score, [None, *row_counts])
    )
    return scores_df.withColumn("train_rows", col("train_rows").cast("bigint"))


def per_product_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test rows, using a per-product model wherever there is enough training data."""
    folder = resolve_output_folder(spark, output_dir, "per-product")
    predictions_df = score_by_product(*read_joined_splits(spark, data_dir), folder)
    return training.store_predictions(predictions_df, folder)
