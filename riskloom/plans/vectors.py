"""Convert a raw delivery directly to plain feature arrays for models that run outside MLlib."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import array_sql, quoted
from riskloom.names import ID, LABEL
from riskloom.operators.reshape import union_with_source
from riskloom.plans.bronze import ingest_archive
from riskloom.plans.silver import read_joined_splits
from riskloom.sources import files
from riskloom.sources.workspace import resolve_output_folder


def build_feature_vectors(
    train: DataFrame, test: DataFrame, spec: FeatureSpec
) -> DataFrame:
    """Union both splits and assemble the features into an array. As in silver, null ids are 0."""
    splits = {"train": spec.training_rows(train), "test": spec.scoring_rows(test)}
    return union_with_source("split", splits).selectExpr(
        "split",
        f"coalesce(TRY_CAST({ID} AS BIGINT), 0) AS {ID}",
        LABEL,
        f"CAST({array_sql(map(quoted, spec.features))} AS ARRAY<DOUBLE>) AS features",
    )


def raw_to_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived delivery, save the feature order as metadata and return the vectors."""
    folder = resolve_output_folder(spark, output_dir, "vectors")
    bronze_dir = files.join(folder, "bronze")
    ingest_archive(spark, data_dir, bronze_dir)
    train, test = read_joined_splits(spark, bronze_dir)
    spec = FeatureSpec.of(train)
    spec.save(spark, folder)
    return build_feature_vectors(train, test, spec)
