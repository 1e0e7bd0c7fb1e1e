"""Gold layer: model-ready feature tables whose schema is derived from the training data only."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.spec import FeatureSpec
from riskloom.parallel import map_concurrently, run_concurrently
from riskloom.plans.silver import empty_joined_split, read_joined_split
from riskloom.sources import files
from riskloom.sources.tables import StoredTable, read_tables, write_table


def store_features(
    train: DataFrame,
    test: DataFrame,
    gold_dir: str,
    artifacts_dir: str,
    on_stored: Callable[[StoredTable], None] | None = None,
) -> list[StoredTable]:
    """Write ``train_features`` and ``test_features``, then their shared feature metadata.

    If ``on_stored`` is given, the tables are written sequentially and it is called after each one.
    """
    spec = FeatureSpec.of(train)
    tables = {
        "train_features": spec.training_rows(train),
        "test_features": spec.scoring_rows(test),
    }

    def write(name: str) -> StoredTable:
        table = write_table(tables[name], files.join(gold_dir, name))
        if on_stored:
            on_stored(table)
        return table

    spark = train.sparkSession
    stored = (
        [*map(write, tables)] if on_stored else map_concurrently(spark, write, tables)
    )
    spec.save(spark, artifacts_dir)
    return stored


def build_features(
    spark: SparkSession,
    silver_dir: str,
    gold_dir: str,
    artifacts_dir: str,
    on_stored: Callable[[StoredTable], None] | None = None,
) -> list[StoredTable]:
    """Read the silver tables and write the gold tables with ``store_features``."""
    train, test = read_tables(spark, silver_dir, "train_joined", "test_joined")
    return store_features(train, test, gold_dir, artifacts_dir, on_stored)


def train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table: id, label and every numeric column as a zero-filled double."""
    train = read_joined_split(spark, data_dir, "train")
    return FeatureSpec.of(train).training_rows(train)


def aligned_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the scoring table with the training features in order, regardless of test schema."""
    train, test = run_concurrently(
        spark,
        lambda: empty_joined_split(spark, data_dir, "train"),
        lambda: read_joined_split(spark, data_dir, "test"),
    )
    return FeatureSpec.of(train).scoring_rows(test)
