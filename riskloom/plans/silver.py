"""Silver layer: join transactions to identity records and fill missing numeric values."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import get_numeric_columns, quoted
from riskloom.names import SPLITS
from riskloom.operators.joins import left_join
from riskloom.parallel import map_concurrently
from riskloom.sizing import spread
from riskloom.sources import files
from riskloom.sources.tables import (
    StoredTable,
    create_local_df,
    read_split,
    read_table,
    write_table,
)
from riskloom.sources.workspace import resolve_output_folder


def read_joined_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Read a split and left join its transactions to all matching identity rows."""
    transactions, identity = read_split(spark, data_dir, split)
    return left_join(spread(transactions), identity)


def empty_joined_split(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """Return an empty DataFrame with the schema of ``read_joined_split``, without reading rows."""
    tables = read_split(spark, data_dir, split)
    return left_join(*(create_local_df(spark, [], table.schema) for table in tables))


def read_joined_splits(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the joined train and test splits."""
    return map_concurrently(
        spark, lambda split: read_joined_split(spark, data_dir, split), SPLITS
    )


def fill_missing_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Fill null and NaN with 0 in all numeric columns, including id and label unless excluded."""
    return df.fillna(0, [quoted(name) for name in get_numeric_columns(df, exclude)])


def join_and_clean(
    spark: SparkSession, bronze_dir: str, silver_dir: str
) -> list[StoredTable]:
    """Write ``train_joined`` and ``test_joined``, overwriting existing data."""

    def build_split(split: str) -> StoredTable:
        cleaned = fill_missing_numeric(read_joined_split(spark, bronze_dir, split))
        return write_table(cleaned, files.join(silver_dir, f"{split}_joined"))

    return map_concurrently(spark, build_split, SPLITS)


def silver_join_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each split to its identity rows, fill missing numerics and return the training table."""
    silver_dir = resolve_output_folder(spark, output_dir, "silver")
    join_and_clean(spark, data_dir, silver_dir)
    return read_table(spark, silver_dir, "train_joined")
