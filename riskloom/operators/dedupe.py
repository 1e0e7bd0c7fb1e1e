"""Deduplication by transaction id. Each task drops its own duplicates before the shuffle."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number

from riskloom.names import CAPTURED_AT, ID


def deduplicate_transactions(
    transactions: DataFrame, *columns: Column | str, unique: bool = False
) -> DataFrame:
    """Select the id and ``columns`` once per transaction, assuming duplicates are exact copies.

    Set ``unique`` to skip the shuffle when the ids are known to be unique.
    """
    selected = transactions.select(ID, *columns)
    return selected if unique else selected.dropDuplicates([ID])


def keep_first_per_id(df: DataFrame, order_by: Column | str = ID) -> DataFrame:
    """Keep the first row per id. For wide rows this is faster than aggregating each column.

    Spark plans the rank filter as a window group limit before the shuffle, so a hot id shuffles
    only one row per task.
    """
    rank = row_number().over(Window.partitionBy(ID).orderBy(order_by))
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")


def get_latest_identity_rows(identity: DataFrame) -> DataFrame:
    """Return the latest identity row for each transaction."""
    return keep_first_per_id(identity.filter(col(ID).isNotNull()), desc(CAPTURED_AT))
