"""Categorical drift: frequency shifts and categories unseen in training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide, when

from riskloom.functions.numeric import quoted
from riskloom.functions.text import normalize_category, get_string_columns
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_expressions,
    map_positions_to_names,
    union_by_name,
    union_with_source,
)
from riskloom.parallel import map_concurrently
from riskloom.sources.tables import read_tables

SOURCES = ("transaction", "identity")


def compare_categories(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Compute category counts and total variation distance for each shared string column."""
    columns = [
        name
        for name in get_string_columns(train_df)
        if name in get_string_columns(test_df)
    ]
    unpivoted_dfs = [
        unpivot_expressions(train_df, map(quoted, columns), "1 AS train"),
        unpivot_expressions(test_df, map(quoted, columns), "1 AS test"),
    ]
    train_col = col("train")
    test_col = col("test")
    frequency_diff = try_divide(train_col, lit(train_df.count())) - try_divide(
        test_col, lit(test_df.count())
    )
    count_exprs = {
        "train_values": count_if(train_col > 0),
        "test_values": count_if(test_col > 0),
        "unseen_values": count_if(train_col == 0),
        "unseen_rows": F.sum(when(train_col == 0, test_col)),
    }
    distance = F.sum(F.abs(frequency_diff)) / 2
    stats_df = (
        union_by_name(unpivoted_dfs)
        .groupBy(POSITION, normalize_category(VALUE))
        .agg(count(train_col).alias("train"), count(test_col).alias("test"))
        .groupBy(POSITION)
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            when(distance > 1, 1.0).otherwise(distance).alias("distance"),
        )
    )
    return map_positions_to_names(stats_df, columns, "column_name").fillna(
        0, list(count_exprs)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure train/test drift in string columns and count categories unseen in training."""

    def compare_source(source: str) -> DataFrame:
        train_df, test_df = read_tables(
            spark, data_dir, f"train_{source}", f"test_{source}"
        )
        return compare_categories(train_df, test_df)

    return union_with_source(
        "source", dict(zip(SOURCES, map_concurrently(spark, compare_source, SOURCES)))
    )
