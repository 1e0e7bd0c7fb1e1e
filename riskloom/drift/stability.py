"""Population stability index (PSI) per feature, binned by exact training deciles."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    array_size,
    col,
    collect_list,
    count,
    lit,
    log,
    sort_array,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import fill_zero
from riskloom.names import SPLITS
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_numeric,
    map_positions_to_names,
    union_by_name,
)
from riskloom.operators.running import quantile_index_range, with_running_aggregates
from riskloom.plans.silver import read_joined_splits

DECILES = 10
# Added to every bin count to avoid log(0) for empty bins.
PSEUDOCOUNT = 0.5


def compute_psi(
    train_df: DataFrame, test_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute the number of bins, the PSI, and the train and test means for each feature.

    Both splits share one histogram, so bin sizes follow from the cumulative counts at the bin
    edges and neither table is scanned twice.
    """
    unpivoted_dfs = [
        unpivot_numeric(train_df, features, "1 AS train"),
        unpivot_numeric(test_df, features, "1 AS test"),
    ]
    histogram_df = (
        union_by_name(unpivoted_dfs)
        .groupBy(POSITION, fill_zero(VALUE).alias(VALUE))
        .agg(*(count(split).alias(split) for split in SPLITS))
    )
    first_decile, last_decile = quantile_index_range("train", DECILES)
    is_bin_edge = (first_decile <= last_decile) & (first_decile < DECILES)
    stats_df = (
        with_running_aggregates(histogram_df, [POSITION], [VALUE], sums=SPLITS)
        .groupBy(POSITION)
        .agg(
            *(
                expr
                for split in SPLITS
                for expr in _build_split_aggregates(split, is_bin_edge)
            )
        )
    )
    psi_terms = zip_with(
        _smoothed_bin_proportions("test"),
        _smoothed_bin_proportions("train"),
        lambda a, b: (a - b) * log(a / b),
    )
    return map_positions_to_names(stats_df, features, "feature").select(
        "feature",
        (zeroifnull(array_size("train_edges")) + 1).alias("bins"),
        zeroifnull(aggregate(psi_terms, lit(0.0), lambda acc, term: acc + term)).alias(
            "psi"
        ),
        "train_mean",
        "test_mean",
    )


def _build_split_aggregates(split: str, is_bin_edge: Column) -> list[Column]:
    """Build aggregates for a split's row count, mean, and cumulative counts at up to nine edges."""
    cumulative_counts = sort_array(
        collect_list(when(is_bin_edge, col(f"{split}_so_far")))
    )
    return [
        F.sum(split).alias(f"{split}_rows"),
        try_divide(F.sum(col(VALUE) * col(split)), F.sum(split)).alias(f"{split}_mean"),
        cumulative_counts.alias(f"{split}_edges"),
    ]


def _smoothed_bin_proportions(split: str) -> Column:
    cumulative_counts = col(f"{split}_edges")
    row_count = col(f"{split}_rows")
    smoothed_total = row_count + PSEUDOCOUNT * (array_size(cumulative_counts) + 1)
    return zip_with(
        array_append(cumulative_counts, row_count),
        array_prepend(cumulative_counts, lit(0).cast("bigint")),
        lambda upper, lower: (upper - lower + PSEUDOCOUNT) / smoothed_total,
    )


def feature_drift_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's PSI between train and test; above 0.25 indicates strong drift."""
    train_df, test_df = read_joined_splits(spark, data_dir)
    return compute_psi(train_df, test_df, FeatureSpec.of(train_df).features)
