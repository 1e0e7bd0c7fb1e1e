"""Pairwise feature correlations and feature-label associations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, try_divide

from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import columns_to_double_sql, fill_zero
from riskloom.names import LABEL
from riskloom.operators import roc
from riskloom.operators.covariance import compute_moments
from riskloom.operators.matrices import pack_numbers
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_numeric,
    map_positions_to_names,
)
from riskloom.plans.silver import read_joined_split
from riskloom.sources.tables import create_local_df


def compute_correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute pairwise Pearson correlations of zero-filled features; null if either is constant."""
    moments = compute_moments(
        pack_numbers(df, columns_to_double_sql(df, features)), len(features)
    )
    matrix = moments.correlation
    has_variance = moments.deviation > 0
    return create_local_df(
        df.sparkSession,
        (
            (
                features[a],
                features[b],
                matrix[a, b] if has_variance[a] and has_variance[b] else None,
            )
            for a, b in zip(*np.triu_indices(len(features), k=1))
        ),
        "feature_a string, feature_b string, correlation double",
    )


def compute_label_separation(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact ROC AUC and class means of each zero-filled feature on labelled rows."""

    def weighted_mean(count_column: str) -> Column:
        return try_divide(
            F.sum(col(roc.SCORE) * col(count_column)), F.sum(count_column)
        )

    values = unpivot_numeric(df.filter(isnotnull(LABEL)), features, LABEL)
    stats = (
        roc.compute_score_curve(
            values.withColumn(roc.SCORE, fill_zero(VALUE)), [POSITION]
        )
        .groupBy(POSITION)
        .agg(
            roc.roc_auc(),
            weighted_mean("frauds").alias("mean_fraud"),
            weighted_mean("legit").alias("mean_legit"),
            count("*").alias("distinct_values"),
        )
    )
    return map_positions_to_names(stats, features, "feature").fillna(
        0, ["distinct_values"]
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all features to detect collinearity, which makes an unregularised fit unstable."""
    train = read_joined_split(spark, data_dir, "train")
    return compute_correlations(train, FeatureSpec.of(train).features)


def feature_label_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute univariate ROC AUC per feature: 0.5 is no signal, near 0 or 1 suggests leakage."""
    train = read_joined_split(spark, data_dir, "train")
    return compute_label_separation(train, FeatureSpec.of(train).features)
