"""Approximate profiles. Each reads its input once and shuffles sketches rather than rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_get_n_double,
    kll_sketch_get_quantile_double,
    lit,
    posexplode,
    spark_partition_id,
    zeroifnull,
)

from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import array_sql, columns_to_double_sql, quoted
from riskloom.names import CARD, DATASETS, DEVICE
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_expressions,
    map_positions_to_names,
    union_with_source,
)
from riskloom.plans.silver import read_joined_split
from riskloom.sizing import spread
from riskloom.sources.tables import read_split, read_tables

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
# A KLL sketch of this size has a rank error below 0.04% of the values, with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
REGISTER_BITS = 14
# The error in a key's count is at most 3.5 / TRACKED_KEYS of the total row count.
TRACKED_KEYS = 4_096
# Set below 1% by more than that error bound, so no key with 1% of the rows is missed.
HEAVY_HITTER_FRACTION = 0.0075
# Pre-merge sketches in this many groups, so no task receives one from every input partition.
MERGE_GROUPS = 256


def estimate_quantiles(
    df: DataFrame, features: Sequence[str], percentiles: Sequence[int] = PERCENTS
) -> DataFrame:
    """Estimate the given percentiles of each feature, ignoring null and NaN."""
    sketches = (
        f"kll_sketch_agg_double(nanvl({value_sql}, NULL), {QUANTILE_SKETCH_SIZE})"
        for value_sql in columns_to_double_sql(df, features)
    )
    merged = kll_merge_agg_double(VALUE, QUANTILE_SKETCH_SIZE)
    ranks = lit([pct / 100 for pct in percentiles])
    stats = (
        _aggregate_by_merge_group(df, sketches)
        .filter(kll_sketch_get_n_double(VALUE) > 0)
        .groupBy(POSITION)
        .agg(
            kll_sketch_get_n_double(merged).alias("value_count"),
            kll_sketch_get_quantile_double(merged, ranks).alias("estimates"),
        )
    )
    return (
        map_positions_to_names(stats, features, "feature")
        .select("*", posexplode(lit(list(percentiles))).alias("index", "pct"))
        .select(
            "feature",
            "pct",
            zeroifnull("value_count").alias("value_count"),
            get("estimates", "index").alias("estimate"),
        )
    )


def cardinality_estimates(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count per column, of any type."""
    sketches = (
        f"struct(count({column}) AS non_null, "
        f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {REGISTER_BITS}) AS sketch)"
        for column in map(quoted, df.columns)
    )
    stats = (
        _aggregate_by_merge_group(df, sketches)
        .groupBy(POSITION)
        .agg(
            F.sum(f"{VALUE}.non_null").alias("non_null"),
            hll_sketch_estimate(hll_union_agg(f"{VALUE}.sketch")).alias(
                "distinct_estimate"
            ),
        )
    )
    return map_positions_to_names(stats, df.columns, "column_name").fillna(0)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_fraction: float = HEAVY_HITTER_FRACTION
) -> DataFrame:
    """Return values, as strings, estimated to cover at least ``min_fraction`` of non-null rows."""
    partial_sketch = expr(f"approx_top_k_accumulate({VALUE}, {TRACKED_KEYS})")
    merged_sql = f"approx_top_k_combine(sketch, {TRACKED_KEYS})"
    return (
        _with_merge_group(
            unpivot_expressions(df, (f"STRING({quoted(name)})" for name in columns))
        )
        .filter(isnotnull(VALUE))
        .groupBy(POSITION, "_group")
        .agg(count("*").alias("total"), partial_sketch.alias("sketch"))
        .groupBy(get(lit(list(columns)), POSITION).alias("column_name"))
        .agg(
            F.sum("total").alias("total"),
            expr(f"approx_top_k_estimate({merged_sql}, {int(2 / min_fraction)})").alias(
                "keys"
            ),
        )
        .select("*", inline("keys").alias("key_value", "estimated_rows"))
        .filter(col("estimated_rows") >= min_fraction * col("total"))
        .select("column_name", "key_value", "total", "estimated_rows")
    )


def _aggregate_by_merge_group(
    df: DataFrame, aggregates_sql: Iterable[str]
) -> DataFrame:
    """Compute the aggregates per merge group and unpivot them to ``position`` and ``value``.

    Unpivoting comes last because Spark sorts its input when a task has over 128 sketch groups.
    """
    aggregates = expr(array_sql(aggregates_sql)).alias("aggregates")
    groups = _with_merge_group(df).groupBy("_group").agg(aggregates)
    return groups.select(posexplode("aggregates").alias(POSITION, VALUE))


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn("_group", spark_partition_id() % MERGE_GROUPS)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of all model features, as a baseline for range checks."""
    train = read_joined_split(spark, data_dir, "train")
    return estimate_quantiles(train, FeatureSpec.of(train).features)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input column's cardinality to distinguish constants, categoricals and ids."""
    tables = map(spread, read_tables(spark, data_dir, *DATASETS))
    return union_with_source(
        "table_name", dict(zip(DATASETS, map(cardinality_estimates, tables)))
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cards, email domains and devices that dominate traffic and skew features."""
    transactions, identity = read_split(spark, data_dir, "train")
    return find_heavy_hitters(transactions, [CARD, "P_emaildomain"]).union(
        find_heavy_hitters(identity, [DEVICE])
    )
