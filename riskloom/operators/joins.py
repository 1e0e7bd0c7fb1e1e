"""Skew-aware equi-joins that split hot keys across tasks.

Adaptive query execution (AQE) cannot split the nullable side of an outer join, nor a join whose
other side is an aggregate on the same key. Both are common here, so large inputs are sampled for
hot keys, which are then salted. Without hot keys the plan is a plain join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    sequence,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType

from riskloom.errors import SchemaError
from riskloom.functions.numeric import quoted
from riskloom.names import ID
from riskloom.sizing import (
    BROADCAST_KEYS,
    TASK_ROWS,
    fits_broadcast,
    is_small,
    with_join_hint,
    estimate_join_partitions,
)
from riskloom.sources.tables import create_local_df
from riskloom.sources.workspace import materialize

# Rows sampled for hot key detection, per task's worth of input rows.
PROBES_PER_TASK = 200
# Caps the replication of rows that match a hot key. No shuffle has more partitions than this.
MAX_SALT_BUCKETS = 100_000

_WAYS = "_ways"
_MATCHED = "_matched"
_LEFT_SALT = "_left_salt"
_RIGHT_SALT = "_right_salt"


def left_join(
    left: DataFrame, right: DataFrame, key: str = ID, *, tasks: int | None = None
) -> DataFrame:
    """Left join on ``key``. Duplicate keys fan out, and null keys never match.

    If the key is a string on only one side, it is cast to the other side's type, so malformed
    values go unmatched instead of failing the job. The partition count ``tasks`` is estimated from
    the table sizes by default. Consecutive joins with the same count shuffle each table only once.
    """
    if key not in left.columns or key not in right.columns:
        raise SchemaError(f"Both tables need the join key {key}")
    left_columns = {name.lower() for name in left.columns if name != key}
    if duplicate_columns := [
        name for name in right.columns if name.lower() in left_columns
    ]:
        raise SchemaError(f"Columns on both sides of the join: {duplicate_columns}")
    left, right = _align_key_type(left, right, key), _align_key_type(right, left, key)
    tasks = (
        None
        if fits_broadcast(right)
        else tasks or estimate_join_partitions(left, right)
    )
    hot = hot_keys(left, [key]), hot_keys(right, [key])
    return salted_join(left, with_join_hint(right), [key], "left", *hot, tasks)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table with few rows per key. Broadcast it if it fits, else salt hot keys."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    return salted_join(df, with_join_hint(lookup_df), keys, how, hot_keys(df, keys))


def hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the keys with too many rows for one task and their salt bucket counts, or None.

    Counts are estimated from a sample of the key columns to minimise the shuffle. They affect only
    the join's partitioning, never its result. If there are too many hot keys to broadcast, they are
    materialized, and AQE handles the skew when they are joined back.
    """
    if is_small(df):
        return None
    task_rows = TASK_ROWS.of(df.sparkSession)
    samples_per_task = min(PROBES_PER_TASK, task_rows)
    columns = [quoted(key) for key in keys]
    bucket_counts = (
        df.select(*columns)
        .sample(samples_per_task / task_rows, seed=1)
        .groupBy(*columns)
        .agg(
            least(ceil(count("*") / samples_per_task), lit(MAX_SALT_BUCKETS))
            .cast("int")
            .alias(_WAYS)
        )
    )
    hot = bucket_counts.filter(col(_WAYS) > 1)
    broadcast_limit = BROADCAST_KEYS.of(df.sparkSession)
    hot_rows = hot.take(broadcast_limit + 1)
    if len(hot_rows) > broadcast_limit:
        return materialize(hot)
    return (
        broadcast(create_local_df(df.sparkSession, hot_rows, hot.schema))
        if hot_rows
        else None
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot: DataFrame | None = None,
    right_hot: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Run an inner or left join, salting each side's ``hot_keys`` and replicating their matches."""
    keys, salt_cols = list(keys), []

    def repartition_and_join(
        left_df: DataFrame, right_df: DataFrame, on: list[str]
    ) -> DataFrame:
        if tasks:
            left_df, right_df = (
                df.repartition(tasks, *map(quoted, on)) for df in (left_df, right_df)
            )
        return left_df.join(right_df, on, how)

    if left_hot is not None:
        left = _add_salt(left, keys, left_hot, _LEFT_SALT)
        right = _replicate_for_salts(right, keys, left_hot, _LEFT_SALT).drop(_WAYS)
        salt_cols.append(_LEFT_SALT)
    if right_hot is None:
        return repartition_and_join(left, right, keys + salt_cols).drop(*salt_cols)
    left = _replicate_for_salts(left, keys, right_hot, _RIGHT_SALT)
    right = _add_salt(right, keys, right_hot, _RIGHT_SALT).withColumn(
        _MATCHED, lit(True)
    )
    salt_cols.append(_RIGHT_SALT)
    # A replicated left row always matches in some bucket, so drop its unmatched replicas.
    should_keep = col(_MATCHED) | col(_WAYS).isNull()
    return (
        repartition_and_join(left, right, keys + salt_cols)
        .filter(should_keep)
        .drop(*salt_cols, _WAYS, _MATCHED)
    )


def _add_salt(
    df: DataFrame, keys: list[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    """Salt by input partition id, which is stable across task retries, unlike a random salt.

    Rows with a null key never match, so they can go in any bucket.
    """
    null_key_buckets = (when(isnull(quoted(key)), MAX_SALT_BUCKETS) for key in keys)
    bucket = col(salt_col) % coalesce(_WAYS, *null_key_buckets, lit(1))
    with_partition_id = df.withColumn(salt_col, spark_partition_id())
    return (
        with_partition_id.join(hot, keys, "left")
        .withColumn(salt_col, bucket)
        .drop(_WAYS)
    )


def _replicate_for_salts(
    df: DataFrame, keys: list[str], hot: DataFrame, salt_col: str
) -> DataFrame:
    buckets = sequence(lit(0), coalesce(_WAYS, lit(1)) - 1)
    return df.join(hot, keys, "left").withColumn(salt_col, explode(buckets))


def _align_key_type(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    source_type = df.schema[key].dataType
    target_type = other.schema[key].dataType
    if source_type == target_type or not isinstance(source_type, StringType):
        return df
    return df.withColumn(key, col(quoted(key)).try_cast(target_type))
