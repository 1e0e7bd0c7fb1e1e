"""Input size checks for choosing between simple and skew-tolerant query plans.

Limits are read from the session config and can be tuned with ``--conf``. Except for the
``COLLECT_ROWS`` guard, they only select between plans with identical results, up to float rounding.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession

from riskloom.errors import SizeLimitError

MEBIBYTE = 1 << 20
ROW_GROUP_BYTES = 128 * MEBIBYTE
# Size that Spark reports for a source with no size statistics.
UNKNOWN_BYTES = (1 << 63) - 1
MAX_JOIN_TASKS = 100_000


@dataclass(frozen=True)
class ConfigLimit:
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum on-disk input size at which skew is harmless and plain joins and windows are used.
SMALL_INPUT_BYTES = ConfigLimit("spark.riskloom.smallInputBytes", 16 * MEBIBYTE)
# Maximum on-disk input size for which a derived lookup table may be broadcast.
BROADCAST_BYTES = ConfigLimit("spark.riskloom.broadcastBytes", 2 * MEBIBYTE)
# Maximum number of rows for one key, or of graph edges, assigned to a single task.
TASK_ROWS = ConfigLimit("spark.riskloom.taskRows", 100_000)
# On-disk input size per task when joining wide rows. Sorting needs about 20 times this space.
TASK_BYTES = ConfigLimit("spark.riskloom.taskBytes", 8 * MEBIBYTE)
# Maximum number of key-only rows to broadcast, such as hot join keys or a micro-batch's keys.
BROADCAST_KEYS = ConfigLimit("spark.riskloom.broadcastKeys", 500_000)
# Maximum runs, models, periods or parts to collect. Exceeding it raises an error naming this key.
COLLECT_ROWS = ConfigLimit("spark.riskloom.collectRows", 100_000)


def input_bytes(df: DataFrame) -> int:
    """Sum the on-disk sizes of the sources of ``df``. Unknown sizes count as ``UNKNOWN_BYTES``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def is_small(df: DataFrame) -> bool:
    return input_bytes(df) <= SMALL_INPUT_BYTES.of(df.sparkSession)


def fits_broadcast(df: DataFrame) -> bool:
    return input_bytes(df) <= BROADCAST_BYTES.of(df.sparkSession)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join, so neither side is broadcast, unless ``fits_broadcast(df)`` is true.

    Spark estimates size from compressed bytes and the fraction of columns read. It can therefore
    size millions of IDs at a few megabytes and then build a gigabyte hash table from them.
    """
    return df if fits_broadcast(df) else df.hint("merge")


def estimate_join_partitions(*dfs: DataFrame) -> int | None:
    """Return the partition count for an in-memory sort, or None if the session setting suffices."""
    spark = dfs[0].sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size_bytes = sum(map(input_bytes, dfs))
    multiplier = math.ceil(
        min(size_bytes / TASK_BYTES.of(spark), MAX_JOIN_TASKS) / shuffle_partitions
    )
    return (
        multiplier * shuffle_partitions
        if multiplier > 1 and size_bytes < UNKNOWN_BYTES
        else None
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition a single-file input that may have one row group and so run as a single task.

    Use this before expensive per-row work. Other inputs are already split and are left unchanged.
    """
    size_bytes = input_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism, 2 * size_bytes // MEBIBYTE
    )
    if (
        num_partitions > 1
        and size_bytes <= ROW_GROUP_BYTES
        and len(df.inputFiles()) == 1
    ):
        return df.repartition(num_partitions)
    return df


def collect_bounded(df: DataFrame, description: str) -> list[Row]:
    """Collect a small result, raising instead of truncating if it exceeds ``COLLECT_ROWS``."""
    limit = COLLECT_ROWS.of(df.sparkSession)
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise SizeLimitError(
            f"Expected at most {limit} {description}; raise {COLLECT_ROWS.key} for more"
        )
    return rows
