"""Incremental update helpers that scale micro-batch cost with batch size rather than table size."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit

from riskloom.sizing import BROADCAST_KEYS
from riskloom.sources.snapshots import SnapshotTable

SIGN = "sign"

RowFilter = Callable[[DataFrame], DataFrame]


def build_key_filter(batch: DataFrame, key: str) -> RowFilter:
    """Build a filter that keeps only rows whose ``key`` occurs in the batch.

    The key range is pushed down to the scan. If the keys are few enough to broadcast, non-matching
    rows are dropped before any shuffle.
    """
    key_count, min_key, max_key = batch.agg(count(key), F.min(key), F.max(key)).first()
    keys = batch.select(key)
    keys = (
        broadcast(keys)
        if key_count <= BROADCAST_KEYS.of(batch.sparkSession)
        else keys.distinct()
    )
    return lambda df: df.filter(col(key).between(min_key, max_key)).join(
        keys, key, "left_semi"
    )


class ChangeLog:
    """A table of distinct rows, stored as an append-only log of inserts and retractions.

    Matching inserts and retractions cancel out on read and are removed when a partition is
    compacted.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, column: str, width: int
    ):
        self.entries = SnapshotTable(
            spark, path, f"{schema}, {SIGN} bigint", column, width
        )

    def read(
        self, parts: Collection[int] | None = None, only: RowFilter | None = None
    ) -> DataFrame:
        """Read the current rows, optionally pruned to ``parts`` and filtered by ``only``."""
        entries = self.entries.read(parts)
        return _compute_net_changes(only(entries) if only else entries).drop(SIGN)

    def revise(self, load_id: str, before: DataFrame, after: DataFrame) -> None:
        """Replace the current rows in ``before`` with ``after``. Unchanged rows are not written."""
        retractions, inserts = (
            df.withColumn(SIGN, lit(sign)).to(self.entries.schema)
            for df, sign in ((before, -1), (after, 1))
        )
        self.entries.append(
            load_id,
            _compute_net_changes(retractions.union(inserts)),
            compact=_compute_net_changes,
        )


def _compute_net_changes(entries: DataFrame) -> DataFrame:
    """Sum the signs of each distinct row and drop rows that net to zero.

    A null sign, as in a table that was not originally a change log, counts as an insert.
    """
    net_sign = F.sum(coalesce(SIGN, lit(1))).alias(SIGN)
    return (
        entries.groupBy(*entries.drop(SIGN).columns)
        .agg(net_sign)
        .filter(col(SIGN) != 0)
    )
