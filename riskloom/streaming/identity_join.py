"""Streaming join of transactions and device captures, which may arrive in either order.

Spark's stream-stream outer join requires a watermark, which drops late rows and delays unmatched
ones. This join emits each transaction immediately and updates its row when a capture arrives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, unix_micros
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.clock import HOUR, MICROS_PER_SECOND, payment_unix_micros
from riskloom.names import CAPTURED_AT, CARD, DEVICE, ID, POSTED_AT, SECONDS
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.joins import hot_keys, salted_join
from riskloom.operators.reshape import union_by_name
from riskloom.parallel import map_concurrently
from riskloom.sources import files
from riskloom.sources.snapshots import (
    ROWS_PER_PART,
    SnapshotTable,
    estimate_id_range_width,
)
from riskloom.sources.tables import read_split
from riskloom.sources.workspace import cached, resolve_output_folder
from riskloom.streaming.changes import ChangeLog, build_key_filter
from riskloom.streaming.replay import TableFeed, replay
from riskloom.streaming.sinks import build_foreach_batch_writer

MAX_LAG = HOUR
DEVICE_COLUMNS = ("DeviceType", DEVICE)
_DEVICE_SCHEMA = ", ".join(f"{name} string" for name in DEVICE_COLUMNS)
ARRIVALS_SCHEMA = (
    f"{ID} bigint, {CARD} bigint, paid bigint, captured bigint, {_DEVICE_SCHEMA}"
)
JOINED_SCHEMA = f"{ID} bigint, {CARD} bigint, lag_micros bigint, {_DEVICE_SCHEMA}"


class StreamingIdentityJoin:
    """Persist all events from both streams and incrementally maintain their join."""

    def __init__(
        self, spark: SparkSession, job_dir: str, ids_per_part: int = ROWS_PER_PART
    ):
        self._folder = job_dir
        arrivals_path = files.join(job_dir, "arrivals")
        joined_path = files.join(job_dir, "joined")
        self._arrivals = SnapshotTable(
            spark, arrivals_path, ARRIVALS_SCHEMA, ID, ids_per_part
        )
        self.table = ChangeLog(
            spark, joined_path, JOINED_SCHEMA, ID, self._arrivals.width
        )

    def writer(self, transactions: DataFrame, identity: DataFrame) -> DataStreamWriter:
        transaction_events = transactions.select(
            ID, CARD, payment_unix_micros().alias("paid")
        )
        captured_micros = unix_micros(CAPTURED_AT).alias("captured")
        capture_events = identity.select(ID, captured_micros, *DEVICE_COLUMNS)
        events = union_by_name([transaction_events, capture_events]).filter(
            isnotnull(ID)
        )
        return build_foreach_batch_writer(events, self._folder, self._apply)

    def _apply(self, load_id: str, batch: DataFrame) -> None:
        """Recompute the join for the IDs in the batch and write only the changed rows."""
        parts = self._arrivals.parts_of(batch)
        key_filter = build_key_filter(batch, ID)
        self._arrivals.append(load_id, batch)
        existing = self.table.read(parts, key_filter)
        with cached(
            _build_join_candidates(key_filter(self._arrivals.read(parts)))
        ) as candidates:
            self.table.revise(load_id, existing, _match_within_max_lag(candidates))


def _build_join_candidates(events: DataFrame) -> DataFrame:
    """Left join deduplicated transactions to distinct captures on ID and compute the time lag."""
    transactions = deduplicate_transactions(
        events.filter(isnotnull("paid")), CARD, "paid"
    )
    captures = events.filter(isnotnull("captured")).select(
        ID, "captured", *DEVICE_COLUMNS
    )
    skewed_keys = hot_keys(captures, [ID])
    joined = salted_join(
        transactions, captures.distinct(), [ID], "left", right_hot=skewed_keys
    )
    return joined.withColumn("lag_micros", col("captured") - col("paid"))


def _match_within_max_lag(candidates: DataFrame) -> DataFrame:
    """Return matches within ``MAX_LAG``, plus a null-padded row for each unmatched transaction."""
    is_within_lag = F.abs("lag_micros") <= MAX_LAG * MICROS_PER_SECOND
    match_counts = candidates.groupBy(ID, CARD).agg(
        count_if(is_within_lag).alias("matches")
    )
    return union_by_name(
        [candidates.filter(is_within_lag), match_counts.filter(col("matches") == 0)]
    )


def stream_identity_join(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay test transactions and device captures as two streams and return the joined table."""
    job_dir = resolve_output_folder(spark, output_dir, "live-join")
    transactions, identity = read_split(spark, data_dir, "test")
    sources = {
        "transactions": (transactions.select(ID, CARD, SECONDS, POSTED_AT), POSTED_AT),
        "identity": (identity.select(ID, *DEVICE_COLUMNS, CAPTURED_AT), CAPTURED_AT),
    }
    feeds = map_concurrently(
        spark, lambda name: TableFeed(*sources[name], job_dir, name), sources
    )
    join = StreamingIdentityJoin(spark, job_dir, estimate_id_range_width(transactions))
    replay(feeds, join.writer(*(feed.stream for feed in feeds)))
    return join.table.read()
