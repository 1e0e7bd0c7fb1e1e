"""Detect bursts of rapid transactions on a single card, a sign of card testing fraud."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lit
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.clock import WEEK, period_no
from riskloom.functions.numeric import nan_to_null
from riskloom.names import AMOUNT, CARD, ID, POSTED_AT, SECONDS
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.sources import files
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import cached, resolve_output_folder
from riskloom.streaming.changes import ChangeLog, build_key_filter
from riskloom.streaming.replay import TableFeed, replay
from riskloom.streaming.sinks import build_foreach_batch_writer

SESSION_GAP_SECONDS = 600
MIN_BURST_TRANSACTIONS = 3
SEEN_SCHEMA = f"{ID} bigint, {SECONDS} bigint"
SESSION_SCHEMA = f"{CARD} bigint, start_dt bigint, end_dt bigint, transactions bigint, max_amount double"


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each card's sessions that overlap or are at most ``SESSION_GAP_SECONDS`` apart.

    Sessions that start in the same ``SESSION_GAP_SECONDS`` time bucket always merge, so they are
    pre-aggregated. This limits the window input to 144 rows per card per day.
    """
    pre_aggregated = _aggregate_sessions(
        sessions, period_no(SESSION_GAP_SECONDS, "start_dt")
    )
    card_window = Window.partitionBy(CARD).orderBy("start_dt")
    previous_max_end = F.max("end_dt").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = pre_aggregated.withColumn(
        "opens", col("start_dt") - previous_max_end > SESSION_GAP_SECONDS
    )
    return _aggregate_sessions(flagged, count_if("opens").over(card_window))


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    return (
        sessions.withColumn("group", group_key)
        .groupBy(CARD, "group")
        .agg(
            F.min("start_dt").alias("start_dt"),
            F.max("end_dt").alias("end_dt"),
            F.sum("transactions").alias("transactions"),
            F.max("max_amount").alias("max_amount"),
        )
        .drop("group")
    )


class StreamingBurstDetector:
    """Maintain card sessions, partitioned by end week, and the IDs of processed transactions.

    Sessions below the burst threshold are kept, since a late transaction can turn them into a
    burst. Each batch merges sessions only for its own cards and writes only those that change.
    """

    def __init__(self, spark: SparkSession, job_dir: str):
        self._folder = job_dir
        self._seen = SnapshotTable(
            spark, files.join(job_dir, "seen"), SEEN_SCHEMA, SECONDS, WEEK
        )
        path = files.join(job_dir, "sessions")
        self._sessions = ChangeLog(spark, path, SESSION_SCHEMA, "end_dt", WEEK)

    def writer(self, transactions: DataFrame) -> DataStreamWriter:
        card_transactions = transactions.filter(isnotnull(CARD)).select(
            ID, CARD, SECONDS, AMOUNT
        )
        return build_foreach_batch_writer(card_transactions, self._folder, self._apply)

    def bursts(self) -> DataFrame:
        return self._sessions.read().filter(
            col("transactions") >= MIN_BURST_TRANSACTIONS
        )

    def _apply(self, load_id: str, batch: DataFrame) -> None:
        """Commit sessions before processed IDs, so a retry in between finds the same new rows."""
        weeks = self._seen.parts_of(batch)
        if not weeks:
            return
        seen = build_key_filter(batch, ID)(self._seen.read(weeks))
        unseen = deduplicate_transactions(batch, CARD, SECONDS, AMOUNT).join(
            seen, ID, "left_anti"
        )
        # A transaction cannot extend a session that ended more than the session gap before it.
        candidate_weeks = [
            week for week in self._sessions.entries.parts() if week >= weeks[0] - 1
        ]
        with cached(unseen), cached(
            self._sessions.read(candidate_weeks, build_key_filter(batch, CARD))
        ) as existing:
            new_sessions = unseen.select(
                CARD, SECONDS, SECONDS, lit(1), nan_to_null(AMOUNT)
            )
            self._sessions.revise(
                load_id, existing, merge_sessions(existing.union(new_sessions))
            )
            self._seen.append(load_id, unseen)


def stream_card_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the test transactions as a stream and return the detected card bursts."""
    job_dir = resolve_output_folder(spark, output_dir, "live-bursts")
    transactions = read_table(spark, data_dir, "test_transaction")
    events = transactions.select(ID, CARD, SECONDS, AMOUNT, POSTED_AT)
    feed = TableFeed(events, POSTED_AT, job_dir, "transactions")
    detector = StreamingBurstDetector(spark, job_dir)
    replay([feed], detector.writer(feed.stream))
    return detector.bursts()
