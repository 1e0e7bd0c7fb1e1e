"""Sliding-window monitoring of scoring runs: volume, contract violations and alerts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count_if, unix_seconds, when, window
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.clock import WEEK
from riskloom.functions.scores import is_alert, is_valid_probability
from riskloom.names import PROBABILITY
from riskloom.operators import contract
from riskloom.sources import files
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import resolve_output_folder
from riskloom.streaming.replay import TableFeed, replay
from riskloom.streaming.sinks import build_foreach_batch_writer

WINDOW, SLIDE = "30 minutes", "10 minutes"
WINDOW_KEYS = ["run_id", "window_start"]
SCHEMA = (
    "run_id bigint, window_start bigint, row_count bigint, null_ids bigint, "
    "invalid_probabilities bigint, alerts bigint, mean_score double"
)


def compute_window_metrics(predictions: DataFrame) -> DataFrame:
    """Compute metrics per run and window from streaming or batch predictions."""
    return (
        predictions.groupBy("run_id", window("scored_at", WINDOW, SLIDE))
        .agg(
            *contract.violation_counts(),
            count_if(is_valid_probability() & is_alert()).alias("alerts"),
            avg(when(is_valid_probability(), col(PROBABILITY))).alias("mean_score"),
        )
        .withColumn("window", unix_seconds("window.start"))
        .withColumnRenamed("window", "window_start")
    )


class StreamingMonitor:
    """Persist window metrics. Spark keeps one state row per run and window regardless of volume."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self._folder = job_dir
        path = files.join(job_dir, "windows")
        self.table = SnapshotTable(spark, path, SCHEMA, "window_start", 4 * WEEK)

    def writer(self, predictions: DataFrame) -> DataStreamWriter:
        writer = build_foreach_batch_writer(
            compute_window_metrics(predictions), self._folder, self._apply
        )
        return writer.outputMode("update")

    def _apply(self, load_id: str, batch: DataFrame) -> None:
        def upsert(existing: DataFrame, updates: DataFrame) -> DataFrame:
            return existing.join(updates, WINDOW_KEYS, "left_anti").unionByName(updates)

        self.table.merge(load_id, batch, upsert)


def stream_score_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay historical predictions as a stream and return health metrics per run and window."""
    job_dir = resolve_output_folder(spark, output_dir, "live-monitor")
    predictions = read_table(spark, data_dir, "past_predictions")
    feed = TableFeed(predictions, "scored_at", job_dir, "predictions")
    monitor = StreamingMonitor(spark, job_dir)
    replay([feed], monitor.writer(feed.stream))
    return monitor.table.read()
