"""Streaming scoring with a saved model. Each transaction gets one score, even if redelivered."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, max_by
from pyspark.sql.streaming import DataStreamWriter

from riskloom.functions.scores import is_alert
from riskloom.models.linear import LinearModel
from riskloom.models.saved import read_scoring_inputs
from riskloom.names import CAPTURED_AT, ID, POSTED_AT, PROBABILITY
from riskloom.operators import contract
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.fingerprints import compute_fingerprint
from riskloom.sources import files
from riskloom.sources.snapshots import (
    ROWS_PER_PART,
    SnapshotTable,
    estimate_id_range_width,
)
from riskloom.sources.workspace import cached, resolve_output_folder
from riskloom.streaming.changes import build_key_filter
from riskloom.streaming.replay import TableFeed, replay
from riskloom.streaming.sinks import build_foreach_batch_writer

SCHEMA = f"{ID} bigint, {PROBABILITY} double, alert boolean"


class StreamingScorer:
    """Publish scores to a table that is also used to deduplicate transactions across batches."""

    def __init__(
        self, spark: SparkSession, job_dir: str, ids_per_part: int = ROWS_PER_PART
    ):
        self._folder = job_dir
        path = files.join(job_dir, "scored_transactions")
        self.table = SnapshotTable(spark, path, SCHEMA, ID, ids_per_part)

    def writer(
        self, transactions: DataFrame, identity: DataFrame, model: LinearModel
    ) -> DataStreamWriter:
        """Build a writer that scores each transaction with its latest static ``identity`` row."""
        transaction_terms, device_terms = model.bind(transactions, identity)
        device_logit = model.partial_sum(device_terms).alias("device")
        device_logits = self._newest(
            identity.filter(isnotnull(ID)).select(ID, CAPTURED_AT, device_logit)
        )

        def score_batch(load_id: str, batch: DataFrame) -> None:
            parts = self.table.parts_of(batch)
            key_filter = build_key_filter(batch, ID)
            scores = (
                deduplicate_transactions(batch, "paying")
                .join(key_filter(self.table.read(parts)), ID, "left_anti")
                .join(key_filter(device_logits.read(parts)), ID, "left")
                .select(ID, model.probability("paying", "device").alias(PROBABILITY))
            )
            with cached(scores):
                contract.validate_predictions(scores)
                self.table.append(load_id, scores.withColumn("alert", is_alert()))

        transaction_logits = transactions.select(
            ID, model.partial_sum(transaction_terms).alias("paying")
        )
        return build_foreach_batch_writer(transaction_logits, self._folder, score_batch)

    def _newest(self, device_logits: DataFrame) -> SnapshotTable:
        """Persist the latest device log-odds contribution per ID, partitioned like the scores.

        The table survives restarts and is rewritten only when the model or the captures change.
        """
        path = files.join(self._folder, "device_shares")
        schema = f"{ID} bigint, device double"
        table = SnapshotTable(
            device_logits.sparkSession, path, schema, ID, self.table.width
        )
        latest = device_logits.groupBy(ID).agg(
            max_by("device", CAPTURED_AT).alias("device")
        )
        table.replace(
            f"shares#{compute_fingerprint(device_logits)}", latest, table.parts()
        )
        return table


def stream_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the test transactions as a stream and return one score per transaction."""
    job_dir = resolve_output_folder(spark, output_dir, "live-scores")
    transactions, identity, model = read_scoring_inputs(spark, data_dir)
    feed = TableFeed(transactions, POSTED_AT, job_dir, "transactions")
    scorer = StreamingScorer(spark, job_dir, estimate_id_range_width(transactions))
    replay([feed], scorer.writer(feed.stream, identity, model))
    return scorer.table.read()
