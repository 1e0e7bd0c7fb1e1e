"""Exactly-once delivery of micro-batches to snapshot tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from riskloom.sources import files
from riskloom.sources.workspace import cached


def build_foreach_batch_writer(
    stream: DataFrame, job_dir: str, apply_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Build a writer that calls ``apply_batch(load_id, batch)`` and checkpoints under ``job_dir``.

    A micro-batch retried after a crash keeps its load ID, so tables that already committed it skip
    it. The load ID includes the query ID because batch IDs restart at 0 with a new checkpoint.
    """
    checkpoint_dir = files.join(job_dir, "checkpoint")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with cached(batch):
            apply_batch(f"{query_id}#{batch_id}", batch)

    return stream.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(
        process_batch
    )
