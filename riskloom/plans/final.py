"""Final layer: validate predictions and publish them to the table that consumers read."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from riskloom.functions.numeric import to_double_sql
from riskloom.names import ID, PROBABILITY
from riskloom.operators import contract
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.tables import StoredTable, read_parquet, read_table, write_table
from riskloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def published_path(final_dir: str) -> str:
    return files.join(final_dir, "scored_transactions")


def select_contract_columns(predictions: DataFrame) -> DataFrame:
    """Select the id and cast the probability to double. Non-numeric text is left to validation."""
    contract.require_columns(predictions)
    probability = to_double_sql(predictions.schema[PROBABILITY])
    return predictions.selectExpr(ID, f"{probability} AS {PROBABILITY}")


def publish_predictions(
    spark: SparkSession, predictions_dir: str, final_dir: str
) -> list[StoredTable]:
    """Overwrite the published table. A ``ContractError`` leaves the existing table unchanged."""
    scores = select_contract_columns(read_parquet(spark, predictions_dir))
    contract.validate_predictions(scores)
    return [write_table(scores, published_path(final_dir))]


def publish_backlog(predictions: DataFrame, final_dir: str) -> dict[int, str | None]:
    """Publish the latest valid run and return each run's rejection reason, or None if it passed.

    In ``run_id`` order, each valid run would overwrite the previous one, so all runs are validated
    in a single pass and only the last valid one is written.
    """
    contract.require_columns(predictions)
    counts = predictions.groupBy("run_id").agg(*contract.violation_counts())
    reasons = {
        run.run_id: contract.get_rejection_reason(run)
        for run in sorted(collect_bounded(counts, "runs"))
    }
    for run_id, reason in reasons.items():
        if reason:
            log.warning("Run %d is refused: %s", run_id, reason)
    if valid_run_ids := [
        run_id for run_id, reason in reasons.items() if reason is None
    ]:
        latest_run = predictions.filter(col("run_id") == valid_run_ids[-1])
        write_table(select_contract_columns(latest_run), published_path(final_dir))
    return reasons


def final_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate all past runs, publish the latest valid one and return the published table."""
    final_dir = resolve_output_folder(spark, output_dir, "final")
    predictions = read_table(spark, data_dir, "past_predictions")
    publish_backlog(predictions, final_dir)
    if not files.exists(spark, published_path(final_dir)):
        return select_contract_columns(predictions).filter(lit(False))
    return read_parquet(spark, published_path(final_dir))
