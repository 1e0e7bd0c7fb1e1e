"""Maintain the current score for each transaction by upserting scoring runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, struct

from riskloom.functions.scores import is_valid_probability
from riskloom.names import ID, PROBABILITY
from riskloom.operators import contract
from riskloom.operators.fingerprints import compute_fingerprint
from riskloom.operators.outcomes import filter_valid_scores
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.snapshots import (
    ROWS_PER_PART,
    SnapshotTable,
    estimate_id_range_width,
)
from riskloom.sources.tables import create_local_df, read_table
from riskloom.sources.workspace import resolve_output_folder

SCHEMA = f"{ID} bigint, {PROBABILITY} double, run_id bigint, first_run_id bigint"
QUARANTINE_SCHEMA = f"{ID} bigint, {PROBABILITY} double, scored_at timestamp, reason string, run_id bigint"
RUNS_PER_BATCH = 8


class CurrentScores:
    """The score table and its quarantine. Keeps the latest score regardless of merge order."""

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_part: int = ROWS_PER_PART
    ):
        path = files.join(folder, "current_scores")
        self.table = SnapshotTable(spark, path, SCHEMA, ID, ids_per_part)
        self._quarantine_path = files.join(folder, "quarantine")

    def merge(self, load_id: str, predictions: DataFrame) -> None:
        """Upsert the predictions of one or more complete runs and quarantine invalid rows.

        The load id includes a content fingerprint, so only exact replays are skipped.
        """
        contract.require_columns(predictions)
        load_id = f"{load_id}#{compute_fingerprint(predictions)}"
        if load_id in self.table.loads():
            return
        reason = contract.first_violation(isnull(ID), ~is_valid_probability())
        (
            predictions.withColumn("reason", reason)
            .filter(isnotnull("reason"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("run_id")
            .parquet(self._quarantine_path)
        )
        first_run_id = col("run_id").alias("first_run_id")
        updates = filter_valid_scores(predictions).select(
            ID, PROBABILITY, "run_id", first_run_id
        )
        self.table.merge(load_id, updates, _upsert_latest_scores)

    def quarantine(self) -> DataFrame:
        spark = self.table.spark
        if not files.exists(spark, self._quarantine_path):
            return create_local_df(spark, [], QUARANTINE_SCHEMA)
        return spark.read.schema(QUARANTINE_SCHEMA).parquet(self._quarantine_path)


def _upsert_latest_scores(stored: DataFrame, offers: DataFrame) -> DataFrame:
    latest = F.max(struct("run_id", PROBABILITY))
    return (
        stored.unionByName(offers)
        .groupBy(ID)
        .agg(
            latest[PROBABILITY].alias(PROBABILITY),
            latest["run_id"].alias("run_id"),
            F.min("first_run_id").alias("first_run_id"),
        )
    )


def _batch_run_ids(predictions: DataFrame, runs_per_load: int) -> list[Sequence[int]]:
    rows = collect_bounded(predictions.select("run_id").distinct(), "runs")
    run_ids = sorted(run_id for (run_id,) in rows)
    return [
        run_ids[start : start + runs_per_load]
        for start in range(0, len(run_ids), runs_per_load)
    ]


def scored_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    runs_per_load: int = RUNS_PER_BATCH,
) -> DataFrame:
    """Upsert historical runs in batches and return the current score for each transaction."""
    folder = resolve_output_folder(spark, output_dir, "current-scores")
    predictions = read_table(spark, data_dir, "past_predictions")
    scores = CurrentScores(spark, folder, estimate_id_range_width(predictions))
    for run_ids in _batch_run_ids(predictions, runs_per_load):
        scores.merge(f"runs {run_ids}", predictions.filter(col("run_id").isin(run_ids)))
    return scores.table.read()
