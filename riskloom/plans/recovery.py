"""Reconciliation of a run's output tables, and a drill verifying that interrupted runs resume."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, expr, shiftright

from riskloom.errors import LayerError
from riskloom.names import ID
from riskloom.operators.reshape import union_with_source
from riskloom.parallel import map_concurrently
from riskloom.plans.flow import MedallionPipeline, LayerRun, prepare_replay_folders
from riskloom.sources.tables import StoredTable, create_local_df, read_parquet
from riskloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def reconcile(spark: SparkSession, layer_runs: Sequence[LayerRun]) -> DataFrame:
    """Count rows and distinct ids in the stored files of every table listed in the journal."""
    tables = [table for run in layer_runs for table in run.tables]

    def read_ids(table: StoredTable) -> tuple[str, DataFrame]:
        return table.name, read_parquet(spark, table.path).select(
            col(ID).try_cast("bigint")
        )

    # Use one bitmap per 64 consecutive ids, so far fewer groups are held in memory and shuffled.
    id_bitmap = bit_or(expr(f"shiftleft(1L, INT({ID} & 63))"))
    counts = (
        union_with_source("dataset", dict(map_concurrently(spark, read_ids, tables)))
        .groupBy("dataset", shiftright(ID, 6))
        .agg(count("*").alias("rows"), bit_count(id_bitmap).alias("ids"))
        .groupBy("dataset")
        .agg(F.sum("rows").alias("row_count"), F.sum("ids").alias("distinct_ids"))
    )
    journal_df = create_local_df(
        spark,
        (
            (run.layer, table.name, run.attempt)
            for run in layer_runs
            for table in run.tables
        ),
        "layer string, dataset string, attempt int",
    )
    reconciled = journal_df.join(counts, "dataset", "left").fillna(0)
    return reconciled.select(*journal_df.columns, "row_count", "distinct_ids")


def resume_after_stop(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a recovery drill: interrupt the gold layer midway, resume and reconcile all tables."""
    folders = prepare_replay_folders(
        spark, data_dir, resolve_output_folder(spark, output_dir, "drill")
    )

    def interrupt(table: StoredTable) -> None:
        raise InterruptedError(f"stopped by the drill after {table.name}")

    try:
        MedallionPipeline(
            spark, folders, multi_line=True, on_feature_table=interrupt
        ).run()
    except LayerError as error:
        if not isinstance(error.__cause__, InterruptedError):
            raise
        log.info("%s", error)
    return reconcile(spark, MedallionPipeline(spark, folders, multi_line=True).resume())
