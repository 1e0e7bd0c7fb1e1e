"""Maintain the current label for each transaction as late reports and reversals arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, lit, struct

from riskloom.names import ID, LABEL
from riskloom.operators.outcomes import get_latest_verdicts
from riskloom.operators.reshape import union_by_name, union_with_source
from riskloom.sizing import with_join_hint
from riskloom.sources import files
from riskloom.sources.snapshots import (
    ROWS_PER_PART,
    SnapshotTable,
    estimate_id_range_width,
)
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import resolve_output_folder

SCHEMA = (
    f"split string, {ID} bigint, {LABEL} int, "
    "verdict struct<reported_at: timestamp, report_id: bigint, label: int>"
)


class LabelTable:
    """Stores each transaction's latest report, so out-of-order reports cannot overwrite it."""

    def __init__(
        self, spark: SparkSession, folder: str, ids_per_part: int = ROWS_PER_PART
    ):
        path = files.join(folder, "labels")
        self.table = SnapshotTable(spark, path, SCHEMA, ID, ids_per_part)

    def add_transactions(self, train: DataFrame, test: DataFrame) -> None:
        """Insert transactions not yet in the table, with their original labels."""

        def insert_missing(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            join_keys = ["split", ID]
            missing = incoming.dropDuplicates(join_keys).join(
                with_join_hint(stored), join_keys, "left_anti"
            )
            return union_by_name([stored, missing])

        splits = {"train": train.select(ID, LABEL), "test": test.select(ID)}
        self.table.merge(
            files.unique_name("payments"),
            union_with_source("split", splits),
            insert_missing,
        )

    def merge_reports(self, reports: DataFrame) -> None:
        """Merge the latest conclusive report for each known transaction. This is idempotent."""

        def update_verdicts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
            incoming_verdict = struct("reported_at", "report_id", "label").alias(
                "offer"
            )
            updates = get_latest_verdicts(incoming).select(ID, incoming_verdict)
            latest_verdict = greatest("verdict", "offer")
            return stored.join(with_join_hint(updates), ID, "left").withColumn(
                "verdict", latest_verdict
            )

        self.table.merge(files.unique_name("reports"), reports, update_verdicts)

    def current(self) -> DataFrame:
        """Return each current label, its report id, and whether it overturns the original label."""
        label = coalesce("verdict.label", LABEL)
        overturned = coalesce(label != col(LABEL), lit(False))
        return self.table.read().select(
            "split",
            ID,
            label.alias("label"),
            "verdict.report_id",
            overturned.alias("overturned"),
        )


def label_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late fraud reports and reversals into one current label per transaction."""
    folder = resolve_output_folder(spark, output_dir, "labels")
    train, test, reports = read_tables(
        spark, data_dir, "train_transaction", "test_transaction", "fraud_reports"
    )
    labels = LabelTable(
        spark, folder, estimate_id_range_width(train.select(ID).union(test.select(ID)))
    )
    labels.add_transactions(train, test)
    labels.merge_reports(reports)
    return labels.current()
