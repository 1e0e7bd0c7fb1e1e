"""Select the latest score and verdict for each transaction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from riskloom.functions.scores import is_valid_probability, verdict_to_label
from riskloom.names import ID, PROBABILITY


def filter_valid_scores(predictions: DataFrame) -> DataFrame:
    return predictions.filter(col(ID).isNotNull() & is_valid_probability())


def get_latest_scores(predictions: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest valid ``score`` per id and ``group_cols``, taking the highest within a run."""
    latest = F.max(struct("run_id", PROBABILITY))
    return (
        filter_valid_scores(predictions)
        .groupBy(ID, *group_cols)
        .agg(latest[PROBABILITY].alias("score"))
    )


def filter_decisive_reports(reports: DataFrame) -> DataFrame:
    """Keep the reports that confirm or clear a transaction, with the verdict as ``label``."""
    labelled = reports.select(
        ID, "reported_at", "report_id", verdict_to_label().alias("label")
    )
    return labelled.filter(col(ID).isNotNull() & col("label").isNotNull())


def get_latest_verdicts(reports: DataFrame) -> DataFrame:
    """Return each transaction's latest decisive report, breaking ties by highest report_id."""
    latest = F.max(struct("reported_at", "report_id", "label")).alias("winner")
    return (
        filter_decisive_reports(reports).groupBy(ID).agg(latest).select(ID, "winner.*")
    )
