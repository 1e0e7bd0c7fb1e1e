"""The output contract: every prediction has an id and a probability between 0 and 1."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, count, count_if, when

from riskloom.errors import ContractError
from riskloom.functions.scores import is_valid_probability
from riskloom.names import ID, PROBABILITY
from riskloom.sources.tables import store
from riskloom.sources.workspace import cached


def require_columns(predictions: DataFrame) -> None:
    if missing := [
        name for name in (ID, PROBABILITY) if name not in predictions.columns
    ]:
        raise ContractError(f"Missing required columns: {missing}")


def violation_counts() -> list[Column]:
    """Return the aggregates ``row_count``, ``null_ids`` and ``invalid_probabilities``."""
    return [
        count("*").alias("row_count"),
        count_if(col(ID).isNull()).alias("null_ids"),
        count_if(~is_valid_probability()).alias("invalid_probabilities"),
    ]


def first_violation(null_id: Column, invalid_probability: Column) -> Column:
    """Return the name of the first failed check, or null if both pass."""
    return when(null_id, "null_id").when(invalid_probability, "invalid_probability")


def get_rejection_reason(counts: Row) -> str | None:
    """Return the rejection reason for a ``violation_counts`` row, or None if there is none."""
    if counts.null_ids:
        return f"Null {ID} in {counts.null_ids} of {counts.row_count} rows"
    if counts.invalid_probabilities:
        return f"Invalid {PROBABILITY} in {counts.invalid_probabilities} of {counts.row_count} rows"
    return None


def validate_predictions(predictions: DataFrame) -> None:
    """Validate columns, ids and probabilities in one pass, raising on the first failed check."""
    require_columns(predictions)
    if reason := get_rejection_reason(predictions.agg(*violation_counts()).first()):
        raise ContractError(reason)


def validate_and_store(predictions: DataFrame, path: str) -> DataFrame:
    """Compute predictions once and validate them before overwriting the table at ``path``."""
    with cached(predictions):
        validate_predictions(predictions)
        return store(predictions, path)
