"""Column expressions for fraud probabilities and fraud reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, greatest, lit, log, log1p, when

from riskloom.functions.text import normalize_text
from riskloom.names import PROBABILITY

ALERT_THRESHOLD = 0.5
# Lower bound on the true-class probability, which keeps the log loss finite.
MIN_LIKELIHOOD = 1e-15


def is_valid_probability(probability_column: str = PROBABILITY) -> Column:
    """Check that the value is in [0, 1]. False for null and for NaN, which sorts above 1."""
    return col(probability_column).isNotNull() & col(probability_column).between(0, 1)


def is_alert(probability_column: str = PROBABILITY) -> Column:
    return col(probability_column) > ALERT_THRESHOLD


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow."""
    return greatest(value, lit(0.0)) + log1p(exp(-F.abs(value)))


def negative_log_likelihood(likelihood: Column) -> Column:
    """Compute the per-row log loss from the predicted probability of the true class."""
    return -log(greatest(likelihood, lit(MIN_LIKELIHOOD)))


def verdict_to_label() -> Column:
    """Map a report's verdict to a label: 1 for fraud, 0 for cleared, null otherwise."""
    verdict = normalize_text("verdict")
    return when(verdict == "fraud", 1).when(verdict == "cleared", 0)
