"""Scoring and reason codes using the latest saved model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
)

from riskloom.functions.numeric import array_sql, to_double_sql, fill_zero
from riskloom.functions.scores import is_alert
from riskloom.models.linear import LinearModel, Term, get_latest_model
from riskloom.names import CAPTURED_AT, ID, PROBABILITY
from riskloom.operators.contract import validate_and_store
from riskloom.operators.dedupe import keep_first_per_id, get_latest_identity_rows
from riskloom.operators.joins import left_join
from riskloom.plans.final import published_path
from riskloom.sizing import spread
from riskloom.sources import files
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import resolve_output_folder

REASONS_PER_SCORE = 3
REPORT_FILE = "scoring_report.json"


def read_scoring_inputs(
    spark: SparkSession, data_dir: str, split: str = "test"
) -> tuple[DataFrame, DataFrame, LinearModel]:
    """Read a split's transaction and identity tables, and the latest saved model."""
    transactions_df, identity_df, saved_models_df = read_tables(
        spark, data_dir, f"{split}_transaction", f"{split}_identity", "saved_models"
    )
    return transactions_df, identity_df, get_latest_model(saved_models_df)


def score(
    transactions_df: DataFrame, identity_df: DataFrame, model: LinearModel
) -> DataFrame:
    """Left join transactions to identity and return the fraud probability of each row."""
    return _score_variants(transactions_df, identity_df, model, {PROBABILITY: False})


def compare_repaired_scores(
    transactions_df: DataFrame, identity_df: DataFrame, model: LinearModel
) -> DataFrame:
    """Score with both exact and repaired column names, and flag rows whose alert changes."""
    variants = {"probability_as_is": False, "probability_repaired": True}
    alert_changed = is_alert("probability_as_is") != is_alert("probability_repaired")
    scores_df = _score_variants(transactions_df, identity_df, model, variants)
    return scores_df.withColumn("alert_changed", alert_changed)


def _score_variants(
    transactions_df: DataFrame,
    identity_df: DataFrame,
    model: LinearModel,
    variants: dict[str, bool],
) -> DataFrame:
    """Compute one probability column per entry in ``variants`` from one join of partial sums."""
    transaction_sums, identity_sums = [], []
    for name, repair_names in variants.items():
        transaction_terms, identity_terms = model.bind(
            transactions_df, identity_df, repair_names=repair_names
        )
        transaction_sums.append(
            model.partial_sum(transaction_terms).alias(f"paying_{name}")
        )
        identity_sums.append(model.partial_sum(identity_terms).alias(f"device_{name}"))
    joined_df = left_join(
        transactions_df.select(ID, *transaction_sums),
        identity_df.select(ID, *identity_sums),
    )
    return joined_df.select(
        ID,
        *(
            model.probability(f"paying_{name}", f"device_{name}").alias(name)
            for name in variants
        ),
    )


def compute_reason_codes(
    transactions_df: DataFrame,
    identity_df: DataFrame,
    model: LinearModel,
    top_n: int = REASONS_PER_SCORE,
) -> DataFrame:
    """Return each transaction's largest positive contributions, using its latest identity row.

    Each table selects its top contributions before the join, so only those are shuffled.
    """
    transaction_terms, identity_terms = model.bind(transactions_df, identity_df)
    transaction_reasons_df = spread(transactions_df).select(
        ID, _top_contributions(transaction_terms, top_n).alias("paying")
    )
    identity_reasons_df = identity_df.select(
        ID, CAPTURED_AT, _top_contributions(identity_terms, top_n).alias("device")
    )
    candidates = coalesce(concat("paying", "device"), "paying")
    feature_names = lit(list(model.weights)).cast("array<string>")
    return (
        keep_first_per_id(transaction_reasons_df)
        .join(get_latest_identity_rows(identity_reasons_df), ID, "left")
        .select(ID, posexplode(F.slice(sort_array(candidates, asc=False), 1, top_n)))
        .select(
            ID,
            (col("pos") + 1).alias("reason_rank"),
            get(feature_names, -col("col.precedence")).alias("feature"),
            "col.feature_value",
            "col.contribution",
        )
    )


def _top_contributions(terms: Sequence[Term], top_n: int) -> Column:
    """Return the ``top_n`` largest positive contributions, ranking earlier terms first on ties."""

    def build_array(exprs: Sequence[str], element_type: str) -> Column:
        return expr(array_sql(exprs)).cast(f"array<{element_type}>")

    values = build_array([to_double_sql(term.column) for term in terms], "double")
    weights = build_array([f"{term.weight!r}D" for term in terms], "double")
    precedences = build_array([str(-term.position) for term in terms], "int")
    reasons = transform(
        values,
        lambda value, i: struct(
            (fill_zero(value) * weights[i]).alias("contribution"),
            precedences[i].alias("precedence"),
            value.alias("feature_value"),
        ),
    )
    positive_reasons = F.filter(reasons, lambda reason: reason["contribution"] > 0)
    return F.slice(sort_array(positive_reasons, asc=False), 1, top_n)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score the test transactions without training and publish the validated probabilities."""
    final_dir = resolve_output_folder(spark, output_dir, "final")
    transactions_df, identity_df, model = read_scoring_inputs(spark, data_dir)
    published_df = validate_and_store(
        score(transactions_df, identity_df, model), published_path(final_dir)
    )
    columns = {*transactions_df.columns, *identity_df.columns}
    defaulted_features = [
        feature for feature in model.weights if feature not in columns
    ]
    report = {"model_id": model.model_id, "defaulted_features": defaulted_features}
    files.write_json(spark, files.join(final_dir, REPORT_FILE), report)
    return published_df


def header_repair_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each test score is affected by misspelled columns silently defaulting to 0."""
    return compare_repaired_scores(*read_scoring_inputs(spark, data_dir))


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three features that most increase each test transaction's score."""
    return compute_reason_codes(*read_scoring_inputs(spark, data_dir))
