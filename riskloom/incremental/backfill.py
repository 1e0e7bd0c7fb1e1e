"""Backfill scores for unscored payments, using the model in effect at each payment's time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, isnull, lit, when

from riskloom.functions.clock import payment_unix_micros
from riskloom.models.linear import LinearModel, get_all_models
from riskloom.names import ID, PROBABILITY
from riskloom.operators import contract
from riskloom.operators.fingerprints import content_hash
from riskloom.operators.outcomes import filter_valid_scores
from riskloom.operators.reshape import union_by_name
from riskloom.sizing import collect_bounded
from riskloom.sources import files
from riskloom.sources.snapshots import (
    ROWS_PER_PART,
    SnapshotTable,
    estimate_id_range_width,
)
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize, resolve_output_folder

# Rows from a scoring run have run_id and scored_at; backfilled rows have model_id instead.
SCHEMA = f"{ID} bigint, {PROBABILITY} double, run_id bigint, scored_at timestamp, model_id bigint"


def effective_model_id(models: Sequence[LinearModel]) -> Column:
    """Return the id of the latest model as of the payment time, defaulting to the first model."""
    payment_micros = payment_unix_micros()
    eligible_ids = (
        when(payment_micros >= model.saved_micros, model.model_id) for model in models
    )
    return greatest(*eligible_ids, lit(min(m.model_id for m in models))).cast("bigint")


def compute_missing_scores(
    scores: DataFrame,
    transactions: DataFrame,
    identity: DataFrame,
    models: Sequence[LinearModel],
) -> DataFrame:
    """Score each transaction that has no valid score, using its highest-risk identity row.

    Each table is first projected to its partial log-odds. A single aggregation by id then replaces
    the identity join, the deduplication and the anti-join against existing scores.
    """
    effective_id = effective_model_id(models)
    transaction_logits = []
    identity_logits = {}
    probabilities = []
    for index, model in enumerate(models):
        transaction_terms, identity_terms = model.bind(transactions, identity)
        transaction_logits.append(
            when(effective_id == model.model_id, model.partial_sum(transaction_terms))
        )
        identity_logits[f"device_{index}"] = model.partial_sum(identity_terms)
        probability = model.probability("paying", f"device_{index}")
        probabilities.append(when(col("model_id") == model.model_id, probability))
    contributions = union_by_name(
        [
            transactions.select(
                ID,
                effective_id.alias("model_id"),
                coalesce(*transaction_logits).alias("paying"),
            ),
            identity.select(
                ID, *(logit.alias(name) for name, logit in identity_logits.items())
            ),
            filter_valid_scores(scores).select(ID, lit(True).alias("scored")),
        ]
    )
    return (
        contributions.groupBy(ID)
        .agg(*(F.max(name).alias(name) for name in contributions.columns if name != ID))
        .filter(isnotnull("model_id") & isnull("scored"))
        .select(ID, "model_id", coalesce(*probabilities).alias(PROBABILITY))
    )


def insert_new_predictions(scores: SnapshotTable, predictions: DataFrame) -> None:
    """Append predictions not yet in the table, comparing only runs whose content hash differs."""
    incoming = predictions.to(scores.schema)
    existing = scores.read().filter(isnull("model_id"))
    new_hashes, old_hashes = (
        df.groupBy("run_id").agg(content_hash(df)) for df in (incoming, existing)
    )
    is_changed = col("run_id").isin(
        [
            run_id
            for run_id, _ in collect_bounded(new_hashes.subtract(old_hashes), "runs")
        ]
    )
    to_insert = incoming.filter(is_changed)
    if not existing.filter(is_changed).isEmpty():
        to_insert = to_insert.exceptAll(existing.filter(is_changed))
    scores.append(files.unique_name("runs"), to_insert)


def backfill(
    scores: SnapshotTable,
    transactions: DataFrame,
    identity: DataFrame,
    models: Sequence[LinearModel],
) -> None:
    """Compute, validate and append the missing scores, leaving existing rows unchanged."""
    new_scores = materialize(
        compute_missing_scores(scores.read(), transactions, identity, models)
    )
    contract.validate_predictions(new_scores)
    scores.append(files.unique_name("backfill"), new_scores)


def get_active_backfilled_scores(history: DataFrame) -> DataFrame:
    """Return the backfilled scores not superseded by a valid score from a scoring run."""
    scored_ids = (
        filter_valid_scores(history.filter(isnull("model_id"))).select(ID).distinct()
    )
    backfilled = history.filter(isnotnull("model_id")).select(
        ID, "model_id", PROBABILITY
    )
    return backfilled.join(scored_ids, ID, "left_anti")


def get_score_history_table(
    spark: SparkSession, folder: str, ids_per_part: int = ROWS_PER_PART
) -> SnapshotTable:
    return SnapshotTable(
        spark, files.join(folder, "score_history"), SCHEMA, ID, ids_per_part
    )


def score_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score historical transactions that no run scored, and return the backfilled scores."""
    predictions, transactions, identity, saved_models = read_tables(
        spark,
        data_dir,
        "past_predictions",
        "train_transaction",
        "train_identity",
        "saved_models",
    )
    ids_per_part = estimate_id_range_width(
        predictions.select(ID).union(transactions.select(ID))
    )
    scores = get_score_history_table(
        spark, resolve_output_folder(spark, output_dir, "backfill"), ids_per_part
    )
    insert_new_predictions(scores, predictions)
    backfill(scores, transactions, identity, get_all_models(saved_models))
    return get_active_backfilled_scores(scores.read())
