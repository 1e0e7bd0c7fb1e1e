"""The baseline model extended with point-in-time card, device and category features."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.features import cards
from riskloom.features.device_velocity import Split, compute_point_in_time_velocity
from riskloom.features.fraud_rates import compute_point_in_time_fraud_rates
from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import to_double_sql, quoted, signed_log_sql
from riskloom.models import training
from riskloom.names import AMOUNT, CARD, DATASETS, DEVICE, ID, SECONDS, SPLITS
from riskloom.operators.dedupe import deduplicate_transactions
from riskloom.operators.joins import left_join
from riskloom.parallel import map_concurrently
from riskloom.sizing import with_join_hint, estimate_join_partitions, spread
from riskloom.sources import files
from riskloom.sources.tables import read_tables, store
from riskloom.sources.workspace import (
    materialize,
    resolve_output_folder,
    materialize_if_needed,
)


def build_behaviour_features(
    past: Split, current: Split, reports: DataFrame, *, unique: bool = False
) -> DataFrame:
    """Build log-scaled card and device features for each ``current`` transaction.

    Features are point-in-time correct: they use only what had been paid, captured or reported as of
    the transaction. Set ``unique`` if the transactions are already materialized and deduplicated.
    """
    (past_payments, _), (payments, _) = past, current
    feature_dfs = [
        cards.velocity(payments, past_payments, unique=unique),
        cards.history(past_payments, payments, unique=unique),
        cards.count_known_outcomes(past_payments, payments, reports, unique=unique),
        compute_point_in_time_velocity(past, current, unique=unique).drop(DEVICE),
    ]
    joined_df = reduce(
        lambda left, right: left.join(with_join_hint(right), ID, "left"), feature_dfs
    )
    feature_fields = (field for field in joined_df.schema if field.name != ID)
    log_exprs = (
        f"{signed_log_sql(to_double_sql(f))} AS {quoted(f.name)}"
        for f in feature_fields
    )
    return joined_df.selectExpr(ID, *log_exprs)


def behaviour_model_scoring(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and score with added velocity, history and fraud features by card, device and category."""
    folder = resolve_output_folder(spark, output_dir, "behaviour")
    train, train_identity, test, test_identity, reports = read_tables(
        spark, data_dir, *DATASETS, "fraud_reports"
    )
    fraud_rates = materialize(compute_point_in_time_fraud_rates(train, test))
    raw_splits = {"train": (train, train_identity), "test": (test, test_identity)}

    def deduplicate_split(split: str) -> Split:
        payments, identity = raw_splits[split]
        return (
            materialize_if_needed(
                deduplicate_transactions(payments, CARD, SECONDS, AMOUNT, cards.REGION)
            ),
            identity,
        )

    current = dict(zip(SPLITS, map_concurrently(spark, deduplicate_split, SPLITS)))
    past = {
        "train": tuple(table.limit(0) for table in current["train"]),
        "test": current["train"],
    }

    def enrich_split(split: str) -> DataFrame:
        payments, identity = raw_splits[split]
        split_rates = with_join_hint(
            fraud_rates.filter(col("split") == split).drop("split")
        )
        behaviour_df = build_behaviour_features(
            past[split], current[split], reports, unique=True
        )
        features_df = store(
            behaviour_df.join(split_rates, ID), files.join(folder, f"{split}_behaviour")
        )
        # Join the narrow tables first so that the wide table is shuffled only once.
        num_partitions = estimate_join_partitions(payments, features_df, identity)
        return left_join(
            spread(payments),
            left_join(features_df, identity, tasks=num_partitions),
            tasks=num_partitions,
        )

    enriched_train, enriched_test = map_concurrently(spark, enrich_split, SPLITS)
    spec = FeatureSpec.of(enriched_train)
    assembler = training.build_assembler(spec.features)
    vectors = training.prepare_training_vectors(
        spec.training_rows(enriched_train), assembler, spec.label_column
    )
    model = training.fit_pipeline_on_vectors(
        training.build_baseline_regression(), vectors, assembler
    )
    predictions = training.predict(model, spec.scoring_rows(enriched_test))
    return training.save_model_and_predictions(model, spec, predictions, folder)
