"""Champion/challenger pipeline: a new model is promoted only if it outperforms the saved one.

The challenger is trained on transactions before a cutoff, and both models are evaluated on those
from the cutoff onward. Each attempt saves both models to a new folder, and its decision is
committed only after the final layer publishes. An earlier failure leaves the active model as is.
"""

import logging
import math
import time
from collections.abc import Sequence
from dataclasses import KW_ONLY, asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from riskloom.features.spec import FeatureSpec
from riskloom.functions.clock import MICROS_PER_SECOND, WEEK
from riskloom.functions.numeric import features_sql
from riskloom.functions.scores import sigmoid
from riskloom.models import training
from riskloom.models.linear import LinearModel, models_to_df, get_latest_model
from riskloom.names import ID, LABEL, PROBABILITY, SECONDS
from riskloom.operators.roc import class_counts, compute_overall_auc
from riskloom.parallel import map_concurrently
from riskloom.plans.final import published_path
from riskloom.plans.flow import MedallionPipeline, prepare_replay_folders
from riskloom.sources import files
from riskloom.sources.tables import (
    StoredTable,
    read_parquet,
    read_table,
    read_tables,
    write_table,
)
from riskloom.sources.workspace import resolve_output_folder, materialize_if_needed

log = logging.getLogger(__name__)

CUTOFF = 20 * WEEK
PROPOSAL_FILE = "release_proposal.json"
DECISION_FILE = "release_decision.json"


@dataclass(frozen=True)
class ReleaseDecision:
    """Model comparison result. Both AUCs are None if either side of the cutoff lacks a class."""

    champion_id: int
    challenger_id: int
    champion_auc: float | None
    challenger_auc: float | None
    model_id: int
    models_path: str

    def winner(self, spark: SparkSession) -> LinearModel:
        """Load the selected model, ``model_id``, from storage."""
        models = read_parquet(spark, self.models_path)
        return get_latest_model(models.filter(col("model_id") == self.model_id))


def compute_model_aucs(
    df: DataFrame, label: Column, models: Sequence[LinearModel]
) -> list[float | None]:
    """Compute the ROC AUC of each model's log-odds. Large input is read once for all models."""
    scores = {f"score_{i}": model.log_odds_of(df) for i, model in enumerate(models)}
    scored = materialize_if_needed(
        df.select(label.alias(LABEL), *(scores[name].alias(name) for name in scores))
    )
    return map_concurrently(
        df.sparkSession,
        lambda name: compute_overall_auc(scored, col(name), col(LABEL)),
        scores,
    )


@dataclass(frozen=True)
class ChampionChallengerPipeline(MedallionPipeline):
    """Pipeline that scores with the latest of ``saved_models`` unless a challenger beats it."""

    _: KW_ONLY
    saved_models: DataFrame
    cutoff: int = CUTOFF

    def decision(self) -> ReleaseDecision:
        """Load the release decision for the published table, which identifies the active model."""
        return self._load(DECISION_FILE)

    def _run_layer(self, layer: str) -> list[StoredTable]:
        if layer == "scoring":
            return self._contest_and_predict()
        if layer != "final":
            return super()._run_layer(layer)
        proposal = self._load(PROPOSAL_FILE)
        published = super()._run_layer(layer)
        self._save(DECISION_FILE, proposal)
        return published

    def _contest_and_predict(self) -> list[StoredTable]:
        spark, paths = self.spark, self.folders
        train, test = read_tables(spark, paths.silver, "train_joined", "test_joined")
        seconds, label = map(expr, features_sql(train, [SECONDS, LABEL]))
        champion = get_latest_model(self.saved_models)
        challenger, is_fitted = self._challenger(champion.model_id + 1)
        # Evaluate on silver: a saved model may use flags and string columns that gold drops.
        holdout = train.filter((seconds >= self.cutoff) & lit(is_fitted))
        candidates = champion, challenger
        aucs = compute_model_aucs(holdout, label, candidates)
        winner = challenger if None not in aucs and aucs[1] > aucs[0] else champion

        folder = files.join(paths.model, files.unique_name("models"))
        models = write_table(models_to_df(spark, candidates), folder)
        proposal = ReleaseDecision(
            champion.model_id, challenger.model_id, *aucs, winner.model_id, folder
        )
        log.info("Proposing %s", proposal)
        probability = sigmoid(proposal.winner(spark).log_odds_of(test)).alias(
            PROBABILITY
        )
        predictions = write_table(test.select(ID, probability), paths.predictions)
        self._save(PROPOSAL_FILE, proposal)
        return [models, predictions]

    def _challenger(self, model_id: int) -> tuple[LinearModel, bool]:
        """Return the baseline trained on pre-cutoff data, and whether it could be fitted.

        If either class is missing, all weights are zero and it predicts the smoothed fraud rate.
        """
        spec = FeatureSpec.load(self.spark, self.folders.artifacts)
        gold = read_table(self.spark, self.folders.gold, "train_features")
        train = gold.filter(expr(*features_sql(gold, [SECONDS])) < self.cutoff)
        fraud_count, legit_count = train.agg(*class_counts()).first()
        intercept = math.log((fraud_count + 1) / (legit_count + 1))
        weights = [0.0] * len(spec.features)
        if is_fitted := bool(fraud_count and legit_count):
            model = training.fit(
                training.build_baseline_regression(), train, spec
            ).stages[-1]
            intercept = model.intercept
            weights = model.coefficients.toArray().tolist()
        terms = dict(zip(spec.features, weights))
        return (
            LinearModel(
                intercept, terms, model_id, int(time.time() * MICROS_PER_SECOND)
            ),
            is_fitted,
        )

    def _save(self, name: str, decision: ReleaseDecision) -> None:
        files.write_json(
            self.spark, files.join(self.folders.artifacts, name), asdict(decision)
        )

    def _load(self, name: str) -> ReleaseDecision:
        path = files.join(self.folders.artifacts, name)
        return ReleaseDecision(**files.read_json(self.spark, path, "release decision"))


def gated_model_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    predictions_dir: str | None = None,
) -> DataFrame:
    """Run all layers, promote the challenger only if its out-of-time AUC is higher, and publish."""
    root = resolve_output_folder(spark, output_dir, "release")
    overrides = {"model": model_dir, "predictions": predictions_dir}
    folders = prepare_replay_folders(spark, data_dir, root, **overrides)
    saved_models = read_table(spark, data_dir, "saved_models")
    pipeline = ChampionChallengerPipeline(
        spark, folders, multi_line=True, saved_models=saved_models
    )
    pipeline.run()
    decision = pipeline.decision()
    return read_parquet(spark, published_path(folders.final)).select(
        col(ID).cast("bigint"),
        lit(decision.champion_auc).cast("double").alias("champion_auc"),
        lit(decision.challenger_auc).cast("double").alias("challenger_auc"),
        lit(decision.model_id).cast("bigint").alias("model_id"),
        PROBABILITY,
    )
