"""Ridge logistic regression models, which have a unique optimum even with collinear features."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskloom.errors import TrainingError
from riskloom.features.spec import FeatureSpec
from riskloom.functions.numeric import columns_to_double_sql
from riskloom.models.linear import LinearModel
from riskloom.models.newton import (
    FOLD,
    RidgeFit,
    TrainingSet,
    fit_until_converged,
    compute_held_out_losses,
)
from riskloom.names import CARD, LABEL
from riskloom.operators.covariance import (
    Moments,
    compute_moments,
    compute_scale_factors,
)
from riskloom.operators.matrices import pack_numbers
from riskloom.parallel import map_concurrently
from riskloom.plans.silver import read_joined_split
from riskloom.sources import files
from riskloom.sources.tables import create_local_df
from riskloom.sources.workspace import checkpoint, resolve_output_folder

ODDS_RATIO_PENALTY = 0.01
PENALTIES = (0.001, 0.01, 0.1, 1.0)
NUM_FOLDS = 3
MODEL_FILE = "ridge_model.json"
TRIAL_SCHEMA = (
    "penalty double, fold int, held_out_rows bigint, log_loss double, chosen boolean"
)


@dataclass(frozen=True)
class RidgeModel:
    """A fitted model with its scaling parameters. The weights apply to standardised features."""

    features: list[str]
    means: list[float]
    deviations: list[float]
    weights: list[float]
    intercept: float
    penalty: float

    @classmethod
    def of(cls, fit: RidgeFit, features: Sequence[str]) -> "RidgeModel":
        intercept, *weights = fit.coefficients.tolist()
        means = fit.rows.mean[1:].tolist()
        deviations = fit.rows.deviation[1:].tolist()
        return cls(list(features), means, deviations, weights, intercept, fit.penalty)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RidgeModel":
        return cls(
            **files.read_json(spark, files.join(folder, MODEL_FILE), "ridge model")
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        files.write_json(spark, files.join(folder, MODEL_FILE), asdict(self))

    def on_raw_values(self) -> LinearModel:
        """Return the equivalent model on unscaled features, as the scoring jobs expect."""
        weights = np.array(self.weights) * compute_scale_factors(
            np.array(self.deviations)
        )
        intercept = self.intercept - float(weights @ self.means)
        return LinearModel(intercept, dict(zip(self.features, weights.tolist())))


def compute_odds_ratios(
    train_df: DataFrame, folder: str, penalty: float = ODDS_RATIO_PENALTY
) -> DataFrame:
    """Fit on standardised features, save the model, and return each feature's odds ratio."""
    features = FeatureSpec.of(train_df).features
    packed_df = _checkpoint_training_rows(train_df, features, fold_sql="0")
    fit = RidgeFit(
        TrainingSet.of(compute_moments(packed_df, len(features) + 1)), penalty
    )
    if not fit.rows.count:
        raise TrainingError("There is no row to train on")
    fit_until_converged(packed_df, [fit])
    model = RidgeModel.of(fit, features)
    model.save(train_df.sparkSession, folder)
    return create_local_df(
        train_df.sparkSession,
        zip(features, model.means, model.deviations, np.exp(model.weights)),
        "feature string, mean_value double, std_dev double, odds_ratio double",
    )


def search_penalty(
    train_df: DataFrame,
    folder: str,
    penalties: Sequence[float] = PENALTIES,
    num_folds: int = NUM_FOLDS,
) -> DataFrame:
    """Cross-validate the penalties and save the model fitted on all rows with the best one.

    Folds are grouped by card, so a model is never evaluated on a card it was trained on. The final
    models are fitted alongside the cross-validation fits to avoid a second series of passes.
    """
    spark = train_df.sparkSession
    features = FeatureSpec.of(train_df).features
    packed_df = _checkpoint_training_rows(
        train_df, features, fold_sql=f"pmod(coalesce({CARD}, 0), {num_folds})"
    )

    def compute_fold_moments(fold: int) -> Moments:
        return compute_moments(packed_df.filter(col(FOLD) == fold), len(features) + 1)

    fold_moments = map_concurrently(spark, compute_fold_moments, range(num_folds))
    cv_fits = [
        RidgeFit(training_set, penalty)
        for training_set in _get_valid_training_sets(fold_moments)
        for penalty in penalties
    ]
    if not cv_fits:
        return create_local_df(spark, [], TRIAL_SCHEMA)
    full_training_set = TrainingSet.of(reduce(add, fold_moments))
    final_fits = {
        penalty: RidgeFit(full_training_set, penalty) for penalty in penalties
    }
    fit_until_converged(packed_df, [*cv_fits, *final_fits.values()])

    results = {penalty: [] for penalty in penalties}
    for fit, loss in zip(cv_fits, compute_held_out_losses(packed_df, cv_fits)):
        fold_size = fold_moments[fit.rows.held_out].count
        results[fit.penalty].append((fit.rows.held_out, fold_size, loss / fold_size))
    best_penalty = min(
        penalties, key=lambda p: (fmean(loss for *_, loss in results[p]), -p)
    )
    RidgeModel.of(final_fits[best_penalty], features).save(spark, folder)
    report_rows = (
        (p, *result, p == best_penalty) for p in penalties for result in results[p]
    )
    return create_local_df(spark, report_rows, TRIAL_SCHEMA)


def _checkpoint_training_rows(
    train_df: DataFrame, features: Sequence[str], fold_sql: str
) -> DataFrame:
    value_exprs = columns_to_double_sql(train_df, [LABEL, *features])
    return checkpoint(pack_numbers(train_df, value_exprs, f"INT({fold_sql}) AS {FOLD}"))


def _get_valid_training_sets(fold_moments: list[Moments]) -> list[TrainingSet]:
    """Hold out each non-empty fold in turn and return the training sets that have both classes."""
    training_sets = (
        TrainingSet.of(
            reduce(add, fold_moments[:fold] + fold_moments[fold + 1 :]), held_out=fold
        )
        for fold, moments in enumerate(fold_moments)
        if moments.count
    )
    return [
        training_set for training_set in training_sets if training_set.has_both_classes
    ]


def model_odds_ratios(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each feature's fraud odds ratio per standard deviation, for model review."""
    folder = resolve_output_folder(spark, output_dir, "odds-ratios")
    return compute_odds_ratios(read_joined_split(spark, data_dir, "train"), folder)


def regularization_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Select the ridge penalty by held-out log loss, with folds grouped by card."""
    folder = resolve_output_folder(spark, output_dir, "penalty-search")
    return search_penalty(read_joined_split(spark, data_dir, "train"), folder)
