"""Classify document quality with a calibrated two-layer network on pooled random-indexing vectors.

The word vectors are summed over the whole corpus. The network is fitted on the pooled vectors of a
bounded sample of labelled documents. A fifth of the sample is held out to calibrate the predicted
probabilities with temperature scaling (Guo et al., 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.documents import annotate
from riskloom.llm.learning import Adam, Weights, random_weights, sigmoid
from riskloom.llm.ragged import lists_to_matrix, matrix_to_lists
from riskloom.llm.sampling import filter_binary_labels, sample_labelled_documents
from riskloom.llm.word_vectors import (
    DIMENSIONS,
    NUM_POOLED_FEATURES,
    REPETITION_FEATURES,
    fit_word_vectors,
    pool_word_vectors,
)

THRESHOLD = 0.7
HIDDEN_UNITS = 32
TRAINING_STEPS = 1500
BATCH_SIZE = 128
CALIBRATION_FRACTION = 0.2
# Token count above which a text's pooled features receive little shrinkage.
SHRINKAGE_TOKENS = 100


@dataclass(frozen=True)
class Network:
    centre: np.ndarray
    scale: np.ndarray
    weights: Weights
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        return _forward(
            self.weights, _standardize_features(features, self.centre, self.scale)
        )[1].astype(float)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


@dataclass(frozen=True)
class QualityModel:
    """Fitted model, about 8 MiB for any corpus. Has no network unless trained on both classes."""

    vectors: np.ndarray
    base_rate: float
    network: Network | None


def fit_quality(
    docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000
) -> QualityModel:
    """Train on at most ``sample_rows`` of ``labels`` (``doc_id, label``; 1 is good, 0 is poor).

    Other labels (including nulls) and texts without tokens are ignored.
    """
    vectors = fit_word_vectors(docs)
    sample = sample_labelled_documents(
        docs, filter_binary_labels(labels), sample_rows, per_label=False
    )
    pooled = annotate(
        sample, partial(_pool_batches, vectors), "features array<float>"
    ).drop("text")
    table = pooled.toArrow().sort_by([("doc_id", "ascending"), ("label", "ascending")])
    features = lists_to_matrix(table["features"].combine_chunks(), NUM_POOLED_FEATURES)
    has_tokens = features.any(axis=1)
    features = features[has_tokens]
    targets = table["label"].to_numpy()[has_tokens].astype(np.float32)
    base_rate = float(targets.mean()) if len(targets) else 1.0
    network = fit_network(features, targets) if 0 < base_rate < 1 else None
    return QualityModel(vectors, base_rate, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``: the probability that a document is good, based only on its text.

    Null or blank texts get the base rate (the fraction of positive examples). So does every text if
    training saw only one class; with no examples the score is 1. Duplicate rows score the same.
    """
    return annotate(docs, partial(_score_batches, model), "quality double")


def fit_network(features: np.ndarray, labels: np.ndarray) -> Network:
    rng = np.random.default_rng(0)
    is_holdout = np.zeros(len(labels), bool)
    for rows in (np.flatnonzero(labels == label) for label in (0, 1)):
        is_holdout[rng.permutation(rows)[: int(CALIBRATION_FRACTION * len(rows))]] = (
            True
        )
    centre = features[~is_holdout].mean(axis=0)
    scale = features[~is_holdout].std(axis=0) + 1e-4
    # Upweight the scalar repetition features so that the pooled vectors do not dominate them.
    scale[REPETITION_FEATURES] /= DIMENSIONS**0.5
    weights = _train(
        _standardize_features(features[~is_holdout], centre, scale),
        labels[~is_holdout],
        rng,
    )
    network = Network(centre, scale, weights)
    if not is_holdout.any():
        return network
    temperature = fit_temperature(
        network.logits(features[is_holdout]), labels[is_holdout]
    )
    return replace(network, temperature=temperature)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimizes log loss.

    Platt's soft targets stop it from approaching 0 when every row is classified correctly.
    """
    n_positive = labels.sum()
    n_negative = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )

    def log_loss(temperature: float) -> float:
        return (
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        ).mean()

    return float(min(np.geomspace(0.1, 20, 200), key=log_loss))


def _standardize_features(
    features: np.ndarray, centre: np.ndarray, scale: np.ndarray
) -> np.ndarray:
    """Compute z-scores, shrunk towards 0 for short texts because their averages are noisy."""
    token_counts = np.expm1(features[:, -1:])
    return (
        (features - centre)
        / scale
        * np.sqrt(token_counts / (token_counts + SHRINKAGE_TOKENS))
    )


def _forward(weights: Weights, inputs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.tanh(inputs @ weights["hidden"].T + weights["hidden_bias"])
    return hidden, hidden @ weights["output"] + weights["output_bias"]


def _train(inputs: np.ndarray, labels: np.ndarray, rng: np.random.Generator) -> Weights:
    weights = {
        "hidden": 0.1 * random_weights(rng, HIDDEN_UNITS, inputs.shape[1]),
        "hidden_bias": np.zeros(HIDDEN_UNITS, np.float32),
        "output": random_weights(rng, HIDDEN_UNITS),
        "output_bias": np.zeros(1, np.float32),
    }
    optimizer = Adam(weights, rate=0.01, steps=TRAINING_STEPS, decay=0.1)
    for rows in rng.integers(len(labels), size=(TRAINING_STEPS, BATCH_SIZE)):
        batch = inputs[rows]
        hidden, logits = _forward(weights, batch)
        output_grad = (sigmoid(logits) - labels[rows]) / BATCH_SIZE
        hidden_grad = np.outer(output_grad, weights["output"]) * (1 - hidden * hidden)
        optimizer.step(
            {
                "hidden": hidden_grad.T @ batch,
                "hidden_bias": hidden_grad.sum(axis=0),
                "output": output_grad @ hidden,
                "output_bias": output_grad.sum(keepdims=True),
            }
        )
    return weights


def _pool_batches(
    vectors: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        yield {"features": matrix_to_lists(pool_word_vectors(batch["text"], vectors))}


def _score_batches(
    model: QualityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        scores = np.full(len(batch), model.base_rate)
        if model.network:
            features = pool_word_vectors(batch["text"], model.vectors)
            has_tokens = features.any(axis=1)
            scores[has_tokens] = model.network.probabilities(
                features[has_tokens].astype(float)
            )
        yield {"quality": scores}
