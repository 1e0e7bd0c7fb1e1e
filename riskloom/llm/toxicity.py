"""Score toxicity with a bidirectional GRU over all overlapping windows of a text.

Each term is represented by its word embedding and the mean embedding of its character n-grams, so
unseen spellings and inflections still carry meaning. A document's score is the maximum over its
windows, so one insult at the end of a long text is not diluted. Labels are per document, and
training likewise backpropagates through the highest-scoring window (multiple-instance learning).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, octet_length

from riskloom.llm.documents import annotate
from riskloom.llm.gru import init_weights, compute_loss_gradients, compute_window_logits
from riskloom.llm.learning import Adam, Weights, sigmoid
from riskloom.llm.sampling import filter_binary_labels, sample_labelled_documents
from riskloom.llm.scratch import temporary_tables
from riskloom.llm.spans import split_terms, compute_rolling_hashes
from riskloom.llm.term_inputs import (
    NUM_FEATURES,
    EmbeddingIndices,
    WindowBatch,
    init_embeddings,
    lookup_embedding_indices,
)
from riskloom.sizing import MEBIBYTE

THRESHOLD = 0.3
HIDDEN_UNITS = 12
WINDOWS_PER_BATCH = 768
# Number of documents per label in each training step.
BATCH_SIZE = 12
# Fraction of terms treated as out of vocabulary per step, so character embeddings are trained too.
WORD_DROPOUT = 0.1
# Embeddings use a low learning rate to keep rare words from memorizing individual documents.
NETWORK_RATE, EMBEDDING_RATE = 0.01, 0.0005
# Steps between rounds of hard negative mining, which oversamples high-scoring clean examples.
MINING_STEPS = 60


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier, about 5 MiB regardless of corpus size.

    Holds only a base rate unless the training data contained both classes.
    """

    base_rate: float
    vocabulary: pa.Array | None = None
    weights: Weights | None = None


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 3 * MEBIBYTE,
    steps: int = 240,
) -> ToxicityModel:
    """Fit a model on a bounded sample of ``labels`` (``doc_id, label``; 1 is toxic, 0 is not).

    Samples about ``sample_rows`` documents per label, then keeps the shortest, untruncated, until
    they total ``sample_bytes``: in short documents it is clearest which window explains the label.
    Other label values, including null, and texts with no terms are ignored.
    """
    sample_df = sample_labelled_documents(
        docs, filter_binary_labels(labels), sample_rows, per_label=True
    )
    with temporary_tables(docs.sparkSession) as store:
        sample_df = store(sample_df.withColumn("bytes", octet_length("text")))
        sizes = (
            sample_df.drop("text")
            .toArrow()
            .to_pandas()
            .sort_values(["bytes", "doc_id"])
        )
        preceding_bytes = sizes.groupby("label")["bytes"].cumsum() - sizes["bytes"]
        selected_df = docs.sparkSession.createDataFrame(
            pa.table(sizes[preceding_bytes < sample_bytes])
        )
        table = sample_df.join(
            broadcast(selected_df), ["doc_id", "label"], "left_semi"
        ).toArrow()
    table = table.sort_by([("doc_id", "ascending"), ("label", "ascending")])
    return train(table["text"].combine_chunks(), table["label"].to_numpy(), steps)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1, computed independently from each row's full text.

    A text that is null or has no terms scores 0. All other texts get the training label if there
    was only one class, or 0 if there was no training data. Duplicate rows get the same score.
    """
    return annotate(docs, partial(_score_batches, model), "toxicity double")


def train(texts: pa.Array, labels: np.ndarray, steps: int) -> ToxicityModel:
    """Fit the network on class-balanced mini-batches."""
    rows = _drop_near_duplicates(texts, labels)
    texts, labels = texts.take(rows), labels[rows].astype(np.float32)
    clean, toxic = (np.flatnonzero(labels == label) for label in (0, 1))
    if not len(clean) or not len(toxic):
        return ToxicityModel(float(len(toxic) > 0))
    rng = np.random.default_rng(0)
    vocabulary, embeddings = init_embeddings(WindowBatch(texts), labels, rng)
    network = init_weights(rng, 2 * NUM_FEATURES, HIDDEN_UNITS)
    model = ToxicityModel(float(labels.mean()), vocabulary, embeddings | network)
    optimizers = Adam(network, NETWORK_RATE, steps, 0.1), Adam(
        embeddings, EMBEDDING_RATE, steps
    )
    sampling_probs = None
    for step in range(1, steps + 1):
        sampled = rng.choice(clean, BATCH_SIZE, p=sampling_probs), rng.choice(
            toxic, BATCH_SIZE
        )
        rows = np.concatenate(sampled)
        windows = WindowBatch(texts.take(rows))
        indices = lookup_embedding_indices(windows.terms, vocabulary)
        indices.words[rng.random(len(indices.words)) < WORD_DROPOUT] = 0
        gradients = compute_max_window_gradients(
            model.weights, windows, indices, labels[rows]
        )
        for optimizer in optimizers:
            optimizer.step(gradients)
        if step % MINING_STEPS == 0 and step < steps:
            hardness = predict(model, texts.take(clean)) ** 2 + 1e-4
            sampling_probs = hardness / hardness.sum()
    return model


def predict(model: ToxicityModel, texts: pa.Array) -> np.ndarray:
    windows = WindowBatch(texts)
    scores = np.where(windows.lengths > 0, model.base_rate, 0)
    if model.weights:
        embedded = lookup_embedding_indices(windows.terms, model.vocabulary).embed(
            model.weights
        )
        logits = _compute_logits(model.weights, windows, embedded)
        rows = np.flatnonzero(windows.lengths)
        scores[rows] = sigmoid(np.maximum.reduceat(logits, windows.bounds[rows]))
    return scores


def compute_max_window_gradients(
    weights: Weights,
    windows: WindowBatch,
    indices: EmbeddingIndices,
    labels: np.ndarray,
) -> Weights:
    """Compute the gradients of the mean log loss over each document's highest-scoring window."""
    embedded = indices.embed(weights)
    logits = _compute_logits(weights, windows, embedded)
    max_windows = [
        start + logits[start:end].argmax() for start, end in pairwise(windows.bounds)
    ]
    term_ids, mask = windows.terms_in(np.array(max_windows))
    inputs = _build_window_inputs(embedded, term_ids, mask)
    gradients, d_inputs = compute_loss_gradients(weights, inputs, mask, labels)
    return gradients | indices.gradients(
        weights, term_ids[mask], d_inputs.swapaxes(1, 2)[mask]
    )


def _score_batches(
    model: ToxicityModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        yield {"toxicity": predict(model, batch["text"])}


def _compute_logits(
    weights: Weights, windows: WindowBatch, embedded: np.ndarray
) -> np.ndarray:
    logits = np.empty(windows.bounds[-1])
    for start in range(0, len(logits), WINDOWS_PER_BATCH):
        chunk = slice(start, start + WINDOWS_PER_BATCH)
        term_ids, mask = windows.terms_in(chunk)
        logits[chunk] = compute_window_logits(
            weights, _build_window_inputs(embedded, term_ids, mask), mask
        )
    return logits


def _build_window_inputs(
    embedded: np.ndarray, term_ids: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    inputs = embedded.take(term_ids, axis=0)
    inputs[~mask] = 0
    return inputs.swapaxes(1, 2)


def _drop_near_duplicates(texts: pa.Array, labels: np.ndarray) -> np.ndarray:
    """Return the indices of texts that have terms, dropping most near-duplicates within a label.

    Near-duplicates would make their harmless words correlate with the label. They are detected by
    a single MinHash over three-term shingles, which they usually share.
    """
    terms = split_terms(texts)
    hashes, first_row_by_key = terms.hashes(), {}
    for row, (start, end) in enumerate(pairwise(terms.bounds)):
        if end > start:
            min_hash = compute_rolling_hashes(
                hashes[start:end], min(3, end - start)
            ).min()
            first_row_by_key.setdefault((min_hash, labels[row]), row)
    return np.fromiter(first_row_by_key.values(), np.int64)
