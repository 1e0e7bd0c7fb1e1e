"""Sequence model inputs: overlapping windows of terms with word and character n-gram embeddings."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.learning import Weights, random_weights
from riskloom.llm.ragged import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from riskloom.llm.spans import GOLDEN_GAMMA, split_terms, to_utf8_buffer

WINDOW, STRIDE = 48, 36
# Dimension of each of the word and character embeddings.
NUM_FEATURES = 4
GRAM_BYTES, GRAM_BITS = 7, 18
MAX_VOCABULARY_SIZE = 30_000
# Number of standard errors by which the log ratio of a word or n-gram is shrunk towards zero.
SHRINKAGE = 3


class WindowBatch:
    """Sliding windows over a batch of texts. Text i has windows ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, texts: pa.Array):
        spans = split_terms(texts)
        encoded = spans.strings().dictionary_encode()
        self.terms = encoded.dictionary
        self.tokens = encoded.indices.to_numpy()
        self.lengths = spans.counts
        last_starts = np.maximum(self.lengths - WINDOW, 0)
        counts = (self.lengths > 0) + -(-last_starts // STRIDE)
        text_ids = counts_to_parent_indices(counts)
        self.bounds = counts_to_offsets(counts)
        # Align the last window with the end of the text, so only short texts need padding.
        self._starts = spans.bounds[text_ids] + np.minimum(
            concat_ranges(0, counts) * STRIDE, last_starts[text_ids]
        )
        self._sizes = self.lengths[text_ids]

    def terms_in(self, windows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return term IDs and a mask that is false for padding, both of shape (step, window)."""
        steps = np.arange(WINDOW)[:, None]
        term_ids = self.tokens.take(self._starts[windows] + steps, mode="clip")
        return term_ids, steps < self._sizes[windows]


class EmbeddingIndices(NamedTuple):
    """Word and n-gram embedding indices of each distinct term. Word 0 is out of vocabulary."""

    words: np.ndarray
    grams: np.ndarray
    bounds: np.ndarray

    def grams_of(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.diff(self.bounds)[term_ids]
        return self.grams[concat_ranges(self.bounds[term_ids], sizes)], sizes

    def embed(self, weights: Weights) -> np.ndarray:
        gram_sums = np.add.reduceat(
            weights["grams"].take(self.grams, axis=0), self.bounds[:-1]
        )
        sizes = np.diff(self.bounds).astype(np.float32)[:, None]
        return np.hstack([weights["words"].take(self.words, axis=0), gram_sums / sizes])

    def gradients(
        self, weights: Weights, term_ids: np.ndarray, d_embedded: np.ndarray
    ) -> Weights:
        """Accumulate both tables' gradients from one gradient per occurrence in ``term_ids``."""
        gradients = {name: np.zeros_like(weights[name]) for name in ("words", "grams")}
        (d_words, d_chars), (grams, sizes) = np.hsplit(d_embedded, 2), self.grams_of(
            term_ids
        )
        d_grams = d_chars / sizes[:, None].astype(np.float32)
        np.add.at(gradients["words"], self.words[term_ids], d_words)
        np.add.at(gradients["grams"], grams, np.repeat(d_grams, sizes, axis=0))
        return gradients


def lookup_embedding_indices(terms: pa.Array, vocabulary: pa.Array) -> EmbeddingIndices:
    """Map each term to a word index and a hashed n-gram per byte (with up to six before it)."""
    data, bounds = to_utf8_buffer(terms)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    byte_windows = np.ndarray(len(data), ">u8", padded, strides=(1,))
    gram_lengths = np.minimum(concat_ranges(1, np.diff(bounds)), GRAM_BYTES).astype(
        np.uint64
    )
    hashes = (byte_windows & ((1 << 8 * gram_lengths) - 1)) * GOLDEN_GAMMA
    word_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy() + 1
    return EmbeddingIndices(
        word_ids, (hashes >> np.uint64(64 - GRAM_BITS)).view(np.int64), bounds
    )


def init_embeddings(
    sample: WindowBatch, labels: np.ndarray, rng: np.random.Generator
) -> tuple[pa.Array, Weights]:
    """Build the vocabulary and embeddings whose first feature is the log ratio for label 1.

    With purely random initialization, the network would overfit a few dozen documents by their
    rare words.
    """
    num_terms = len(sample.terms)
    text_ids, term_ids = np.divmod(
        np.unique(counts_to_parent_indices(sample.lengths) * num_terms + sample.tokens),
        num_terms,
    )
    doc_freq = np.bincount(term_ids, minlength=num_terms)
    vocab_ids = np.argsort(-doc_freq, kind="stable")[
        : min(MAX_VOCABULARY_SIZE, (doc_freq > 1).sum())
    ]
    vocabulary = sample.terms.take(vocab_ids)
    grams, sizes = lookup_embedding_indices(sample.terms, vocabulary).grams_of(term_ids)
    log_ratios = {
        "words": np.append(
            0,
            _compute_shrunk_log_ratios(term_ids, labels[text_ids], num_terms)[
                vocab_ids
            ],
        ),
        "grams": _compute_shrunk_log_ratios(
            grams, np.repeat(labels[text_ids], sizes), 1 << GRAM_BITS
        ),
    }
    weights = {}
    for name, log_ratio in log_ratios.items():
        weights[name] = 0.003 * random_weights(rng, len(log_ratio), NUM_FEATURES)
        weights[name][:, 0] = log_ratio
    return vocabulary, weights


def _compute_shrunk_log_ratios(
    items: np.ndarray, labels: np.ndarray, size: int
) -> np.ndarray:
    """Compute the log ratio of each item's rates under the two labels, shrunk to discount noise."""
    negatives, positives = (
        np.bincount(items[labels == label], minlength=size) for label in (0, 1)
    )
    prior = labels.mean()
    totals = negatives + positives
    excess = (
        positives
        - prior * totals
        - SHRINKAGE * np.sqrt(prior * (1 - prior) * totals)
        - 0.5
    )
    return np.log1p(np.maximum(excess, 0) / (prior * negatives + 0.5))
