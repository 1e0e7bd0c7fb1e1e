"""Build word vectors by random indexing (Kanerva et al., 2000) and pool them per document.

Every token has a sparse random index vector derived from its hash. Its word vector is the sum of
the index vectors of its neighbours across the corpus. This takes one pass of integer sums, so the
result does not depend on the partitioning. Tokens are hashed into a fixed number of buckets, so the
table has the same size for any corpus. Case is preserved and runs of symbols count as tokens, since
both are quality signals.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.documents import flat_map_batches, select_keyed_texts
from riskloom.llm.ragged import counts_to_parent_indices
from riskloom.llm.spans import WORDS_AND_SYMBOLS, split_runs

NUM_BUCKETS = 1 << 15
DIMENSIONS = 64
# Number of tokens on each side of the context window.
CONTEXT_RADIUS = 2
# Non-zero entries of an index vector. Each one's position comes from a byte of the token's hash.
INDEX_VECTOR_SIGNS = (1, -1, 1, -1)
# Mean and standard deviation of each dimension, two repetition features, and the log token count.
NUM_POOLED_FEATURES = 2 * DIMENSIONS + 3
REPETITION_FEATURES = slice(-3, -1)
# Number of vectors pooled at a time, to bound memory usage on long texts.
POOLING_CHUNK_SIZE = 4096


def fit_word_vectors(docs: DataFrame) -> np.ndarray:
    """Fit ``NUM_BUCKETS`` unit vectors, leaving zeros for tokens that never have a neighbour."""
    dim_cols = [f"d{dim}" for dim in range(DIMENSIONS)]
    ddl = ", ".join(f"{name} bigint" for name in ("row", *dim_cols))
    sum_aggs = (F.sum(name).cast("float") for name in dim_cols)
    sums = (
        flat_map_batches(select_keyed_texts(docs, {}), _sum_context_vectors, ddl)
        .groupBy("row")
        .agg(*sum_aggs)
        .toArrow()
    )
    vectors = np.zeros((NUM_BUCKETS, DIMENSIONS), np.float32)
    vectors[sums["row"].to_numpy()] = np.column_stack(sums.columns[1:])
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool each full text into ``NUM_POOLED_FEATURES`` features, all zero if it has no tokens.

    Cosine similarities of adjacent vectors capture repetition, which a bag of words cannot. The
    features include their mean and the fraction that equal 1.
    """
    tokens = split_runs(texts, WORDS_AND_SYMBOLS)
    buckets = _hash_to_buckets(tokens.hashes())
    moments = np.zeros((2, len(texts), DIMENSIONS))
    similarity_sums = np.zeros((len(texts), 2))
    for text_id, (start, end) in enumerate(pairwise(tokens.bounds.tolist())):
        for offset in range(start, end, POOLING_CHUNK_SIZE):
            chunk_with_next = vectors.take(
                buckets[offset : min(offset + POOLING_CHUNK_SIZE + 1, end)], axis=0
            )
            chunk = chunk_with_next[:POOLING_CHUNK_SIZE]
            cosines = np.einsum("ij,ij->i", chunk_with_next[:-1], chunk_with_next[1:])
            moments[:, text_id] += chunk.sum(axis=0), np.einsum(
                "ij,ij->j", chunk, chunk
            )
            similarity_sums[text_id] += cosines.sum(), np.count_nonzero(
                cosines > 0.9999
            )
    counts = np.maximum(tokens.counts, 1)[:, None]
    mean, mean_square = moments / counts
    stddev = np.sqrt(np.maximum(mean_square - mean**2, 0))
    features = [mean, stddev, similarity_sums / counts, np.log1p(tokens.counts)]
    return np.column_stack(features).astype(np.float32)


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).view(np.int64) & (NUM_BUCKETS - 1)


def _sum_context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Sum the context vectors by bucket, yielding one table of partial sums per partition."""
    table = np.zeros(NUM_BUCKETS * DIMENSIONS, np.int64)
    for batch in batches:
        tokens = split_runs(batch["text"], WORDS_AND_SYMBOLS)
        hashes = tokens.hashes()
        text_ids = counts_to_parent_indices(tokens.counts)
        row_offsets = _hash_to_buckets(hashes) * DIMENSIONS
        for byte_idx, sign in enumerate(INDEX_VECTOR_SIGNS):
            dims = (hashes.view(np.int64) >> 8 * byte_idx) & (DIMENSIONS - 1)
            for distance in range(1, CONTEXT_RADIUS + 1):
                increments = sign * (text_ids[distance:] == text_ids[:-distance])
                np.add.at(table, row_offsets[distance:] + dims[:-distance], increments)
                np.add.at(table, row_offsets[:-distance] + dims[distance:], increments)
    table = table.reshape(NUM_BUCKETS, DIMENSIONS)
    buckets = np.flatnonzero(table.any(axis=1))
    yield {"row": buckets} | {
        f"d{dim}": table[buckets, dim] for dim in range(DIMENSIONS)
    }
