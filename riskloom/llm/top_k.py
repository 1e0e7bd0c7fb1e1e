"""Exact top-k inner product search with norm and SVD-based pruning (Li et al., SIGMOD 2017).

Queries are partitioned into blocks and candidates into shards, both of bounded size, and each task
searches one shard for one block. Nothing is broadcast or collected, so both sets may be of any
size.

Within a shard, vectors are scanned by descending norm, in the basis of the shard's singular
vectors. Two Cauchy-Schwarz bounds prune the search once a query has k results:

- ``|q| |p|`` stops the scan at the first vector whose norm is too small;
- the product over the leading components plus ``|q_rest| |p_rest|`` skips individual vectors.

The bounds are widened by the rounding error of the rotation, and the remaining candidates are
scored in integer arithmetic, so the result is exact, including ties.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
)

from riskloom.errors import ConfigurationError
from riskloom.llm.ragged import (
    counts_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from riskloom.llm.scratch import materialize_for_application

# The leading components account for this fraction of the sum of squared singular values.
HEAD_ENERGY = 0.85
# Number of candidates whose bounds are computed per step. Thresholds are updated between steps.
STEP = 256
# Upper bound on the float32 rounding error per component, relative to |q| |p|.
ROUNDING_TOLERANCE = 2.0**-22

_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id, vector`` with ``floor(scale * x)`` for each component x of ``embedding``.

    Rows with a null ID or vector, or with a null or non-finite component, are dropped.
    """
    values = col("embedding").cast("array<double>")
    is_finite = forall(values, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    vector = transform(values, lambda x: floor(x * scale))
    valid_df = embeddings.filter(col("vec_id").isNotNull() & is_finite)
    return valid_df.select(
        col("vec_id").cast("bigint").alias("vec_id"), vector.alias("vector")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    block_rows: int = 2048,
    shard_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top k, excluding its own ID.

    Both inputs have the schema returned by ``quantize``. Ties go to the smaller ID, and a query
    with fewer than k candidates returns them all. Vectors with fewer dimensions are zero-padded,
    and scores saturate at the int64 limits. Rows are deduplicated, and a query ID with several
    vectors uses the greatest.
    """
    if min(k, block_rows, shard_rows) < 1:
        raise ConfigurationError(
            "k and the sizes of blocks and shards must be positive"
        )
    queries = materialize_for_application(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    )
    candidates = materialize_for_application(
        candidates.select("vec_id", "vector").distinct()
    )
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_blocks = queries.count() // block_rows + 1
    num_candidates = candidates.count()
    # Large shards prune best, but small candidate sets are still split up for parallelism.
    num_shards = 1 + max(
        num_candidates // shard_rows,
        min(num_partitions // num_blocks, num_candidates // STEP),
    )

    def group_by_tile(df: DataFrame, block: Column, shard: Column) -> GroupedData:
        tiled_df = df.select("*", block.alias("block"), shard.alias("shard"))
        return tiled_df.repartition(num_partitions, "block", "shard").groupBy(
            "block", "shard"
        )

    matches_df = (
        group_by_tile(queries, _hash_bucket(num_blocks), _explode_buckets(num_shards))
        .cogroup(
            group_by_tile(
                candidates, _explode_buckets(num_blocks), _hash_bucket(num_shards)
            )
        )
        .applyInArrow(
            partial(_search_tile, k), "query_id bigint, vec_id bigint, score bigint"
        )
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )


class Shard:
    """Candidate vectors, sorted by descending norm and rotated for pruning.

    ``scored`` counts the full inner products computed.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        float_vectors = vectors.astype(float)
        order = np.lexsort((ids, -np.linalg.norm(float_vectors, axis=1)))
        # The eigenvectors of the Gram matrix are the right singular vectors.
        energy, basis = np.linalg.eigh(float_vectors.T @ float_vectors)
        self._basis = basis[:, ::-1]
        self._head = 1 + np.searchsorted(
            np.cumsum(energy[::-1]), HEAD_ENERGY * energy.sum()
        )
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._norms, self._rotated = self._rotate(self._vectors)
        self.scored = 0

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top k matches as three rows: query index, candidate ID and score."""
        norms, rotated = self._rotate(queries)
        tolerance = ROUNDING_TOLERANCE * (queries.shape[1] + 4)
        top_k = np.empty((3, 0), np.int64)
        threshold = np.full(len(ids), -np.inf)
        start = 0
        while start < len(self._ids):
            # Keep the first steps small, since there is no threshold to prune with yet.
            end = start + min(STEP, max(start, k + 1))
            norm_bounds = norms * self._norms[start]
            active = np.flatnonzero(norm_bounds * (1 + tolerance) >= threshold)
            if not len(active):
                break
            bounds = rotated[active] @ self._rotated[start:end].T
            row, column = np.nonzero(
                ~(bounds < (threshold - tolerance * norm_bounds)[active, None])
            )
            query_idx = active[row]
            vector_idx = start + column
            scores = _compute_inner_products(
                queries, query_idx, self._vectors, vector_idx, norm_bounds.max()
            )
            self.scored += len(scores)
            is_match = (scores >= threshold[query_idx]) & (
                ids[query_idx] != self._ids[vector_idx]
            )
            top_k = np.hstack(
                [
                    top_k,
                    np.stack([query_idx, self._ids[vector_idx], scores])[:, is_match],
                ]
            )
            top_k = top_k[:, np.lexsort((top_k[1], ~top_k[2], top_k[0]))]
            rank = concat_ranges(0, np.diff(find_run_offsets(top_k[0])))
            kth_best = top_k[:, (rank == k - 1) & (top_k[2] > _LONG.min)]
            threshold[kth_best[0]], top_k, start = kth_best[2], top_k[:, rank < k], end
        return top_k

    def _rotate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the norms, and the leading rotated components with the residual norm appended."""
        rotated = vectors @ self._basis
        residual_norms = np.linalg.norm(rotated[:, self._head :], axis=1)
        reduced = np.column_stack([rotated[:, : self._head], residual_norms])
        norms = np.linalg.norm(rotated, axis=1)
        return norms, reduced.astype(
            np.float32 if norms.max(initial=0) < 1e18 else float
        )


def _compute_inner_products(
    left: np.ndarray,
    rows: np.ndarray,
    right: np.ndarray,
    columns: np.ndarray,
    score_bound: float,
) -> np.ndarray:
    dtype = np.int64 if score_bound < _LONG.max / 2 else object
    scores = np.empty(len(rows), np.int64)
    step = 1 + (1 << 18) // left.shape[1]
    for start in range(0, len(rows), step):
        a = left[rows[start : start + step]]
        b = right[columns[start : start + step]]
        products = np.einsum(
            "ij,ij->i", a.astype(dtype, copy=False), b.astype(dtype, copy=False)
        )
        scores[start : start + step] = np.clip(products, _LONG.min, _LONG.max)
    return scores


def _search_tile(k: int, queries: pa.Table, candidates: pa.Table) -> pa.Table:
    ids = queries["vec_id"].to_numpy()
    matches = np.empty((3, 0), np.int64)
    if len(queries) and len(candidates):
        lists = pa.concat_arrays(queries["vector"].chunks + candidates["vector"].chunks)
        sizes = lists.value_lengths().to_numpy()
        vectors = np.zeros((len(lists), sizes.max(initial=1)), np.int64)
        vectors[counts_to_parent_indices(sizes), concat_ranges(0, sizes)] = (
            lists.flatten().to_numpy()
        )
        shard = Shard(candidates["vec_id"].to_numpy(), vectors[len(ids) :])
        matches = shard.search(ids, vectors[: len(ids)], k)
    return pa.table(
        {"query_id": ids[matches[0]], "vec_id": matches[1], "score": matches[2]}
    )


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("vec_id", "vector"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))
