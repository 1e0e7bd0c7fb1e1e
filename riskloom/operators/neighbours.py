"""Approximate nearest neighbour search using an inverted file (IVF) index of k-means cells.

Each case is assigned to its nearest centroid, and each query probes only its nearest cells. The
probe count is calibrated by searching all cells for a sample of queries and recording the cell
ranks of their true neighbours. Both sides are shuffled by cell, and large cells are split into
tiles of bounded size. Only the centroids and cell sizes are broadcast.
"""

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    explode,
    lit,
    percentile,
    pmod,
    posexplode,
    row_number,
    sequence,
    xxhash64,
)

from riskloom.errors import ConfigurationError
from riskloom.operators.matrices import NUMBERS, to_zero_filled_matrix
from riskloom.parallel import map_concurrently
from riskloom.sources.tables import create_local_df
from riskloom.sources.workspace import materialize

log = logging.getLogger(__name__)

SCHEMA = "query_id bigint, rank int, case_id bigint, distance double"
# Centroids are fitted on up to about FIT_ROWS cases. All cases are still indexed and searchable.
FIT_ROWS, MAX_CELLS, FIT_PASSES = 65_536, 4096, 8
# Approximate limit on the queries searched exhaustively to calibrate the probe count.
TRIAL_QUERIES = 1000
# Number of pairwise distances held in memory at once.
PAIRS_PER_CHUNK = 1 << 21

_CANDIDATE_SCHEMA = "query_id bigint, case_id bigint, distance double, probe int"


def nearest_neighbours(
    queries: DataFrame,
    cases: DataFrame,
    k: int,
    recall: float = 0.97,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return ``query_id, rank, case_id, distance`` for k distinct cases per query, or all if fewer.

    Both inputs are ``pack_numbers`` rows with a unique bigint ``id``. Distances are exact Euclidean
    distances, with ties broken by id. ``recall`` is the approximate minimum fraction of results
    that are among their query's true k nearest neighbours.
    """
    if min(k, tile_rows) < 1 or not 0 < recall <= 1:
        raise ConfigurationError(
            "k and the tile size must be positive, and recall within (0, 1]"
        )
    # Among cases with identical vectors, only the k lowest ids can ever be returned.
    duplicate_rank = row_number().over(Window.partitionBy(NUMBERS).orderBy("id"))
    cases = (
        cases.withColumn("twin", duplicate_rank).filter(col("twin") <= k).drop("twin")
    )
    spark = cases.sparkSession
    queries, cases = map_concurrently(spark, materialize, [queries, cases])
    query_count, case_count = map_concurrently(
        spark, lambda df: df.count(), [queries, cases]
    )
    if not query_count or not case_count:
        return create_local_df(spark, [], SCHEMA)
    index = _IvfIndex(cases, _fit_centroids(cases, case_count), tile_rows)
    exact_neighbours = index.search(
        _sample_by_id(queries, query_count, TRIAL_QUERIES), k, index.cells
    )
    (probe_cutoff,) = exact_neighbours.agg(ceil(percentile("probe", recall))).first()
    # Cells are never empty, so probing k cells yields at least k cases.
    probes = max(probe_cutoff + 1, k)
    log.info(
        "Searching %d of %d cells for a recall of %.2f", probes, index.cells, recall
    )
    return index.search(queries, k, probes).select(
        "query_id", "rank", "case_id", "distance"
    )


class _IvfIndex:
    """Inverted file index of materialized cell assignments and the centroids of non-empty cells."""

    def __init__(self, cases: DataFrame, centroids: np.ndarray, tile_rows: int):
        self._cases = _assign_to_cells(
            cases, centroids, np.arange(len(centroids)), probes=1
        )
        self._sizes = _count_rows_per_cell(self._cases)
        self._filled = np.array(sorted(self._sizes))
        self._centres = centroids[self._filled]
        self._tile_rows = tile_rows
        self.cells = len(self._filled)

    def search(self, queries: DataFrame, k: int, probes: int) -> DataFrame:
        """Find the k nearest cases in each query's probed cells; ``probe`` is the 0-based cell rank."""
        query_cells = _assign_to_cells(queries, self._centres, self._filled, probes)
        tile_counts = (
            (
                cell,
                *(
                    math.ceil(size / self._tile_rows)
                    for size in (count, self._sizes[cell])
                ),
            )
            for cell, count in _count_rows_per_cell(query_cells).items()
        )
        tiles = create_local_df(
            queries.sparkSession,
            tile_counts,
            "cell bigint, blocks bigint, shards bigint",
        )

        def group_by_tile(
            df: DataFrame, split_col: str, replica_col: str
        ) -> GroupedData:
            return (
                df.join(broadcast(tiles), "cell")
                .withColumn(
                    split_col, pmod(xxhash64("id", "cell"), col(f"{split_col}s"))
                )
                .withColumn(
                    replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
                )
                .select("cell", "block", "shard", "id", "probe", NUMBERS)
                .groupBy("cell", "block", "shard")
            )

        cogrouped = group_by_tile(query_cells, "block", "shard").cogroup(
            group_by_tile(self._cases, "shard", "block")
        )
        candidates = cogrouped.applyInArrow(partial(_search_tile, k), _CANDIDATE_SCHEMA)
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy("distance", "case_id")
        )
        return candidates.withColumn("rank", rank).filter(col("rank") <= k)


def _sample_by_id(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    """Deterministically sample up to about ``sample_size`` rows by hashing their ids."""
    return df.filter(pmod(xxhash64("id"), lit(math.ceil(row_count / sample_size))) == 0)


def _fit_centroids(cases: DataFrame, case_count: int) -> np.ndarray:
    """Fit about ``sqrt(case_count)`` centroids on a sample using Lloyd's algorithm."""
    points = _to_matrix(
        _sample_by_id(cases, case_count, FIT_ROWS).toArrow().sort_by("id")
    )
    num_cells = min(math.isqrt(case_count), MAX_CELLS, len(points))
    centroids = np.random.default_rng(0).choice(points, num_cells, replace=False)
    for _ in range(FIT_PASSES):
        assignments = _find_nearest_indices(points, centroids, 1)[:, 0]
        sums = np.zeros_like(centroids)
        np.add.at(sums, assignments, points)
        sizes = np.bincount(assignments, minlength=num_cells)[:, None]
        np.divide(sums, sizes, out=centroids, where=sizes > 0)
    return centroids


def _assign_to_cells(
    df: DataFrame, centroids: np.ndarray, cell_ids: np.ndarray, probes: int
) -> DataFrame:
    """Assign each row to its ``probes`` nearest cells. Rows are materialized before the explode."""
    broadcast_centroids = df.sparkSession.sparkContext.broadcast(centroids)

    def add_nearest_cells(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = cell_ids[
                _find_nearest_indices(
                    to_zero_filled_matrix(batch), broadcast_centroids.value, probes
                )
            ]
            cell_lists = pa.ListArray.from_arrays(
                np.arange(len(nearest) + 1) * nearest.shape[1], nearest.ravel()
            )
            yield batch.append_column("cells", cell_lists)

    schema = f"id bigint, {NUMBERS} array<double>, cells array<bigint>"
    assignments = materialize(
        df.select("id", NUMBERS).mapInArrow(add_nearest_cells, schema)
    )
    return assignments.select("id", NUMBERS, posexplode("cells").alias("probe", "cell"))


def _count_rows_per_cell(df: DataFrame) -> dict[int, int]:
    return dict(df.groupBy("cell").count().collect())


def _search_tile(k: int, queries: pa.Table, cases: pa.Table) -> pa.Table:
    query_idx = np.empty(0, int)
    case_idx = np.empty(0, int)
    distances = np.empty(0)
    if len(queries) and len(cases):
        cases = cases.sort_by("id")
        query_matrix = _to_matrix(queries)
        case_matrix = _to_matrix(cases)
        by_rank = _find_nearest_indices(query_matrix, case_matrix, k).T
        distances = np.concatenate(
            [np.linalg.norm(query_matrix - case_matrix[idx], axis=1) for idx in by_rank]
        )
        query_idx = np.tile(np.arange(len(query_matrix)), len(by_rank))
        case_idx = by_rank.ravel()
    return pa.table(
        {
            "query_id": queries["id"].take(query_idx),
            "case_id": cases["id"].take(case_idx),
            "distance": distances,
            "probe": queries["probe"].take(query_idx),
        }
    )


def _find_nearest_indices(
    points: np.ndarray, targets: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each point's k nearest targets, nearest first."""
    k = min(k, len(targets))
    chunk_size = 1 + PAIRS_PER_CHUNK // len(targets)
    half_squared_norms = (targets**2).sum(axis=1) / 2
    chunks = []
    for start in range(0, len(points), chunk_size):
        # Half the squared distance, omitting a term that is constant across targets.
        partial_distances = (
            half_squared_norms - points[start : start + chunk_size] @ targets.T
        )
        top_k = np.argpartition(partial_distances, k - 1)[:, :k]
        order = np.take_along_axis(partial_distances, top_k, axis=1).argsort(
            kind="stable"
        )
        chunks.append(np.take_along_axis(top_k, order, axis=1))
    return np.vstack(chunks)


def _to_matrix(table: pa.Table) -> np.ndarray:
    return np.vstack(
        [to_zero_filled_matrix(batch) for batch in table.to_batches() if len(batch)]
    )
