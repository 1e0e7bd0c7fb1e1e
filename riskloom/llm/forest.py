"""MinHash signatures and candidate pair generation with an LSH forest (Bawa et al., 2005).

A signature is a vector of 16-bit digits, one per hash function. Tree t is built by sorting the
documents on their signatures starting at digit 4t: a prefix bucket at any depth is then a contiguous
range of rows, and the rows with the longest common prefix are adjacent. The sort is
range-partitioned, so a large bucket is spread across as many tasks as needed.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    get,
    greatest,
    isnull,
    least,
    lit,
    row_number,
    when,
)

from riskloom.llm.ragged import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
    find_run_offsets,
)
from riskloom.llm.spans import mix64, split_runs, compute_rolling_hashes

# Digits per 64-bit band. One band is also the minimum bucket depth.
BAND_DIGITS = 4
# Bands in each tree's sort key, which determines its maximum depth.
TREE_BANDS = 3
# A bucket with more rows overflows and is split on a longer prefix.
LEAF_ROWS = 6
# Top candidates kept per document in an overflowing bucket, as a cheap way to find edges.
BEST_NEIGHBOURS = 2

_BANDS = [f"band_{level}" for level in range(TREE_BANDS)]


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes as flat values and offsets."""
    spans = split_runs(pc.ascii_lower(texts))
    counts = np.where(
        spans.counts > 0, np.maximum(spans.counts - shingle_words + 1, 1), 0
    )
    # Pad so that a text with too few words still produces one shingle.
    starts = counts_to_offsets(counts + shingle_words - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], spans.counts)] = spans.hashes()
    shingles = compute_rolling_hashes(padded, shingle_words)[
        concat_ranges(starts[:-1], counts)
    ]
    offsets = counts_to_offsets(counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    distinct_indices = find_run_offsets(shingles, counts_to_parent_indices(counts))[:-1]
    return shingles[distinct_indices].view(np.int64), np.searchsorted(
        distinct_indices, offsets
    )


def compute_num_trees(similarity: float, miss_rate: float) -> int:
    """Return the tree count that limits the false negative rate at ``similarity`` to ``miss_rate``."""
    per_tree_miss_rate = max(1 - similarity**BAND_DIGITS, miss_rate)
    return math.ceil(math.log(miss_rate) / math.log(per_tree_miss_rate))


def compute_signatures(
    shingles: np.ndarray, offsets: np.ndarray, trees: int
) -> np.ndarray:
    """Compute each set's MinHash signature, with one band per tree. Empty sets get all zeros."""
    non_empty_rows = np.flatnonzero(np.diff(offsets))
    values = shingles.astype(np.uint32)
    starts = offsets[non_empty_rows]
    digits = np.zeros((len(offsets) - 1, trees * BAND_DIGITS), np.uint16)
    multipliers = (
        mix64(np.arange(1, digits.shape[1] + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    for digit, multiplier in enumerate(multipliers):
        digits[non_empty_rows, digit] = np.minimum.reduceat(values * multiplier, starts)
    return digits.view(np.int64)


def find_candidate_pairs(signatures: DataFrame, trees: int) -> DataFrame:
    """Map ``node, signature`` rows to candidate pairs ``a < b``, plus ``(a, null)`` per overflow node.

    Two nodes that share a bucket in any tree are either paired or both flagged as overflow. The
    remaining edges between overflow nodes must be found by an exact search.
    """
    bands = [
        get("signature", (col("tree") + level) % trees).alias(name)
        for level, name in enumerate(_BANDS)
    ]
    sort_cols = ["tree", *_BANDS, "node"]
    node_window = Window.partitionBy("node")
    is_overflow = F.max(isnull("partner")).over(node_window)
    rank = row_number().over(node_window.orderBy(desc("shared"), "partner"))
    larger_node = when(col("partner").isNotNull(), greatest("node", "partner"))
    return (
        signatures.withColumn("tree", explode(lit(list(range(trees)))))
        .select("node", "tree", *bands)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(_pair_neighbours, "node bigint, partner bigint, shared bigint")
        .repartition("node")
        .groupBy("node", "partner")
        .agg(F.sum("shared").alias("shared"))
        .withColumn(
            "wanted", ~is_overflow | isnull("partner") | (rank <= BEST_NEIGHBOURS)
        )
        .filter("wanted")
        .select(least("node", "partner").alias("a"), larger_node.alias("b"))
        .distinct()
    )


def compute_leaf_depths(prefix_lengths: np.ndarray) -> np.ndarray:
    """Return each row's minimum leaf depth, given the common prefix lengths of adjacent rows."""
    overflow_depths = sliding_window_view(
        np.pad(prefix_lengths, LEAF_ROWS), LEAF_ROWS
    ).T.min(axis=0)
    max_overflow_depths = sliding_window_view(overflow_depths, LEAF_ROWS + 1).T.max(
        axis=0
    )
    return np.maximum(max_overflow_depths + 1, BAND_DIGITS)


def _pair_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pair each row with its two neighbours and the rest of its leaf, and flag overflow nodes."""
    for batch in batches:
        nodes = batch["node"].to_numpy()
        tree = batch["tree"].to_numpy()
        digits = (
            np.column_stack([batch[name] for name in _BANDS]).astype(">i8").view(">u2")
        )
        prefix_lengths = np.cumprod(digits[1:] == digits[:-1], axis=1).sum(axis=1) * (
            tree[1:] == tree[:-1]
        )
        leaf_depths = compute_leaf_depths(prefix_lengths)
        shared_digits = prefix_lengths
        for distance in range(1, LEAF_ROWS):
            rows = np.flatnonzero(
                shared_digits
                >= (BAND_DIGITS if distance == 1 else leaf_depths[:-distance])
            )
            for src, dst in ((rows, rows + distance), (rows + distance, rows)):
                pairs = {
                    "node": nodes[src],
                    "partner": nodes[dst],
                    "shared": shared_digits[rows],
                }
                yield pa.record_batch(pairs)
            shared_digits = np.minimum(shared_digits[:-1], prefix_lengths[distance:])
        # Also flag the first and last buckets: they may span batches, so their size is unknown.
        bucket_ids = counts_to_offsets(prefix_lengths < BAND_DIGITS)
        overflow_nodes = nodes[
            (leaf_depths > BAND_DIGITS)
            | (bucket_ids == 0)
            | (bucket_ids == bucket_ids[-1])
        ]
        null_partners = pa.nulls(len(overflow_nodes), pa.int64())
        yield pa.record_batch(
            {
                "node": overflow_nodes,
                "partner": null_partners,
                "shared": 0 * overflow_nodes,
            }
        )
