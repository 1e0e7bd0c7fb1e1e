"""Exact similarity search for dense regions, where comparing only neighbours would miss matches.

Uses prefix filtering (Xiao et al., 2008). With shingles ordered from rare to common, the overlap of
two sets is bounded by the suffix of either that starts at their first shared shingle. A set is
therefore indexed only under shingles with a long enough suffix, so boilerplate generates no pairs.

A large cluster of near-duplicates would still generate all pairs. To avoid this, each document is
first compared with one hub. Later pairs must include a document outside a shingle's largest
connected component.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    max_by,
    struct,
    xxhash64,
)

from riskloom.llm.documents import hash_join
from riskloom.llm.ragged import counts_to_parent_indices
from riskloom.llm.scratch import Materializer

PARITY_WORDS = 8


def compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a parity bitmap for each set by flipping one bit per shingle.

    The Hamming distance of two bitmaps is a lower bound on the sets' symmetric difference size.
    """
    num_sets = len(offsets) - 1
    num_bits = 64 * PARITY_WORDS
    flip_counts = np.bincount(
        counts_to_parent_indices(np.diff(offsets)) * num_bits + shingles % num_bits,
        minlength=num_sets * num_bits,
    )
    return np.packbits(flip_counts % 2).view(np.int64).reshape(num_sets, PARITY_WORDS)


def build_postings(
    shingle_sets: DataFrame, threshold_pct: int, materialize: Materializer
) -> DataFrame:
    """Build and materialize the postings ``token, node, size, reach, parity, holders, hub``.

    Shingles that occur in the same documents form one token, so a shared passage is indexed once.
    ``reach`` is the largest set size that could meet the similarity threshold if this were the
    first shared token. A token's hub is its node with the greatest reach.
    """
    node_shingles = shingle_sets.select("node", explode("shingles").alias("shingle"))
    tokens = node_shingles.groupBy("shingle").agg(
        count("*").alias("holders"), bit_xor(xxhash64("node")).alias("token")
    )
    suffix_window = Window.partitionBy("node").orderBy(desc("holders"), "token")
    postings = materialize(
        hash_join(node_shingles, materialize(tokens.filter("holders > 1")), ["shingle"])
        .repartition("node")
        .groupBy("node", "holders", "token")
        .count()
        .withColumn("remaining", F.sum("count").over(suffix_window))
        .join(shingle_sets.select("node", "size", "parity"), "node")
        .filter(f"100 * remaining >= {threshold_pct} * size")
        .withColumn(
            "reach",
            expr(f"{100 + threshold_pct} * remaining div {threshold_pct} - size"),
        )
        .drop("count", "remaining")
    )
    token_stats = postings.groupBy("token").agg(
        F.min("size").alias("smallest"),
        F.max(struct("reach", "node")).alias("top"),
        count("*").alias("posted"),
    )
    return materialize(
        hash_join(postings, materialize(token_stats.filter("posted > 1")), ["token"])
        .filter("reach >= smallest AND size <= top.reach")
        .select(*postings.columns, col("top.node").alias("hub"))
    )


def find_hub_pairs(postings: DataFrame) -> DataFrame:
    """Pair each node with the hub of its most frequent token, ordered so that ``a < b``."""
    hub = max_by("hub", "holders").alias("hub")
    hubs = postings.filter("node != hub").groupBy("node").agg(hub)
    return hubs.select(
        least("node", "hub").alias("a"), greatest("node", "hub").alias("b")
    )


def find_cross_component_pairs(
    postings: DataFrame,
    components: DataFrame,
    threshold_pct: int,
    materialize: Materializer,
) -> DataFrame:
    """Return all cross-component pairs ``a < b`` that could meet the similarity threshold."""
    labelled = postings.join(components, "node", "left")
    labelled = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    component_sizes = labelled.groupBy("token", "component").count()
    largest_components = materialize(
        component_sizes.groupBy("token").agg(
            max_by("component", "count").alias("leader")
        )
    )
    minority_postings = materialize(
        hash_join(labelled, largest_components, ["token"]).filter("component != leader")
    )
    left, right = (
        df.select(
            "token", struct("node", "component", "size", "reach", "parity").alias(side)
        )
        for df, side in ((labelled, "x"), (minority_postings, "y"))
    )
    hamming_distance = " + ".join(
        f"bit_count(x.parity[{i}] ^ y.parity[{i}])" for i in range(PARITY_WORDS)
    )
    return (
        hash_join(left, right, ["token"])
        .filter(
            "x.component != y.component AND x.size <= y.reach AND y.size <= x.reach"
        )
        .filter(
            f"{100 + threshold_pct} * ({hamming_distance}) <= {100 - threshold_pct} * (x.size + y.size)"
        )
        .selectExpr("least(x.node, y.node) AS a", "greatest(x.node, y.node) AS b")
        .distinct()
    )
