"""Group near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute every text's signature in one pass. Exact duplicates collapse into a single node.
2. Generate candidate pairs with an LSH forest over the signatures (``forest``).
3. Re-read only the candidate texts and verify each pair against the full shingle sets.
4. Run an exact search to add the edges missed in dense regions of the forest (``crowded``).
5. Take the connected components of the similarity graph as the groups.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    explode,
    first,
    isnull,
    monotonically_increasing_id,
)

from riskloom.errors import ConfigurationError
from riskloom.llm.crowded import (
    find_hub_pairs,
    find_cross_component_pairs,
    compute_parity_bitmaps,
    build_postings,
)
from riskloom.llm.documents import (
    ROW_KEY,
    TEXT_KEY,
    doc_id,
    flat_map_batches,
    hash_join,
    select_keyed_rows,
    select_keyed_texts,
    row_key,
    text_key,
)
from riskloom.llm.forest import (
    find_candidate_pairs,
    build_shingle_sets,
    compute_signatures,
    compute_num_trees,
)
from riskloom.llm.ragged import matrix_to_lists, to_list_array
from riskloom.llm.scratch import (
    Materializer,
    materialize_for_application,
    temporary_tables,
)
from riskloom.operators.components import connected_components
from riskloom.operators.joins import hot_keys, salted_join


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss_rate: float = 1e-6
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle forms
    a single shingle. Two documents match if the Jaccard similarity of their shingles is at least
    ``percent``; the forest misses such a pair with probability at most ``miss_rate``. Each
    component is identified by its smallest document id, and that document is kept.

    Null texts and texts without words never match. Matching uses only the text, so duplicate rows
    get the same result. A null id is kept only if its component has no other id.
    """
    return _compute_duplicate_groups(docs, shingle_words, percent, miss_rate).drop(
        "text_hash"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, miss_rate: float = 1e-6
) -> DataFrame:
    """Return the rows that ``group_near_duplicates`` keeps, deduplicated by id and text."""
    groups = _compute_duplicate_groups(docs, shingle_words, percent, miss_rate)
    duplicate_keys = _with_row_key(groups.filter("NOT kept")).hint("shuffle_hash")
    distinct_rows = select_keyed_rows(docs, row_key()).dropDuplicates(ROW_KEY)
    return distinct_rows.join(duplicate_keys, ROW_KEY, "left_anti").select("row.*")


def _compute_duplicate_groups(
    docs: DataFrame, words: int, percent: int, miss_rate: float
) -> DataFrame:
    if words < 1 or not 0 < percent <= 100 or not 0 < miss_rate < 1:
        raise ConfigurationError(
            "Shingles need a word, and percent and miss rate must be shares"
        )
    trees = compute_num_trees(percent / 100, miss_rate)
    texts = select_keyed_texts(docs, text_key() | {"doc_id": doc_id()})
    ddl = "text_hash long, text_check long, doc_id long, n_shingles long, signature array<long>"
    with temporary_tables(docs.sparkSession) as materialize:
        signatures = materialize(
            flat_map_batches(
                texts, partial(_compute_signature_batches, words, trees), ddl
            )
        )
        nodes = materialize(
            signatures.filter("n_shingles > 0")
            .groupBy(*TEXT_KEY)
            .agg(F.min("doc_id").alias("doc_id"), first("signature").alias("signature"))
            .withColumn("node", monotonically_increasing_id())
        )
        pairs = materialize(
            find_candidate_pairs(nodes.select("node", "signature"), trees)
        )
        sets = materialize(_build_candidate_shingle_sets(docs, nodes, pairs, words))
        members = nodes.join(
            _find_similarity_components(pairs.dropna(), sets, percent, materialize),
            "node",
            "left",
        )
        members = members.withColumn("component", coalesce("component", "node"))
        component_ids = materialize(
            members.groupBy("component").agg(F.min("doc_id").alias("name"))
        )
        text_components = hash_join(members, component_ids, ["component"]).select(
            *TEXT_KEY, "name"
        )
        return materialize_for_application(
            hash_join(signatures, text_components, TEXT_KEY, "left")
            .withColumn("component_id", coalesce("name", "doc_id"))
            .withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
            .select("doc_id", "n_shingles", "component_id", "kept", "text_hash")
        )


def _with_row_key(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(row_key()["id_hash"].alias("id_hash"), "text_hash", *columns)


def _build_candidate_shingle_sets(
    docs: DataFrame, nodes: DataFrame, pairs: DataFrame, words: int
) -> DataFrame:
    """Build the shingle set of every node in a candidate pair or a dense region of the forest."""
    endpoints = pairs.select(explode(array_compact(array("a", "b"))).alias("node"), "b")
    candidates = (
        endpoints.groupBy("node")
        .agg(F.max(isnull("b")).alias("crowded"))
        .join(nodes, "node")
    )
    candidates = _with_row_key(candidates, "node", "crowded")
    texts = hash_join(select_keyed_texts(docs, row_key()), candidates, ROW_KEY)
    texts = texts.select("node", "crowded", "text").dropDuplicates(["node"])
    ddl = "node long, crowded boolean, size long, shingles array<long>, parity array<long>"
    return flat_map_batches(texts, partial(_compute_shingle_batches, words), ddl)


def _find_similarity_components(
    pairs: DataFrame, sets: DataFrame, percent: int, materialize: Materializer
) -> DataFrame:
    postings = build_postings(sets.filter("crowded"), percent, materialize)
    candidate_pairs = materialize(pairs.union(find_hub_pairs(postings)).distinct())
    components = materialize(
        connected_components(materialize(_confirmed(candidate_pairs, sets, percent)))
    )
    cross_pairs = materialize(
        find_cross_component_pairs(postings, components, percent, materialize)
    )
    new_edges = materialize(_confirmed(cross_pairs, sets, percent))
    return (
        components
        if new_edges.isEmpty()
        else materialize(connected_components(new_edges.union(components)))
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    joined = pairs
    for join_key in ("a", "b"):
        shingles = sets.select(
            col("node").alias(join_key), col("shingles").alias(f"of_{join_key}")
        )
        joined = salted_join(
            joined,
            shingles.hint("merge"),
            [join_key],
            "inner",
            hot_keys(pairs, [join_key]),
        )
    intersection_size = "size(array_intersect(of_a, of_b))"
    is_similar = f"{100 + percent}L * {intersection_size} >= {percent}L * (size(of_a) + size(of_b))"
    return joined.filter(is_similar).select("a", "b")


def _compute_signature_batches(
    words: int, trees: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        shingles, offsets = build_shingle_sets(batch["text"], words)
        yield {name: batch[name] for name in (*TEXT_KEY, "doc_id")} | {
            "n_shingles": np.diff(offsets),
            "signature": matrix_to_lists(compute_signatures(shingles, offsets, trees)),
        }


def _compute_shingle_batches(
    words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        shingles, offsets = build_shingle_sets(batch["text"], words)
        yield {
            "node": batch["node"],
            "crowded": batch["crowded"],
            "size": np.diff(offsets),
            "shingles": to_list_array(shingles, offsets),
            "parity": matrix_to_lists(compute_parity_bitmaps(shingles, offsets)),
        }
