import math

import numpy as np
import pytest

from riskloom.llm.top_k import Shard, quantize, top_inner_products
from riskloom.sources.tables import create_local_df
from tests.support import get_physical_plan, to_sorted_rows


def create_quantized_vectors(spark, rows):
    df = create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    return quantize(df.selectExpr("*", "1 AS vector", "2 AS shard", "3 AS score"))


def compute_top_k_brute_force(rows, k):
    vectors = {vec_id: [math.floor(256 * x) for x in values] for vec_id, values in rows}
    for query_id in sorted(vec_id for vec_id in vectors if vec_id % 5 == 0):
        scores = {
            i: sum(a * b for a, b in zip(vectors[query_id], v))
            for i, v in vectors.items()
        }
        ranked_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))
        yield from (
            (query_id, rank, i, scores[i])
            for rank, i in enumerate(ranked_ids[:k], start=1)
        )


def make_matrix(kind):
    rng = np.random.default_rng(0)
    normal = rng.normal(size=(400, 12))
    return {
        "unit": normal / np.linalg.norm(normal, axis=1, keepdims=True),
        "skewed": normal * rng.lognormal(size=(400, 1)) * 0.6 ** np.arange(12),
        "tied": rng.integers(-1, 2, (400, 3)) / 256,
        "beyond doubles": 2e6 + rng.integers(0, 3, (400, 12)) / 256,
    }[kind]


@pytest.mark.parametrize("kind", ["unit", "skewed", "tied", "beyond doubles"])
def test_tiled_search_matches_brute_force(spark, kind):
    rows = list(enumerate(make_matrix(kind).tolist(), start=-20))
    vectors_df = create_quantized_vectors(spark, rows)
    result_df = top_inner_products(
        vectors_df.filter("vec_id % 5 = 0"), vectors_df, 5, 30, 150
    )
    assert to_sorted_rows(result_df) == list(compute_top_k_brute_force(rows, 5))
    assert "Broadcast" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


def test_score_bounds_prune_most_inner_products():
    rng = np.random.default_rng(1)
    embeddings = rng.normal(size=(8000, 32)) * rng.lognormal(0, 0.3, (8000, 1))
    vectors = np.floor(256 * embeddings).astype(np.int64)
    ids = np.arange(8000)
    shard = Shard(ids, vectors)
    _, _, scores = shard.search(-1 - ids[:50], vectors[:50], 5)
    assert (scores.reshape(50, 5) == -np.sort(-vectors[:50] @ vectors.T)[:, :5]).all()
    assert shard.scored < 0.05 * 50 * 8000


def test_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (2, []),
        (5, [0.0, 0.0]),
        (6, [-1.0, 2.0, 3.0]),
    ]
    invalid_rows = [
        (10, None),
        (15, [None, 1.0]),
        (20, [math.nan]),
        (25, [-math.inf]),
        (None, [9.0]),
    ]
    vectors_df = create_quantized_vectors(spark, valid_rows * 2 + invalid_rows)
    result_df = top_inner_products(vectors_df.filter("vec_id % 5 = 0"), vectors_df)
    assert to_sorted_rows(result_df) == list(compute_top_k_brute_force(valid_rows, 5))
    assert top_inner_products(vectors_df, create_quantized_vectors(spark, [])).isEmpty()


def test_scores_saturate_on_int64_overflow(spark):
    vectors_df = create_quantized_vectors(
        spark, [(0, [1e30]), (1, [1e9]), (2, [-1e30]), (3, [0.0])]
    )
    result_df = top_inner_products(vectors_df.filter("vec_id = 0"), vectors_df)
    assert to_sorted_rows(result_df) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 3, 0),
        (0, 3, 2, -(2**63)),
    ]
