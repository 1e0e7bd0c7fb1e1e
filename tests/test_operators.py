"""Tests for the skew-resistant operators against plain Python and NumPy reference results."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from riskloom.errors import SchemaError
from riskloom.features.fraud_rates import compute_point_in_time_fraud_rates
from riskloom.operators import joins
from riskloom.operators.components import connected_components
from riskloom.operators.covariance import compute_moments
from riskloom.operators.dedupe import keep_first_per_id
from riskloom.operators.joins import hot_keys, left_join, lookup_join
from riskloom.operators.matrices import pack_numbers
from riskloom.operators.reshape import unpivot_expressions
from riskloom.operators.running import as_of, with_running_aggregates
from riskloom.sizing import BROADCAST_KEYS, TASK_ROWS
from riskloom.sources.tables import create_local_df
from riskloom.sources.workspace import materialize
from tests.support import NAN, get_physical_plan, to_sorted_rows, settings

MANY_PARTITIONS_SETTINGS = {"spark.sql.shuffle.partitions": 24}


def get_largest_partition_share(df):
    sizes = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(sizes.values()) / sum(sizes.values())


def test_left_join_fans_out_duplicate_keys_and_keeps_null_keys(spark, either_plan):
    left_rows = [
        (key, n) for n, key in enumerate([1] * 40 + [2, 3, 4, None] + [5] * 25)
    ]
    right_rows = [
        (key, n) for n, key in enumerate([1] * 25 + [2] * 30 + [3, None] + [6] * 25)
    ]
    joined_df = left_join(
        create_local_df(spark, left_rows, "k int, a int"),
        create_local_df(spark, right_rows, "k int, b int"),
        "k",
    )
    expected = [
        (key, a, b)
        for key, a in left_rows
        for b in [
            b for right_key, b in right_rows if key is not None and right_key == key
        ]
        or [None]
    ]
    assert joined_df.columns == ["k", "a", "b"]
    assert Counter(to_sorted_rows(joined_df)) == Counter(expected)


def test_left_join_treats_non_numeric_string_keys_as_unmatched(spark):
    left_df = create_local_df(spark, [(1,), (2,)], "k int")
    right_df = create_local_df(
        spark, [("1", "found"), ("x", "stray")], "k string, v string"
    )
    assert to_sorted_rows(left_join(left_df, right_df, "k")) == [
        (1, "found"),
        (2, None),
    ]


def test_left_join_reports_column_name_collisions(spark):
    left_df = create_local_df(spark, [], "k int, v int")
    right_df = create_local_df(spark, [], "k int, V int")
    with pytest.raises(SchemaError, match="V"):
        left_join(left_df, right_df, "k")


@pytest.mark.parametrize(
    ("hot_side", "key"), [("left", "7"), ("right", "7"), ("left", "NULL")]
)
def test_left_join_distributes_skewed_key_across_partitions(
    spark, large_plans, hot_side, key
):
    skewed_df = materialize(
        spark.range(0, 1200, 1, 12).selectExpr(f"BIGINT({key}) AS k", "id AS a")
    )
    unique_df = spark.range(10).selectExpr("id AS k", "id AS b")
    with settings(
        spark, MANY_PARTITIONS_SETTINGS | {"spark.sql.files.minPartitionNum": 12}
    ):
        joined_df = left_join(
            *((skewed_df, unique_df) if hot_side == "left" else (unique_df, skewed_df)),
            "k",
        )
        assert get_largest_partition_share(joined_df) < 0.35


@pytest.mark.parametrize("broadcast_keys", [100, 10_000])
def test_all_hot_keys_are_salted_regardless_of_broadcast_limit(
    spark, large_plans, broadcast_keys
):
    df = spark.range(0, 1500 * 60, 1, 6).selectExpr("id % 1500 AS k")
    lookup_df = spark.range(1500).selectExpr("id AS k", "-id AS v")
    with settings(
        spark, MANY_PARTITIONS_SETTINGS | {BROADCAST_KEYS.key: broadcast_keys}
    ):
        assert hot_keys(df, ["k"]).count() == 1500
        joined_rows = to_sorted_rows(
            lookup_join(df, lookup_df, ["k"]).withColumn("task", spark_partition_id())
        )
    assert Counter((k, v) for k, v, _ in joined_rows) == {
        (k, -k): 60 for k in range(1500)
    }
    assert min(Counter(k for k, _, _ in set(joined_rows)).values()) > 1


def test_fraud_rates_salt_every_hot_category(spark, large_plans, monkeypatch):
    hot_key_dfs = []

    def spy_hot_keys(df, keys):
        hot_key_dfs.append(hot_keys(df, keys))
        return hot_key_dfs[-1]

    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    train_df = spark.range(1200 * 20).selectExpr(
        "id AS TransactionID",
        "0L AS TransactionDT",
        "0 AS isFraud",
        "string(id % 1200) AS domain",
    )
    assert (
        compute_point_in_time_fraud_rates(
            train_df, train_df.limit(0), ["domain"]
        ).count()
        == 1200 * 20
    )
    assert [
        hot_key_df.filter("position = 1").count() for hot_key_df in hot_key_dfs
    ] == [1200]


def test_hot_keys_are_detected_by_sampling(spark, large_plans):
    df = spark.range(300_000).selectExpr("IF(id < 100000, -1, id) AS k")
    with settings(spark, {TASK_ROWS.key: 20_000}):
        ((key, num_salts),) = hot_keys(df, ["k"]).collect()
        assert hot_keys(df.filter("k > 0"), ["k"]) is None
    assert key == -1 and num_salts in (5, 6)


def test_lookup_join_broadcasts_only_below_size_threshold(spark, large_plans):
    df = spark.range(8)
    lookup_df = spark.range(3).withColumn("v", lit(1))
    assert "Broadcast" not in get_physical_plan(lookup_join(df, lookup_df, ["id"]))
    with settings(spark, {"spark.riskloom.broadcastBytes": 1000}):
        assert "BroadcastHashJoin" in get_physical_plan(
            lookup_join(df, lookup_df, ["id"])
        )


def test_partial_deduplication_runs_before_shuffle(spark):
    plan = get_physical_plan(
        keep_first_per_id(spark.range(9).selectExpr("id DIV 3 AS TransactionID"))
    )
    assert "Partial" in plan.partition("Exchange")[2]


def test_whole_stage_codegen_includes_explode_but_not_wide_expression(spark):
    plan_lines = get_physical_plan(
        unpivot_expressions(spark.range(3), ["id"])
    ).splitlines()
    explode_line, pack_line = (
        next(line for line in plan_lines if marker in line)
        for marker in ("Generate", "forall")
    )
    assert "*(" in explode_line and "*(" not in pack_line


def test_running_sums_and_maxima(spark, either_plan):
    rng = random.Random(1)
    groups = {
        key: rng.choices(range(-5, 50), k=size) for key, size in enumerate([1, 90, 4])
    }
    rows = [
        (key, *item) for key, values in groups.items() for item in enumerate(values)
    ]
    sums_df = with_running_aggregates(
        create_local_df(spark, rows, "k int, t int, v int"), ["k"], ["t"], sums=["v"]
    )
    maxima_df = with_running_aggregates(
        create_local_df(spark, rows, "k int, t int, v int"), ["k"], ["t"], maxima=["v"]
    )
    assert to_sorted_rows(sums_df, "k", "t", "v_so_far", "v_total") == [
        (key, t, running_sum, sum(values))
        for key, values in groups.items()
        for t, running_sum in enumerate(accumulate(values))
    ]
    assert [
        running_max
        for *_, running_max in to_sorted_rows(maxima_df, "k", "t", "v_so_far")
    ] == [
        running_max
        for values in groups.values()
        for running_max in accumulate(values, max)
    ]


def test_running_sum_distributes_large_group_across_partitions(spark, large_plans):
    df = spark.range(2400).selectExpr("0 AS k", "id", "1 AS one")
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert (
            get_largest_partition_share(
                with_running_aggregates(df, ["k"], ["id"], sums=["one"])
            )
            < 0.25
        )


def test_as_of_aggregates_only_strictly_earlier_events_per_key(spark, either_plan):
    probes = [(1, "a", 10), (2, "a", 11), (3, "b", 99), (4, None, 99)]
    events = [("a", 9, 1), ("a", 10, 2), ("a", 10, 4), ("a", 11, 8), (None, 0, 16)]
    result_df = as_of(
        create_local_df(spark, probes, "id int, k string, t int"),
        create_local_df(spark, events, "k string, t int, v int"),
        key="k",
        time="t",
        probe_id="id",
        sums=["v"],
    )
    assert to_sorted_rows(result_df, "id", "v") == [(1, 1), (2, 7), (3, 0), (4, 0)]


def test_connected_components_of_long_chain_star_and_pair(spark, either_plan):
    chain = random.Random(1).sample(range(100), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(201, 230)),
        (-1, 300),
        (7, 7),
    ]
    component_nodes = {}
    for node, component in to_sorted_rows(
        connected_components(create_local_df(spark, edges, "a int, b int"))
    ):
        component_nodes.setdefault(component, []).append(node)
    assert sorted(component_nodes.values()) == [
        [-1, 300],
        sorted(chain),
        list(range(200, 230)),
    ]


def test_moments_are_exact_for_constants_and_stable_with_large_offset(spark):
    values = np.random.default_rng(1).integers(0, 9, (200, 2)).astype(float)
    rows = [
        (x, y + 1e13, 0.1, [None, NAN, x][n % 3])
        for n, (x, y) in enumerate(values.tolist())
    ]
    packed_df = pack_numbers(
        create_local_df(spark, rows, "a double, b double, c double, d double"),
        "abcd",
        "a",
    )
    zero_filled = np.c_[values, np.zeros(200), values[:, 0] * (np.arange(200) % 3 == 2)]
    moments = compute_moments(packed_df, 4)
    np.testing.assert_allclose(moments.covariance, np.cov(zero_filled.T), atol=1e-12)
    assert (moments.count, moments.mean[2], moments.deviation[2]) == (200, 0.1, 0)


def test_merged_partial_moments_match_full_dataset(spark):
    packed_df = pack_numbers(spark.range(50), ["id", "sqrt(id)", "0.3"], "id")
    empty, low, high = (
        compute_moments(packed_df.filter(predicate), 3)
        for predicate in ("id < 0", "id < 9", "id >= 9")
    )
    np.testing.assert_allclose(
        (empty + low + high).covariance, compute_moments(packed_df, 3).covariance
    )
