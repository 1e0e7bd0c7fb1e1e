"""Tests for fraud investigation: cardholder resolution, rule mining and similar-case search."""

from fractions import Fraction

import numpy as np
import pytest

from riskloom.features.holders import cardholder_resolution
from riskloom.names import ID
from riskloom.operators.neighbours import nearest_neighbours
from riskloom.reports.precedents import SIMILARITY_COLUMNS, similar_fraud_cases
from riskloom.reports.rules import mine_rules
from riskloom.sources.tables import create_local_df, read_table
from tests.support import (
    NAN,
    create_input_df,
    make_payment,
    run_duckdb_query,
    to_sorted_rows,
    get_sample_dir,
    write_inputs,
)


def test_payment_resolves_to_cardholder_only_when_match_is_unique(
    spark, tmp_path, folder
):
    attributes = [
        (1, 5.0, 3.0),
        (1, 5.0, 4.0),
        (1, NAN, 3.0),
        (1, 5.0, 0.0),
        (1, 6.0, NAN),
    ]
    attributes += [(None, 5.0, 3.0), (2, None, None)]
    train = [
        make_payment(n, card1=card, addr1=region, D1=days)
        for n, (card, region, days) in enumerate(attributes, start=1)
    ]
    test = [make_payment(1, card1=2, addr1=5.0, D1=3.0)]
    data_dir = write_inputs(
        tmp_path / "in", train_transaction=train * 2, test_transaction=test
    )
    assert [
        row[2:]
        for row in to_sorted_rows(cardholder_resolution(spark, data_dir, folder))
    ] == [
        ("full", 1, 1, 2),
        ("full", 1, 1, 2),
        ("full", 1, 2, 1),
        ("partial", 1, 1, 2),
        ("ambiguous", 2, None, None),
        ("unknown", 0, None, None),
        ("unknown", 0, None, None),
        ("partial", 1, 1, 2),
    ]
    cardholders = to_sorted_rows(read_table(spark, folder, "holders"))
    assert cardholders == [
        (1, 1, 5.0, -3.0, 2),
        (1, 2, 5.0, -3.0, 2),
        (2, 1, 5.0, -4.0, 1),
    ]


def test_rule_qualifies_at_exact_thresholds_when_individual_conditions_do_not(spark):
    samples = (
        [(" W ", "T", 1)] * 5
        + [("w", "", 0)] * 5
        + [(None, "t", 0)] * 5
        + [("w", "t", None)]
    )
    rows = [
        make_payment(n, ProductCD=product, M9=m9, isFraud=label)
        for n, (product, m9, label) in enumerate(samples)
    ]
    transactions_df = create_input_df(spark, "train_transaction", rows + rows[:3])
    assert to_sorted_rows(mine_rules(transactions_df)) == [
        ("ProductCD=w & M9=t", 2, 5, 5, 3.0)
    ]
    assert mine_rules(transactions_df, ["ProductCD", "M9"], min_frauds=6).isEmpty()
    assert mine_rules(
        transactions_df, ["ProductCD", "M9"], min_lift=Fraction(3001, 1000)
    ).isEmpty()


def verify_neighbours_and_get_recall(neighbours_df, queries, cases, k):
    """Verify ranks and distances by brute force and return recall@k."""
    k, case_vectors = min(k, len(cases)), np.array(list(cases.values()))
    rows, hits = to_sorted_rows(neighbours_df), 0
    assert [row[:2] for row in rows] == [
        (query_id, rank) for query_id in sorted(queries) for rank in range(1, k + 1)
    ]
    for start in range(0, len(rows), k):
        query_ids, _, neighbour_ids, distances = zip(*rows[start : start + k])
        query_vector, ranking = queries[query_ids[0]], list(
            zip(distances, neighbour_ids)
        )
        assert len(set(neighbour_ids)) == k and ranking == sorted(ranking)
        assert np.allclose(
            distances,
            [
                np.linalg.norm(query_vector - cases[case_id])
                for case_id in neighbour_ids
            ],
        )
        kth_distance = np.partition(
            np.linalg.norm(case_vectors - query_vector, axis=1), k - 1
        )[k - 1]
        hits += sum(distance <= kth_distance + 1e-9 for distance in distances)
    return hits / len(rows)


def load_standardised_vectors(data_dir):
    """Return standardised feature vectors for test transactions and known frauds, keyed by ID."""

    def read_vectors(source):
        select_list = ", ".join(f"{name}::DOUBLE" for name in SIMILARITY_COLUMNS)
        ids, *columns = run_duckdb_query(
            data_dir, f"SELECT DISTINCT {ID}, {select_list} FROM {source}"
        ).columns
        return ids.to_pylist(), np.nan_to_num(np.column_stack(columns))

    _, train = read_vectors("train_transaction")
    non_constant = np.ptp(train, axis=0) > 0
    mean = train[:, non_constant].mean(axis=0)
    stddev = train[:, non_constant].std(axis=0, ddof=1)
    datasets = map(
        read_vectors, ["test_transaction", "train_transaction WHERE isFraud = 1"]
    )
    return [
        dict(zip(ids, (values[:, non_constant] - mean) / stddev))
        for ids, values in datasets
    ]


def test_similar_fraud_cases_meets_min_recall(spark):
    data_dir = get_sample_dir("sf0.01")
    neighbours_df = similar_fraud_cases(spark, data_dir)
    assert (
        verify_neighbours_and_get_recall(
            neighbours_df, *load_standardised_vectors(data_dir), 5
        )
        >= 0.95
    )


def test_similar_fraud_cases_meets_min_recall_on_edge_case_data(
    spark, odd_dir, large_plans
):
    neighbours_df = similar_fraud_cases(spark, odd_dir)
    assert (
        verify_neighbours_and_get_recall(
            neighbours_df, *load_standardised_vectors(odd_dir), 5
        )
        >= 0.95
    )


@pytest.mark.parametrize("frauds", [0, 2])
def test_similar_fraud_cases_returns_all_frauds_when_fewer_than_k(
    spark, tmp_path, frauds
):
    train = [make_payment(n, isFraud=int(n < frauds), C1=n, C2=4) for n in range(3)]
    test = [make_payment(9, C1=1000, C2=77)]
    data_dir = write_inputs(tmp_path, train_transaction=train, test_transaction=test)
    expected = [(9, 1, 1, 999.0), (9, 2, 0, 1000.0)]
    assert to_sorted_rows(similar_fraud_cases(spark, data_dir)) == expected[:frauds]


def test_nearest_neighbours_widens_search_on_unclustered_data_and_tiles_skewed_cell(
    spark,
):
    rng = np.random.default_rng(1)
    queries, cases = (
        dict(enumerate(rng.normal(size=(size, 20)))) for size in (300, 1500)
    )
    for points in (queries, cases):
        points.update(dict.fromkeys(range(len(points) // 3), np.zeros(20)))
    schema = "id bigint, numbers array<double>"
    dfs = (
        create_local_df(spark, points.items(), schema) for points in (queries, cases)
    )
    assert (
        verify_neighbours_and_get_recall(
            nearest_neighbours(*dfs, 3, tile_rows=25), queries, cases, 3
        )
        >= 0.95
    )
