"""Tests that compare sketch estimates and PCA results with exact reference computations."""

from collections import Counter

import numpy as np
import pytest
from riskloom.features.signals import SIGNAL_COLUMNS, Projection, signal_components
from riskloom.names import DATASETS, ID
from riskloom.profiling import sketches
from riskloom.sources.tables import read_table
from tests.support import run_duckdb_query, to_sorted_rows, get_sample_dir

JOINED_TRAIN_FROM_CLAUSE = (
    f"FROM train_transaction LEFT JOIN train_identity USING ({ID})"
)


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir):
    return odd_dir if request.param == "odd" else get_sample_dir("sf0.1")


def test_approx_quantiles_are_within_rank_error_tolerance(spark, data_dir):
    joined = run_duckdb_query(data_dir, JOINED_TRAIN_FROM_CLAUSE)
    estimates = sketches.approx_feature_quantiles(spark, data_dir).toPandas()
    assert len(estimates) == 110 * len(sketches.PERCENTS)
    for feature, rows in estimates.sort_values("pct").groupby("feature"):
        values = np.sort(joined[feature].to_pandas().dropna())
        assert (rows.value_count == len(values)).all()
        if not len(values):
            assert rows.estimate.isna().all()
            continue
        below, at_or_below = (
            np.searchsorted(values, rows.estimate, side) for side in ("left", "right")
        )
        target_rank = len(values) * rows.pct / 100
        tolerance = len(values) / 1000 + 1
        assert (
            (below < at_or_below)
            & (below + 1 - tolerance <= target_rank)
            & (target_rank <= at_or_below + tolerance)
        ).all()
        assert rows.estimate.is_monotonic_increasing


def test_approx_cardinalities_are_within_five_percent(spark, data_dir):
    estimates = to_sorted_rows(sketches.approx_column_cardinality(spark, data_dir))
    counts_sql = "SELECT [count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM "
    exact_counts = {
        table: run_duckdb_query(data_dir, counts_sql + table).to_pylist()[0]
        for table in DATASETS
    }
    assert len(estimates) == sum(map(len, exact_counts.values()))
    for table, column, non_null, estimate in estimates:
        exact_non_null, exact_distinct = exact_counts[table][column]
        assert non_null == exact_non_null and (estimate == 0) == (exact_non_null == 0)
        assert abs(estimate - exact_distinct) <= max(2, 0.05 * exact_distinct)


def test_heavy_keys_include_all_above_one_percent_and_none_below_half_percent(
    spark, data_dir
):
    heavy_keys = sketches.approx_heavy_keys(spark, data_dir).toPandas()
    sources = {
        "card1": "transaction",
        "P_emaildomain": "transaction",
        "DeviceKey": "identity",
    }
    for column, source in sources.items():
        values = run_duckdb_query(
            data_dir, f"SELECT {column}::VARCHAR FROM train_{source}"
        )[0].drop_null()
        counts, total = Counter(values.to_pylist()), len(values)
        rows = heavy_keys[heavy_keys.column_name == column]
        exact_counts = rows.key_value.map(counts)
        assert set(rows.key_value) >= {
            key for key, n in counts.items() if n >= total / 100
        }
        assert (exact_counts >= total / 200).all() and (rows.total == total).all()
        assert (abs(rows.estimated_rows - exact_counts) <= total / 400).all()


def test_components_are_the_leading_eigenvectors(spark, odd_dir, folder):
    signals_sql = f"SELECT DISTINCT {ID}, {', '.join(SIGNAL_COLUMNS)} FROM train_transaction ORDER BY 1"
    signals = run_duckdb_query(odd_dir, signals_sql).to_pandas().set_index(ID).fillna(0)
    standardised = ((signals - signals.mean()) / signals.std()).fillna(0).to_numpy()
    eigenvalues = np.linalg.eigvalsh(np.cov(standardised.T))[::-1][:10]

    _, variances, variance_ratios, loadings = zip(
        *to_sorted_rows(signal_components(spark, odd_dir, folder))
    )
    axes = np.array(loadings)
    np.testing.assert_allclose(variances, eigenvalues)
    np.testing.assert_allclose(
        variance_ratios, eigenvalues / (signals.nunique() > 1).sum()
    )
    np.testing.assert_allclose(axes @ axes.T, np.eye(10), atol=1e-12)
    component_scores = np.array(
        to_sorted_rows(read_table(spark, folder, "components"))
    )[:, 1:]
    np.testing.assert_allclose(component_scores, standardised @ axes.T, atol=1e-8)
    np.testing.assert_allclose(component_scores.var(axis=0, ddof=1), variances)
    assert Projection.load(spark, folder).loadings == list(loadings)
