"""Tests that every deterministic job returns the same rows as its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from riskloom.catalog import JOBS
from riskloom.errors import LayerError, TrainingError
from riskloom.statements import get_job_sql
from tests.odd_inputs import generate_edge_case_tables
from tests.support import (
    LARGE_INPUT_SETTINGS,
    assert_same_rows,
    get_physical_plan,
    run_duckdb_query,
    get_sample_dir,
    settings,
    write_inputs,
)

JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_job_sql(job)]
# These jobs emit a row per column or feature even on empty input; their SQL gets the names from the data.
PROFILE_SIZES = {
    "silver_median_fill": 84,
    "zero_fill_profile": 110,
    "missing_pattern_groups": 105 + 43 + 104 + 43,
    "feature_correlations": 110 * 109 // 2,
    "feature_label_auc": 110,
    "feature_drift_psi": 110,
    "category_drift": 32,
    "feature_ablation": 10,
}
DATA_INDEPENDENT_SQL_JOBS = sorted(
    set(JOBS_WITH_SQL) - {*PROFILE_SIZES, "resume_after_stop"}
)
UNSCALABLE_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.fixture(scope="class")
def results(request, spark, data_dir):
    """Run the jobs for the class's selected tests concurrently, since each job is small."""

    def run_job(name):
        result_df = JOBS[name](spark, data_dir)
        arrow_table = result_df.toArrow()
        assert not any(
            join in get_physical_plan(result_df) for join in UNSCALABLE_JOINS
        )
        return arrow_table

    tests = [test for test in request.session.items if test.cls is request.cls]
    job_names = [test.callspec.params["name"] for test in tests]
    with settings(spark, request.cls.session_settings), ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_job, name) for name in job_names}


def assert_matches_sql(results, name, data_dir):
    assert_same_rows(
        results[name].result(), run_duckdb_query(data_dir, get_job_sql(JOBS[name]))
    )


class TestSampleTables:
    session_settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls):
        return get_sample_dir("sf0.001")

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result_matches_sql(self, results, data_dir, name):
        assert_matches_sql(results, name, data_dir)


class TestEdgeCasesWithLargeInputPlans:
    session_settings = LARGE_INPUT_SETTINGS

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, odd_dir):
        return odd_dir

    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_result_matches_sql(self, results, data_dir, name):
        assert_matches_sql(results, name, data_dir)


class TestEmptyTables:
    session_settings = {}

    @pytest.fixture(scope="class")
    @classmethod
    def data_dir(cls, tmp_path_factory):
        """Write inputs with scoring runs, saved models and CSV headers, but no payments."""
        tables = generate_edge_case_tables()
        return write_inputs(
            tmp_path_factory.mktemp("empty"),
            scoring_runs=tables["scoring_runs"],
            saved_models=tables["saved_models"],
            csv_lines=[line for line in tables["csv_lines"] if line["line_no"] == 1],
        )

    @pytest.mark.parametrize("name", DATA_INDEPENDENT_SQL_JOBS)
    def test_result_matches_sql(self, results, data_dir, name):
        assert_matches_sql(results, name, data_dir)

    @pytest.mark.parametrize("name", PROFILE_SIZES)
    def test_profile_lists_every_column(self, results, name):
        profile = results[name].result()
        count_columns = [
            column for column in profile.columns if column.type == pa.int64()
        ]
        assert profile.num_rows == PROFILE_SIZES[name]
        assert all(set(column.to_pylist()) == {0} for column in count_columns)

    @pytest.mark.parametrize(
        "name", ["end_to_end_scoring", "model_odds_ratios", "anomaly_scoring"]
    )
    def test_training_raises_on_empty_input(self, results, name):
        with pytest.raises((LayerError, TrainingError), match="There is no"):
            results[name].result()
