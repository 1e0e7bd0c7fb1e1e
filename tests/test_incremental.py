"""Tests for incremental tables: load order, replays, restarts and partition rewrites."""

import pytest

from riskloom.functions.clock import DAY
from riskloom.incremental.backfill import score_backfill, get_score_history_table
from riskloom.incremental.current_scores import CurrentScores, scored_upsert
from riskloom.incremental.labels import LabelTable
from riskloom.incremental.silver_refresh import (
    IncrementalSilver,
    silver_incremental_refresh,
)
from riskloom.names import ID
from riskloom.sources.tables import create_local_df, read_table
from tests.support import (
    NAN,
    assert_same_rows,
    timestamp_at,
    make_capture,
    get_parquet_mtimes,
    make_payment,
    to_sorted_rows,
    write_inputs,
)

PREDICTIONS_SCHEMA = f"{ID} bigint, fraud_probability double, run_id bigint"
REPORTS_SCHEMA = f"report_id bigint, {ID} bigint, verdict string, reported_at timestamp"
PAYMENTS_SCHEMA = f"{ID} bigint, TransactionDT bigint, posted_at timestamp"
CAPTURES_SCHEMA = f"{ID} bigint, id_01 double, captured_at timestamp"


@pytest.mark.parametrize("order", [(1, 2, 2), (2, 1, 2)])
def test_upsert_keeps_latest_run_regardless_of_merge_order(spark, folder, order):
    runs = {
        1: [(1, 0.9, 1), (2, 0.2, 1), (None, 0.5, 1)],
        2: [(1, 0.1, 2), (1, 0.3, 2), (2, 1.5, 2), (30, 1.0, 2)],
    }
    scores = CurrentScores(spark, folder, ids_per_part=10)
    for step, run_id in enumerate(order):
        scores.merge(
            f"step {step}", create_local_df(spark, runs[run_id], PREDICTIONS_SCHEMA)
        )
    assert to_sorted_rows(scores.table.read()) == [
        (1, 0.3, 2, 1),
        (2, 0.2, 1, 1),
        (30, 1.0, 2, 2),
    ]
    quarantined = to_sorted_rows(scores.quarantine(), ID, "reason")
    assert quarantined == [(None, "null_id"), (2, "invalid_probability")]


def test_late_arriving_older_report_does_not_change_labels(spark, folder):
    train_df = create_local_df(
        spark, [(1, 1), (1, 1), (2, 0)], f"{ID} bigint, isFraud int"
    )
    test_df = create_local_df(spark, [(30,)], f"{ID} bigint")
    newer_reports = [
        (5, 1, "cleared", timestamp_at(20)),
        (6, 30, " Fraud", timestamp_at(20)),
        (7, 99, "fraud", timestamp_at(20)),
    ]
    older_reports = [
        (9, 1, "fraud", timestamp_at(10)),
        (4, 30, "cleared", timestamp_at(20)),
        (8, 2, "pending", timestamp_at(30)),
    ]
    labels = LabelTable(spark, folder, ids_per_part=10)
    for reports in (newer_reports, older_reports, older_reports):
        labels.add_transactions(train_df, test_df)
        labels.merge_reports(create_local_df(spark, reports, REPORTS_SCHEMA))
        assert to_sorted_rows(labels.current()) == [
            ("test", 30, 1, 6, False),
            ("train", 1, 0, 5, True),
            ("train", 2, 0, None, False),
        ]


def test_silver_applies_late_rows_and_rewrites_only_affected_partitions(spark, folder):
    def load_batch(payments, captures):
        """Load a batch with a new ``IncrementalSilver`` instance to simulate a restart."""
        dfs = create_local_df(spark, payments, PAYMENTS_SCHEMA), create_local_df(
            spark, captures, CAPTURES_SCHEMA
        )
        silver = IncrementalSilver(spark, folder, *(df.schema for df in dfs))
        silver.land(*dfs)
        silver.refresh()
        return silver.table

    january_batch = [(1, 0, timestamp_at(0)), (2, 8 * DAY, timestamp_at(8 * DAY))], [
        (3, 3.0, timestamp_at(DAY)),
        (2, NAN, timestamp_at(9 * DAY)),
    ]
    table = load_batch(*january_batch)
    assert to_sorted_rows(table.read(), ID, "id_01") == [(1, 0), (2, 0)]
    second_week_files = table.read([1]).inputFiles()

    table = load_batch(
        [(3, 40 * DAY, timestamp_at(40 * DAY))],
        [(1, 1.0, timestamp_at(40 * DAY)), (1, 1.5, timestamp_at(41 * DAY))],
    )
    expected = [(1, 1.0), (1, 1.5), (2, 0), (3, 3.0)]
    assert to_sorted_rows(table.read(), ID, "id_01") == expected
    assert table.read([1]).inputFiles() == second_week_files

    table = load_batch(*january_batch)
    assert table.read([1]).inputFiles() == second_week_files
    assert to_sorted_rows(table.read(), ID, "id_01") == expected

    table = load_batch(
        [*january_batch[0], (4, DAY, timestamp_at(DAY))], january_batch[1]
    )
    assert to_sorted_rows(table.read(), ID, "id_01") == [*expected, (4, 0)]
    assert [name.partition("#")[0] for name in table.loads()] == ["2024-01", "2024-02"]


def run_incremental_and_verify(spark, job, tmp_path, first_inputs, second_inputs):
    """Run two loads, check that the result matches a full rebuild and is idempotent, and return it."""
    output_dir = str(tmp_path / "output")
    data_dir = write_inputs(tmp_path / "second", **second_inputs)
    job(spark, write_inputs(tmp_path / "first", **first_inputs), output_dir)
    rows = to_sorted_rows(job(spark, data_dir, output_dir))
    mtimes_before = get_parquet_mtimes(output_dir)
    assert rows == to_sorted_rows(job(spark, data_dir))
    assert (
        rows == to_sorted_rows(job(spark, data_dir, output_dir))
        and get_parquet_mtimes(output_dir) == mtimes_before
    )
    return rows


def make_prediction_rows(*ids):
    return [
        {ID: key, "fraud_probability": 0.9, "run_id": 1, "scored_at": timestamp_at(0)}
        for key in ids
    ]


def test_run_with_new_rows_is_merged_again(spark, tmp_path):
    inputs = (
        {"past_predictions": rows}
        for rows in (make_prediction_rows(1), make_prediction_rows(1, 2))
    )
    assert run_incremental_and_verify(spark, scored_upsert, tmp_path, *inputs) == [
        (1, 0.9, 1, 1),
        (2, 0.9, 1, 1),
    ]
    for name in ("output", "unused"):
        assert CurrentScores(spark, str(tmp_path / name)).quarantine().isEmpty()


def test_run_with_new_rows_is_copied_and_its_payments_are_not_backfilled(
    spark, tmp_path
):
    model = {"model_id": 1, "saved_at": timestamp_at(0), "intercept": 0.0, "terms": []}
    base_inputs = {
        "train_transaction": [make_payment(key) for key in (1, 2, 3)],
        "saved_models": [model],
    }
    inputs = (
        base_inputs | {"past_predictions": rows}
        for rows in (make_prediction_rows(1), make_prediction_rows(1, 1, 2))
    )
    assert run_incremental_and_verify(spark, score_backfill, tmp_path, *inputs) == [
        (3, 1, 0.5)
    ]
    copied_df = (
        get_score_history_table(spark, str(tmp_path / "output"))
        .read()
        .filter("run_id = 1")
    )
    assert to_sorted_rows(copied_df, ID, "fraud_probability") == [
        (1, 0.9),
        (1, 0.9),
        (2, 0.9),
    ]


def test_changed_month_with_same_row_count_is_reprocessed(spark, tmp_path):
    def make_month_inputs(amount, day, captured_id):
        payments = [make_payment(1, TransactionAmt=amount), make_payment(2, day * DAY)]
        return {
            "train_transaction": payments,
            "train_identity": [make_capture(captured_id)],
        }

    totals = run_incremental_and_verify(
        spark,
        silver_incremental_refresh,
        tmp_path,
        make_month_inputs(1, 8, 1),
        make_month_inputs(99, 20, 2),
    )
    assert totals == [(0, 1, 0, 0, 99, "2024-01"), (20, 1, 1, 0, 0, "2024-01")]


def test_backfill_preserves_existing_scores_and_is_idempotent(spark, odd_dir, folder):
    backfilled_rows = to_sorted_rows(score_backfill(spark, odd_dir, folder))
    assert (
        backfilled_rows
        and to_sorted_rows(score_backfill(spark, odd_dir, folder)) == backfilled_rows
    )
    existing_df = read_table(spark, odd_dir, "past_predictions")
    preserved_df = (
        get_score_history_table(spark, folder)
        .read()
        .filter("model_id IS NULL")
        .select(existing_df.columns)
    )
    assert_same_rows(preserved_df.toArrow(), existing_df.toArrow())
