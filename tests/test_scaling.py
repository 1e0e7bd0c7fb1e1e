"""Tests that broadcasts, tasks and shuffles stay bounded as tables grow. All data is synthetic."""

from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from riskloom import sizing
from riskloom.evaluation import calibration, metrics, thresholds
from riskloom.features import cards, categories
from riskloom.features.spec import FeatureSpec
from riskloom.incremental.card_profiles import card_profile_versions
from riskloom.incremental.labels import LabelTable
from riskloom.models import challengers
from riskloom.models.linear import LinearModel
from riskloom.models.retraining import DEFAULT_CUTOFF, build_retraining_set
from riskloom.names import CARD, ID, LABEL
from riskloom.operators import running
from riskloom.operators.joins import left_join
from riskloom.plans import recovery, release, silver, strict_join
from riskloom.plans.flow import LayerRun
from riskloom.sources.csv import read_csv
from riskloom.sources.delivery import dataset_path, export_delivery
from riskloom.sources.tables import (
    create_local_df,
    read_split,
    read_table,
    store,
    write_table,
)
from riskloom.statements import get_job_sql
from tests.support import (
    assert_same_rows,
    get_parquet_mtimes,
    make_payment,
    get_physical_plan,
    run_duckdb_query,
    to_sorted_rows,
    settings,
    write_inputs,
)


@pytest.fixture
def grown(spark):
    """Treat every table as too large to broadcast, even though Spark estimates it as tiny."""
    with settings(spark, {sizing.BROADCAST_BYTES.key: -1}):
        yield


def get_settings_for_task_count(num_tasks, *tables):
    """Return the settings that split these tables across ``num_tasks`` tasks."""
    return {
        sizing.TASK_BYTES.key: sum(map(sizing.input_bytes, tables)) // num_tasks + 1
    }


def has_broadcast_join_on_id(df):
    return "BroadcastHashJoin [TransactionID" in get_physical_plan(df)


def test_calibration_does_not_broadcast_labels(spark, odd_dir, grown):
    assert not has_broadcast_join_on_id(calibration.calibration_bins(spark, odd_dir))


def test_operating_points_do_not_broadcast_labels(spark, odd_dir, grown):
    assert not has_broadcast_join_on_id(thresholds.operating_points(spark, odd_dir))


def test_threshold_sweep_does_not_broadcast_labels(spark, odd_dir, grown):
    assert not has_broadcast_join_on_id(thresholds.threshold_sweep(spark, odd_dir))


def test_recalibration_does_not_broadcast_labels(spark, odd_dir, folder, grown):
    with patch.object(
        calibration, "materialize", wraps=calibration.materialize
    ) as materialize_spy:
        calibration.score_recalibration(spark, odd_dir, folder)
    assert not has_broadcast_join_on_id(*materialize_spy.call_args.args)


def test_quarantine_does_not_broadcast_known_ids(spark, odd_dir, grown):
    assert not has_broadcast_join_on_id(
        strict_join.find_unmatched_identity(*read_split(spark, odd_dir, "train"))
    )


@pytest.mark.parametrize(
    "join", [strict_join.strict_join, strict_join.with_latest_capture]
)
def test_strict_join_partition_count_scales_with_input_size(
    spark, odd_dir, grown, join
):
    tables = read_split(spark, odd_dir, "train")
    expected = join(*tables).toArrow()
    with settings(spark, get_settings_for_task_count(12, *tables)):
        joined_df = join(*tables)
        assert (
            not has_broadcast_join_on_id(joined_df)
            and joined_df.rdd.getNumPartitions() == 12
        )
        assert_same_rows(joined_df.toArrow(), expected)


def test_large_label_partition_is_written_by_multiple_tasks(spark, folder, large_plans):
    train_df = spark.range(3000).selectExpr(f"id AS {ID}", f"0 AS {LABEL}")
    labels = LabelTable(spark, folder)
    with settings(spark, {"spark.sql.shuffle.partitions": 24}):
        labels.add_transactions(train_df, train_df.limit(0))
    file_row_counts = [
        pq.read_metadata(path).num_rows for path in get_parquet_mtimes(folder)
    ]
    assert labels.table.parts() == [0]
    assert sum(file_row_counts) == 3000 and max(file_row_counts) < 1000


def test_retraining_partition_count_scales_with_input_size(spark, odd_dir, grown):
    tables = read_split(spark, odd_dir, "train")
    reports_df = read_table(spark, odd_dir, "fraud_reports")

    def build_retraining_df():
        df = left_join(*tables)
        return build_retraining_set(
            df, df, reports_df, FeatureSpec.of(df), DEFAULT_CUTOFF
        )

    expected = build_retraining_df().toArrow()
    with settings(spark, get_settings_for_task_count(12, *tables)):
        actual_df = build_retraining_df()
        assert (
            not has_broadcast_join_on_id(actual_df)
            and actual_df.rdd.getNumPartitions() >= 12
        )
        assert_same_rows(actual_df.toArrow(), expected)


@pytest.mark.parametrize(("listed", "joins"), [(3, 0), (2, 1), (0, 2)])
def test_only_high_cardinality_categories_are_encoded_by_join(
    spark, folder, grown, listed, joins
):
    rows = [
        (1, "x", "p"),
        (2, " X", "q"),
        (3, None, "q"),
        (4, "y", "q"),
        (5, "new", ""),
    ]
    df = create_local_df(spark, rows, "id int, a string, b string")
    columns = ["a", "b"]
    store(
        categories.fit_vocabulary(df.filter("id < 5"), columns), f"{folder}/vocabulary"
    )
    with patch.object(categories, "LISTED_VALUES", listed):
        encoded_df = challengers.with_category_codes(df, folder, columns)
    assert get_physical_plan(encoded_df).count("Join") == joins
    expected = [(1, 0, 1), (2, 0, 0), (3, 1, 0), (4, 2, 0), (5, 3, 2)]
    assert to_sorted_rows(encoded_df, "id", "a_code", "b_code") == expected


@pytest.mark.parametrize("features", [cards.velocity, cards.history])
def test_cards_that_fit_in_one_task_are_shuffled_once(
    spark, odd_dir, large_plans, features
):
    tables = [
        read_table(spark, odd_dir, f"{split}_transaction")
        for split in ("train", "test")
    ]
    with settings(spark, {sizing.TASK_ROWS.key: 1}):
        sliced_result = features(*tables).toArrow()
    with settings(spark, {sizing.TASK_ROWS.key: sizing.TASK_ROWS.default}):
        unsliced_df = features(*tables)
    assert (
        get_physical_plan(unsliced_df).count(f"Exchange hashpartitioning({CARD}") == 1
    )
    assert_same_rows(unsliced_df.toArrow(), sliced_result)


def test_reconcile_counts_ids_exactly_without_count_distinct(spark, folder):
    ids = [*range(-130, 130), 63, 63, None, None, -(2**63), 2**63 - 1]
    table = write_table(create_local_df(spark, zip(ids), f"{ID} bigint"), folder)
    counts_df = recovery.reconcile(spark, [LayerRun("bronze", 1, 0.0, [table])])
    assert "count(distinct" not in get_physical_plan(counts_df)
    assert to_sorted_rows(counts_df, "row_count", "distinct_ids") == [(266, 262)]


def test_metrics_do_not_broadcast_labels(spark, odd_dir, folder, grown):
    with patch.object(metrics, "store", wraps=store) as store_spy:
        metrics.model_metrics(spark, odd_dir, folder)
    assert not has_broadcast_join_on_id(store_spy.call_args.args[0])
    assert not has_broadcast_join_on_id(metrics.segment_metrics(spark, odd_dir))


def test_card_profiles_slice_only_hot_keys(spark, tmp_path, folder, large_plans):
    rows = [
        make_payment(n, n, card1=max(n // 2, 15), addr1=float(n % 3)) for n in range(50)
    ]
    data_dir = write_inputs(tmp_path / "payments", train_transaction=rows)
    with patch.object(
        running, "materialize", wraps=running.materialize
    ) as materialize_spy:
        versions = card_profile_versions(spark, data_dir, folder).toArrow()
    assert {
        row
        for call in materialize_spy.call_args_list
        for row in to_sorted_rows(*call.args, CARD)
    } == {(15,)}
    assert_same_rows(
        versions, run_duckdb_query(data_dir, get_job_sql(card_profile_versions))
    )


def test_silver_sort_task_count_scales_with_input_size(spark, odd_dir, folder, grown):
    with settings(
        spark, get_settings_for_task_count(12, *read_split(spark, odd_dir, "train"))
    ):
        train_table, _ = silver.join_and_clean(spark, odd_dir, folder)
    assert len(get_parquet_mtimes(train_table.path)) == 12


def test_exported_delivery_is_compressed(spark):
    df = spark.range(0, 2000, 1, 2).selectExpr("id", "repeat('note ', 20) AS text")
    path = dataset_path(export_delivery(spark, {"notes": df}), "notes")
    exported_df = read_csv(spark, path, multi_line=True)
    assert sizing.input_bytes(exported_df) < 2000 * 100 / 2
    assert to_sorted_rows(exported_df) == to_sorted_rows(df)


def test_release_gate_evaluates_both_models_in_one_scan(spark, large_plans):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    df = spark.range(8).mapInArrow(count_rows, "id bigint")
    models = [LinearModel(0.0, {"id": weight}) for weight in (1.0, -1.0)]
    assert release.compute_model_aucs(df, col("id") % 2, models) == [10 / 16, 6 / 16]
    assert rows_read.value == 8
