"""Tests for streaming jobs. Each micro-batch is processed by a query restarted from its checkpoint."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from riskloom.functions.clock import HOUR, MICROS_PER_SECOND, ORIGIN_SECONDS, WEEK
from riskloom.models.linear import LinearModel
from riskloom.names import ID
from riskloom.sizing import BROADCAST_KEYS
from riskloom.sources import snapshots
from riskloom.sources.snapshots import SnapshotTable
from riskloom.sources.tables import create_local_df, read_table
from riskloom.streaming.bursts import StreamingBurstDetector
from riskloom.streaming.changes import ChangeLog, build_key_filter
from riskloom.streaming.identity_join import StreamingIdentityJoin
from riskloom.streaming.ingest import build_bronze_writer, read_csv_stream
from riskloom.streaming.monitor import StreamingMonitor, stream_score_monitor
from riskloom.streaming.replay import process_available_data
from riskloom.streaming.scoring import StreamingScorer
from tests.support import (
    timestamp_at,
    get_parquet_mtimes,
    get_physical_plan,
    to_sorted_rows,
    count_rows_written,
    settings,
)

PAYMENTS_SCHEMA = (
    f"{ID} bigint, card1 bigint, TransactionDT bigint, TransactionAmt double"
)
CAPTURES_SCHEMA = (
    f"{ID} bigint, captured_at timestamp, DeviceType string, DeviceKey string"
)
PREDICTIONS_SCHEMA = (
    f"{ID} bigint, fraud_probability double, run_id bigint, scored_at timestamp"
)


class ParquetStreamSource:
    def __init__(self, spark, path: Path, schema: str):
        path.mkdir()
        self._spark = spark
        self._path = str(path)
        self._schema = schema
        self.stream = spark.readStream.schema(schema).parquet(self._path)

    def add(self, *rows):
        create_local_df(self._spark, rows, self._schema).write.mode("append").parquet(
            self._path
        )


def crash_after_first_commit(monkeypatch, writer):
    """Fail a micro-batch after its first table commit but before Spark checkpoints it."""
    original_replace = SnapshotTable.replace

    def commit_and_crash(*args, **kwargs):
        original_replace(*args, **kwargs)
        raise OSError("lost the machine")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the"
    ):
        patch.setattr(SnapshotTable, "replace", commit_and_crash)
        process_available_data(writer)


def test_each_csv_file_is_ingested_once(spark, tmp_path, folder):
    landing_dir = tmp_path / "inbox"
    landing_dir.mkdir()
    stream_df = read_csv_stream(
        spark, str(landing_dir), StructType.fromDDL("id int, amount double")
    )
    for name, lines in {
        "a.csv": "1,?\n1,?\n",
        "b.csv": "\n2,2.5,surplus\n",
        "c.csv": "",
    }.items():
        (landing_dir / name).write_text(f"id,amount\n{lines}")
        process_available_data(build_bronze_writer(stream_df, folder, "payments"))
    bronze_df = read_table(spark, folder, "payments")
    stored_rows = [(*row, Path(path).name) for *row, path in to_sorted_rows(bronze_df)]
    assert stored_rows == [(1, None, "a.csv"), (1, None, "a.csv"), (2, 2.5, "b.csv")]


def test_csv_stream_nulls_malformed_numbers_and_timestamps(spark, tmp_path, folder):
    (tmp_path / "inbox").mkdir()
    # The malformed values are synthetic.
    lines = ["amount,at", "1d,12:30", "5f,2024", "Inf,", "1.0,2024-01-01 00:00:09"]
    (tmp_path / "inbox" / "a.csv").write_text("\n".join(lines))
    schema = StructType.fromDDL("amount double, at timestamp")
    process_available_data(
        build_bronze_writer(
            read_csv_stream(spark, str(tmp_path / "inbox"), schema), folder, "payments"
        )
    )
    stored_rows = to_sorted_rows(read_table(spark, folder, "payments"), "amount", "at")
    assert stored_rows == [(None, None)] * 3 + [(1.0, timestamp_at(9))]


def test_late_row_writes_few_rows_regardless_of_table_size(spark, tmp_path, folder):
    payments = ParquetStreamSource(spark, tmp_path / "payments", PAYMENTS_SCHEMA)
    captures = ParquetStreamSource(spark, tmp_path / "captures", CAPTURES_SCHEMA)
    identity_df = create_local_df(
        spark,
        [(n, timestamp_at(0), None, "kiosk") for n in range(5000)],
        CAPTURES_SCHEMA,
    )
    model = LinearModel(0.0, {"TransactionAmt": 1.0})

    def restart_queries():
        process_available_data(
            StreamingIdentityJoin(spark, f"{folder}/join").writer(
                payments.stream, captures.stream
            ),
            StreamingBurstDetector(spark, f"{folder}/bursts").writer(payments.stream),
            StreamingScorer(spark, f"{folder}/scores").writer(
                payments.stream, identity_df, model
            ),
        )

    payments.add(*((2 * n, n % 500, 400 * n, 1.0) for n in range(5000)))
    restart_queries()
    mtimes_before = get_parquet_mtimes(folder)
    payments.add((1, 0, 30, 1.0))
    captures.add((0, timestamp_at(0), None, "late"))
    restart_queries()
    rows_written = {
        job: count_rows_written(f"{folder}/{job}", mtimes_before)
        for job in ("join", "bursts", "scores")
    }
    assert rows_written == {"join": 5, "bursts": 3, "scores": 1}


@pytest.mark.parametrize("limit", [1, 10])
def test_key_filter_broadcasts_only_small_batches(spark, large_plans, limit):
    with settings(spark, {BROADCAST_KEYS.key: limit}):
        batch_df = create_local_df(spark, [(3,), (3,), (None,), (70,)], "id bigint")
        filtered_df = build_key_filter(batch_df, "id")(spark.range(100))
    assert to_sorted_rows(filtered_df) == [(3,), (70,)] and (
        "Broadcast" in get_physical_plan(filtered_df)
    ) == (limit == 10)


def test_compaction_purges_retracted_rows(spark, folder, monkeypatch):
    monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_PART", 2)
    change_log = ChangeLog(spark, folder, "id bigint, value bigint", "id", 10)
    for value in range(4):
        update_df = create_local_df(spark, [(1, value)], "id bigint, value bigint")
        change_log.revise(f"stream#{value}", change_log.read(), update_df)
    assert (
        to_sorted_rows(change_log.read()) == [(1, 3)]
        and change_log.entries.read().count() == 3
    )


def test_streaming_join_matches_regardless_of_arrival_order(
    spark, tmp_path, folder, monkeypatch
):
    payments = ParquetStreamSource(spark, tmp_path / "payments", PAYMENTS_SCHEMA)
    captures = ParquetStreamSource(spark, tmp_path / "captures", CAPTURES_SCHEMA)
    join = StreamingIdentityJoin(spark, folder, ids_per_part=2)
    writer = join.writer(payments.stream, captures.stream)
    payments.add((1, 7, 0, 1.0), (5, 7, 0, 1.0))
    captures.add(
        (2, timestamp_at(-HOUR), "mobile", "early"),
        (None, timestamp_at(0), "mobile", "keyless"),
    )
    process_available_data(writer)
    assert to_sorted_rows(join.table.read(), ID, "DeviceKey") == [(1, None), (5, None)]

    payments.add((2, 8, 0, 1.0), (1, 7, 0, 1.0))
    captures.add(
        *[(1, timestamp_at(HOUR), None, "late")] * 2,
        (5, timestamp_at(HOUR + 1), None, "too late"),
    )
    crash_after_first_commit(monkeypatch, writer)
    process_available_data(writer)
    assert to_sorted_rows(join.table.read(), ID, "lag_micros", "DeviceKey") == [
        (1, HOUR * MICROS_PER_SECOND, "late"),
        (2, -HOUR * MICROS_PER_SECOND, "early"),
        (5, None, None),
    ]


class TestStreamingScorer:
    @pytest.fixture
    def job(self, spark, tmp_path, folder):
        payments = ParquetStreamSource(spark, tmp_path / "payments", PAYMENTS_SCHEMA)
        identity_rows = [(1, timestamp_at(1), 50.0), (1, timestamp_at(2), -1.0)]
        identity_df = create_local_df(
            spark, identity_rows, f"{ID} bigint, captured_at timestamp, id_01 double"
        )
        scorer = StreamingScorer(spark, folder, ids_per_part=2)
        model = LinearModel(0.0, {"TransactionAmt": 1.0, "id_01": 1.0})
        return (
            payments,
            scorer.writer(payments.stream, identity_df, model),
            scorer.table,
        )

    def test_redelivery_and_crash_do_not_duplicate_scores(self, job, monkeypatch):
        payments, writer, table = job
        payments.add(*[(1, 7, 0, 1.0)] * 2)
        process_available_data(writer)
        payments.add((1, 7, 0, 1.0), (9, 7, 0, 1e6))
        crash_after_first_commit(monkeypatch, writer)
        process_available_data(writer)
        assert to_sorted_rows(table.read()) == [(1, 0.5, False), (9, 1.0, True)]

    def test_batch_violating_data_contract_is_not_published(self, job):
        payments, writer, table = job
        payments.add((1, 7, 0, 1.0), (None, 7, 0, 1.0))
        with pytest.raises(StreamingQueryException, match="Null TransactionID"):
            process_available_data(writer)
        assert table.read().isEmpty()


def test_late_prediction_updates_window_aggregates(
    spark, tmp_path, folder, monkeypatch
):
    predictions = ParquetStreamSource(
        spark, tmp_path / "predictions", PREDICTIONS_SCHEMA
    )
    monitor = StreamingMonitor(spark, folder)
    writer = monitor.writer(predictions.stream)
    predictions.add((1, 0.25, 1, timestamp_at(0)), (2, 0.5, 2, timestamp_at(9 * WEEK)))
    crash_after_first_commit(monkeypatch, writer)
    process_available_data(writer)
    predictions.add((None, 0.75, 1, timestamp_at(599)), (3, 2.0, 1, timestamp_at(1)))
    process_available_data(writer)
    assert monitor.table.read().count() == 6
    assert to_sorted_rows(monitor.table.read().filter("run_id = 1")) == [
        (1, ORIGIN_SECONDS + start, 3, 1, 1, 1, 0.5) for start in (-1200, -600, 0)
    ]


def test_late_payment_merges_bursts_across_week_boundary(
    spark, tmp_path, folder, monkeypatch
):
    payments = ParquetStreamSource(spark, tmp_path / "payments", PAYMENTS_SCHEMA)
    detector = StreamingBurstDetector(spark, folder)
    writer = detector.writer(payments.stream)
    offsets = [-700, -600, -600, 600, 601, 1201, 1802]
    payments.add(*((n, 7, WEEK + offset, 1.0) for n, offset in enumerate(offsets)))
    process_available_data(writer)
    assert to_sorted_rows(detector.bursts(), "transactions") == [(3,), (3,)]

    payments.add((9, 7, WEEK, 5.0), (0, 7, WEEK - 700, 1.0), (10, None, WEEK, 9.0))
    crash_after_first_commit(monkeypatch, writer)
    process_available_data(writer)
    payments.add((9, 7, WEEK, 5.0))
    process_available_data(writer)
    assert to_sorted_rows(detector.bursts()) == [(7, WEEK - 700, WEEK + 1201, 7, 5.0)]


def test_rerunning_completed_replay_is_idempotent(spark, odd_dir, folder):
    first_run_rows = to_sorted_rows(stream_score_monitor(spark, odd_dir, folder))
    assert (
        to_sorted_rows(stream_score_monitor(spark, odd_dir, folder)) == first_run_rows
    )
