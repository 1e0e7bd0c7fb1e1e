import os
import shutil
from datetime import date
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import assert_true, col, lit
from pyspark.sql.types import StructType

from riskloom.errors import ConfigurationError, MissingInputError, SizeLimitError
from riskloom.names import DATASETS
from riskloom.sizing import COLLECT_ROWS, collect_bounded, input_bytes
from riskloom.sources import delivery, files, snapshots
from riskloom.sources.csv import INFERENCE_SAMPLE_ROWS, read_csv
from riskloom.sources.schemas import DECLARED_SCHEMAS
from riskloom.sources.snapshots import SnapshotTable, estimate_id_range_width
from riskloom.sources.tables import (
    create_local_df,
    read_parquet,
    read_table,
    store,
    write_table,
)
from riskloom.sources.workspace import CHECKPOINT_DIR, materialize, get_shared_root
from tests.support import (
    timestamp_at,
    get_parquet_mtimes,
    create_input_df,
    to_sorted_rows,
    get_sample_dir,
    settings,
)


@pytest.fixture
def csv_file(tmp_path):
    def write(*lines):
        (tmp_path / "input.csv").write_text("\n".join(lines) + "\n")
        return str(tmp_path / "input.csv")

    return write


def test_csv_infers_narrowest_compatible_type(spark, csv_file):
    path = csv_file(
        "a,b,c,d,e,f,g,h,i",
        "007,5000000000,NaN,true,T,2024-01-02,2024-01-01 00:01:00,,99999999999999999999",
        "-1,1,2,FALSE,F,2024-01-03,2024-01-01 00:02:00,,1",
    )
    df = read_csv(spark, path)
    expected_types = "int bigint double boolean string date timestamp string double"
    assert [data_type for _, data_type in df.dtypes] == expected_types.split()
    assert to_sorted_rows(df, "a", "f", "g")[1] == (
        7,
        date(2024, 1, 2),
        timestamp_at(60),
    )


def test_csv_keeps_malformed_numbers_and_timestamps_as_strings(spark, csv_file):
    # The malformed values are synthetic.
    values = (
        "1d",
        "5f",
        "Inf",
        "12:30",
        "0x1p3",
        " 7",
        "1e999",
        "2024-02-30",
        "2024-03",
    )
    header = ",".join(f"c{i}" for i in range(len(values)))
    assert to_sorted_rows(read_csv(spark, csv_file(header, ",".join(values)))) == [
        values
    ]


def test_csv_widens_only_within_numeric_or_datetime_types(spark, csv_file):
    path = csv_file(
        "a,b,c,d",
        "2147483647,1,2024-01-01,2024",
        "2147483648,true,2024-01-01T01:00:01+01:00,2024-01-01",
    )
    assert to_sorted_rows(read_csv(spark, path)) == [
        (2147483647, "1", timestamp_at(0), "2024"),
        (2147483648, "true", timestamp_at(1), "2024-01-01"),
    ]


def test_csv_widens_column_for_single_value_after_sample(spark, csv_file):
    # The malformed values are synthetic.
    columns = [
        ("1", "2147483648", "bigint"),
        ("1", "+2147483647", "int"),
        ("1", '"1,2"', "string"),
        ("5000000000", "9223372036854775808", "double"),
        ("1.5", "1e999", "string"),
        ("", "true", "boolean"),
        ("2024-01-01", "2024-02-30", "string"),
    ]
    sample_row, late_values, expected = zip(*columns)
    late_rows = [
        [*sample_row[:i], value, *sample_row[i + 1 :]]
        for i, value in enumerate(late_values)
    ]
    path = csv_file(
        *map(",".join, ["abcdefg", *[sample_row] * INFERENCE_SAMPLE_ROWS, *late_rows])
    )
    assert tuple(data_type for _, data_type in read_csv(spark, path).dtypes) == expected


def test_csv_pads_short_rows_truncates_long_rows_and_preserves_text(spark, csv_file):
    path = csv_file("id,text", "1", "", '2," a, ""b"" ",surplus', '2," a, ""b"" "')
    assert to_sorted_rows(read_csv(spark, path)) == [
        (1, None),
        (2, ' a, "b" '),
        (2, ' a, "b" '),
    ]


def test_csv_adds_index_suffix_to_duplicate_column_names(spark, csv_file):
    assert read_csv(spark, csv_file("a,a,B,b")).columns == ["a0", "a1", "B2", "b3"]


def test_csv_with_schema_nulls_only_invalid_fields(spark, csv_file):
    # The malformed values are synthetic.
    lines = "1.5,2e1,2024-01-01 00:00:05", "+7,?,2024-02-30 00:00:00", "8,1d,12:30"
    path = csv_file("n,x,at", *lines)
    schema = StructType.fromDDL("n int, x double, at timestamp")
    assert to_sorted_rows(read_csv(spark, path, schema)) == [
        (None, 20.0, timestamp_at(5)),
        (7, None, None),
        (8, None, None),
    ]


def test_csv_with_schema_rejects_mismatched_header(spark, csv_file):
    swapped_df = read_csv(
        spark, csv_file("b,a", "1,2"), StructType.fromDDL("a int, b int")
    )
    with pytest.raises(Exception, match="input.csv"):
        swapped_df.collect()


@pytest.mark.parametrize("read", [read_csv, read_parquet, files.read_json])
def test_missing_input_error_includes_path(spark, folder, read):
    with pytest.raises(MissingInputError, match=folder):
        read(spark, folder)


@pytest.mark.parametrize("dataset", DATASETS)
def test_declared_schemas_match_sample_tables(spark, dataset):
    assert (
        read_table(spark, get_sample_dir("sf0.001"), dataset).schema
        == DECLARED_SCHEMAS[dataset]
    )


def test_write_table_overwrites_and_reports_size(spark, folder):
    write_table(spark.range(10), folder)
    table_info = write_table(spark.range(3).withColumn("more", lit(1)), folder)
    assert (table_info.rows, table_info.columns) == (3, 2)
    assert to_sorted_rows(read_parquet(spark, folder)) == [(0, 1), (1, 1), (2, 1)]


def test_store_rejects_overwriting_its_source_table(spark, folder):
    stored_df = store(spark.range(3), folder)
    with pytest.raises(ConfigurationError, match="would destroy"):
        store(stored_df.filter("id > 0"), folder)
    assert stored_df.count() == 3


def test_large_archived_file_is_restored_in_chunks_with_headers(spark, monkeypatch):
    monkeypatch.setattr(delivery, "LINES_PER_PIECE", 4)
    lines = [
        {"file_id": 1, "line_no": line_no, "dataset": "numbers", "line": line}
        for line_no, line in enumerate(["n", *map(str, range(10))], start=1)
    ]
    raw_dir = delivery.restore_delivery(
        create_input_df(spark, "csv_lines", reversed(lines))
    )
    restored_df = read_csv(
        spark, delivery.dataset_path(raw_dir, "numbers", delivery.RESTORED)
    )
    assert len(restored_df.inputFiles()) == 3
    assert to_sorted_rows(restored_df, "n") == [(n,) for n in range(10)]


def test_exported_table_round_trips(spark):
    rows = [
        (1, ' two\nlines, "quoted" \\', timestamp_at(0.000001), 1e-7),
        (2, "é", timestamp_at(9), None),
    ]
    df = create_local_df(spark, rows, "id int, text string, at timestamp, x double")
    path = delivery.dataset_path(
        delivery.export_delivery(spark, {"notes": df}), "notes"
    )
    assert to_sorted_rows(read_csv(spark, path, multi_line=True)) == rows


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    df = materialize(spark.range(5))
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    paths = [urlparse(uri).path for uri in df.inputFiles()]
    assert all(path.startswith(urlparse(shared_dir).path) for path in paths)
    assert input_bytes(df) == sum(map(os.path.getsize, paths))


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match=CHECKPOINT_DIR):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with settings(spark, {COLLECT_ROWS.key: 2}):
        assert len(collect_bounded(spark.range(2), "ids")) == 2
        with pytest.raises(
            SizeLimitError, match=f"at most 2 ids; raise {COLLECT_ROWS.key}"
        ):
            collect_bounded(spark.range(3), "ids")


class TestSnapshotTable:
    @pytest.fixture
    def table(self, spark, folder):
        table = SnapshotTable(spark, folder, "id bigint", "id", width=10)
        table.append("first", spark.range(20))
        return table

    def test_replace_overwrites_only_given_partitions(self, spark, table):
        original_files = table.read([0]).inputFiles()
        table.replace("second", spark.range(15, 16), parts=[1])
        assert to_sorted_rows(table.read()) == [(n,) for n in [*range(10), 15]]
        assert table.read([0]).inputFiles() == original_files

    def test_existing_table_keeps_original_range_width(self, spark, table):
        assert SnapshotTable(spark, table.path, table.schema, "id", width=3).width == 10

    def test_small_table_with_sparse_ids_has_few_partitions(self, spark, folder):
        df = spark.range(-(2**62), 2**62, 2**55).toDF("TransactionID")
        table = SnapshotTable(
            spark, folder, df.schema, "TransactionID", estimate_id_range_width(df)
        )
        assert table.parts_of(df) == [-1, 0]

    def test_outlier_ids_do_not_skew_partitions(self, spark, folder, monkeypatch):
        monkeypatch.setattr(snapshots, "ROWS_PER_PART", 1000)
        outliers_df = create_local_df(spark, [(0,), (2**62,)], "TransactionID bigint")
        df = outliers_df.union(spark.range(5 * 10**9, 5 * 10**9 + 60_000, 3))
        table = SnapshotTable(
            spark, folder, df.schema, "TransactionID", estimate_id_range_width(df)
        )
        partition_sizes = [size for _, size in df.groupBy(table.part).count().collect()]
        assert max(partition_sizes) < 1100 and len(partition_sizes) < 25

    def test_replayed_load_is_noop(self, spark, table):
        mtimes_before = get_parquet_mtimes(table.path)
        table.append("first", spark.range(20))
        assert (table.loads(), get_parquet_mtimes(table.path)) == (
            ["first"],
            mtimes_before,
        )

    def test_failed_load_leaves_table_unchanged(self, spark, table):
        failing_df = spark.range(20).filter(assert_true(col("id") < 15).isNull())
        with pytest.raises(Exception, match="is not true"):
            table.replace("second", failing_df, parts=[0, 1])
        assert (table.loads(), table.read().count()) == (["first"], 20)

    def test_streaming_appends_keep_files_and_load_history_bounded(
        self, spark, table, monkeypatch
    ):
        monkeypatch.setattr(snapshots, "MAX_FOLDERS_PER_PART", 2)
        for batch_id in range(4):
            table.append(f"stream#{batch_id}", spark.range(1))
        for path in table.superseded_paths():
            remove = shutil.rmtree if os.path.isdir(path) else os.remove
            remove(path)
        assert table.loads() == ["first", "stream#3"]
        assert to_sorted_rows(table.read()) == [(n,) for n in [0] * 4 + list(range(20))]
        assert len(get_parquet_mtimes(table.path)) == 2
