"""Tests for the five pipeline layers: individually, end to end, and through the CLI."""

import json
import shutil
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from riskloom.catalog import JOBS
from riskloom.cli import main
from riskloom.errors import ContractError, LayerError, MissingInputError, SchemaError
from riskloom.features.spec import FeatureSpec
from riskloom.names import DATASETS, ID
from riskloom.plans import bronze, final, gold, scoring, vectors
from riskloom.plans.flow import LAYERS, MedallionPipeline, Folders
from riskloom.plans.silver import fill_missing_numeric
from riskloom.sources.tables import create_local_df, read_parquet, read_table, store
from tests.support import (
    NAN,
    timestamp_at,
    get_parquet_mtimes,
    to_sorted_rows,
    get_sample_dir,
    settings,
    write_inputs,
)

# Three groups of eight payments (no flag, ``risky``, ``id_01``) with 2, 6 and 4 fraud cases.
FRAUD_IDS = {0, 1, *range(8, 14), *range(16, 20)}
INPUT_CSV_LINES = {
    "train_transaction": [
        "TransactionID,isFraud,risky,note",
        *(
            f"{n},{int(n in FRAUD_IDS)},{1 if 8 <= n < 16 else ''},text"
            for n in range(24)
        ),
    ],
    "train_identity": ["TransactionID,id_01", *(f"{n},1.0" for n in range(16, 24))],
    "test_transaction": [
        "TransactionID,extra,risky",
        "101,5,false",
        "102,5,true",
        "103,5,",
    ],
    "test_identity": ["TransactionID,id_01", "103,1", "103,n/a", ",1"],
}
# With one free parameter per group, each fitted probability equals the group's fraud rate.
EXPECTED_SCORES = [(101, 0.25), (102, 0.75), (103, 0.25), (103, 0.5)]


def write_input_csvs(root) -> Folders:
    folders = Folders.under(str(root))
    Path(folders.raw).mkdir(parents=True)
    for dataset, lines in INPUT_CSV_LINES.items():
        Path(folders.raw, f"{dataset}.csv").write_text("\n".join(lines))
    return folders


def read_published_scores(spark, folders):
    scores_df = read_parquet(spark, final.published_path(folders.final))
    return [
        (key, round(probability, 4)) for key, probability in to_sorted_rows(scores_df)
    ]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    pipeline = MedallionPipeline(
        spark, write_input_csvs(tmp_path_factory.mktemp("flow"))
    )
    pipeline.run()
    return pipeline


def test_malformed_numbers_stay_strings_and_are_excluded_from_features(spark, tmp_path):
    # The malformed values are synthetic.
    payments = ["TransactionID,isFraud,a,b,c,d,amount", "1,0,1d,5f,Inf,12:30,2.5"]
    lines = [
        {"file_id": file_id, "line_no": line_no, "dataset": dataset, "line": line}
        for file_id, dataset in enumerate(DATASETS)
        for line_no, line in enumerate(
            payments if "transaction" in dataset else [ID, "1"], start=1
        )
    ]
    data_dir = write_inputs(tmp_path / "input", csv_lines=lines)
    types = dict(
        to_sorted_rows(
            bronze.bronze_ingest(spark, data_dir), "column_name", "data_type"
        )
    )
    assert [types[name] for name in (*"abcd", "amount")] == ["string"] * 4 + ["double"]
    assert (
        to_sorted_rows(vectors.raw_to_feature_vectors(spark, data_dir), "features")
        == [([2.5],)] * 2
    )


def test_schema_alignment_does_not_read_training_rows(spark, tmp_path, large_plans):
    rows = [{ID: key} for key in range(50)]
    data_dir = write_inputs(tmp_path / "input", **dict.fromkeys(DATASETS, rows))
    for path in Path(data_dir).glob("train_*"):
        with path.open("r+b") as file:
            file.seek(4)
            file.write(b"\xff" * 64)
    assert gold.aligned_test_features(spark, data_dir).count() == 50


class TestFlow:
    def test_publishes_fraud_rate_per_group(self, spark, finished):
        assert read_published_scores(spark, finished.folders) == EXPECTED_SCORES

    def test_supports_custom_model_and_prediction_paths(
        self, spark, finished, tmp_path
    ):
        custom_paths = {
            name: str(tmp_path / f"own-{name}") for name in ("model", "predictions")
        }
        folders = Folders.under(
            str(tmp_path), silver=finished.folders.silver, **custom_paths
        )
        MedallionPipeline(spark, folders).run(first="gold")
        assert read_published_scores(spark, folders) == EXPECTED_SCORES
        assert all(Path(folder).is_dir() for folder in custom_paths.values())
        assert not Path(folders.artifacts, "scoring").exists()

    def test_records_duration_and_row_counts_per_layer(self, finished):
        _, runs = finished.journal()
        assert [run.layer for run in runs] == list(LAYERS)
        assert all(run.seconds > 0 for run in runs)
        row_counts = [[table.rows for table in run.tables] for run in runs]
        assert row_counts == [[24, 8, 3, 3], [24, 4], [24, 4], [4], [4]]

    def test_writes_feature_metadata(self, finished):
        metadata = Path(finished.folders.artifacts, "feature_metadata.json").read_text()
        assert json.loads(metadata) == {
            "label_column": "isFraud",
            "id_column": "TransactionID",
            "feature_columns": ["risky", "id_01"],
            "feature_count": 2,
        }

    def test_saved_model_reproduces_predictions(self, spark, finished):
        folders = finished.folders
        joined_df = read_table(spark, folders.silver, "test_joined")
        stored_df = read_parquet(spark, scoring.predictions_path(folders.artifacts))
        assert to_sorted_rows(
            scoring.predict_with_saved_model(joined_df, folders.model)
        ) == to_sorted_rows(stored_df)

    def test_rerun_overwrites_all_outputs(self, spark, finished):
        root = Path(finished.folders.raw).parent
        mtimes_before = get_parquet_mtimes(root)
        finished.run()
        assert not mtimes_before.keys() & get_parquet_mtimes(root).keys()
        assert read_published_scores(spark, finished.folders) == EXPECTED_SCORES

    def test_missing_input_fails_bronze_before_any_write(self, spark, tmp_path):
        folders = write_input_csvs(tmp_path)
        Path(folders.raw, "test_identity.csv").unlink()
        with pytest.raises(LayerError, match="bronze failed.*test_identity.csv"):
            MedallionPipeline(spark, folders).run()
        assert not get_parquet_mtimes(tmp_path)

    def test_resume_skips_completed_layers_and_does_not_need_raw_csvs(
        self, spark, tmp_path
    ):
        def raise_disk_full(table):
            raise OSError("disk full")

        folders = write_input_csvs(tmp_path)
        with pytest.raises(LayerError, match="gold failed"):
            MedallionPipeline(spark, folders, on_feature_table=raise_disk_full).run()
        assert [path.name for path in Path(folders.gold).iterdir()] == [
            "train_features"
        ]
        assert not Path(folders.final).exists()

        mtimes_before = get_parquet_mtimes(folders.bronze) | get_parquet_mtimes(
            folders.silver
        )
        shutil.rmtree(folders.raw)
        runs = MedallionPipeline(spark, folders).resume()
        assert [run.attempt for run in runs] == [1, 1, 2, 2, 2]
        assert (
            get_parquet_mtimes(folders.bronze) | get_parquet_mtimes(folders.silver)
            == mtimes_before
        )
        assert read_published_scores(spark, folders) == EXPECTED_SCORES
        assert MedallionPipeline(spark, folders).resume() == runs


class TestCommandLine:
    def test_runs_selected_layers_with_options_from_file(self, spark, tmp_path, capsys):
        raw_dir = write_input_csvs(tmp_path / "elsewhere").raw
        (tmp_path / "options").write_text(f"--root={tmp_path}\n--raw={raw_dir}")
        assert main(["flow", f"@{tmp_path}/options", "--last", "bronze"]) == 0
        assert "train_transaction (24 rows, 4 columns, " in capsys.readouterr().out
        assert not (tmp_path / "silver").exists()

    def test_layer_failure_returns_nonzero_exit_code(self, spark, folder, caplog):
        assert main(["flow", "--root", folder, "--first", "scoring"]) == 1
        assert "scoring failed: Missing feature metadata" in caplog.text

    def test_runs_job_and_writes_result(self, spark, folder):
        data_dir = get_sample_dir("sf0.001")
        assert (
            main(["job", "join_key_audit", "--data", data_dir, "--output", folder]) == 0
        )
        assert to_sorted_rows(read_table(spark, folder, "result"), "split") == [
            ("test",),
            ("train",),
        ]

    def test_lists_every_job(self, capsys):
        assert main(["jobs"]) == 0
        assert [
            line.split()[0] for line in capsys.readouterr().out.splitlines()
        ] == list(JOBS)


def test_bronze_uses_explicit_schema_instead_of_inference(spark, tmp_path):
    folders = write_input_csvs(tmp_path)
    schemas = {
        "test_identity": create_local_df(spark, [], f"{ID} bigint, id_01 double").schema
    }
    bronze.ingest(
        spark, folders.raw, folders.bronze, datasets=list(schemas), schemas=schemas
    )
    bronze_df = read_table(spark, folders.bronze, "test_identity")
    assert to_sorted_rows(bronze_df) == [(None, 1.0), (103, None), (103, 1.0)]


def test_silver_fills_only_numeric_columns(spark):
    schema = (
        f"{ID} bigint, `a.b` float, d decimal(5, 2), s string, b boolean, t timestamp"
    )
    df = create_local_df(spark, [(None, NAN, None, None, None, None)], schema)
    assert to_sorted_rows(fill_missing_numeric(df)) == [
        (0, 0.0, Decimal(0), None, None, None)
    ]
    assert to_sorted_rows(fill_missing_numeric(df, exclude=[ID]), ID) == [(None,)]
    assert fill_missing_numeric(df).dtypes == df.dtypes


class TestGold:
    def test_selects_numeric_features_in_schema_order(self, spark):
        schema = f"z tinyint, {ID} int, s string, isFraud int, b boolean, `a.1` decimal(5, 2)"
        train_df = create_local_df(
            spark, [(None, 1, "x", None, True, Decimal("1.50"))], schema
        )
        features_df = FeatureSpec.of(train_df).training_rows(train_df)
        assert features_df.columns == [ID, "isFraud", "z", "a.1"]
        assert to_sorted_rows(features_df) == [(1, 0, 0.0, 1.5)]

    def test_training_data_requires_label_column(self, spark):
        with pytest.raises(SchemaError, match="isFraud"):
            FeatureSpec.of(create_local_df(spark, [], f"{ID} int, isfraud int"))

    @pytest.mark.parametrize("ansi", [True, False])
    def test_aligns_mismatched_types_and_missing_columns(self, spark, ansi):
        schema = (
            f"{ID} int, s string, b boolean, t timestamp, d date, UPPER int, extra int"
        )
        texts = [" 12.0 ", "2.5e2", "NaN", "n/a", "1,250.0", "1d", "inf", "", None]
        rows = [
            (n, text, True, timestamp_at(5), date(2024, 1, 1), 3, 4)
            for n, text in enumerate(texts)
        ]
        spec = FeatureSpec(("upper", "s", "b", "t", "d"))
        with settings(spark, {"spark.sql.ansi.enabled": ansi}):
            aligned_rows = to_sorted_rows(
                spec.scoring_rows(create_local_df(spark, rows, schema))
            )
        assert aligned_rows[0] == (0, 0.0, 12.0, 1.0, timestamp_at(5).timestamp(), 0.0)
        assert [row[2] for row in aligned_rows] == [12, 250, 0, 0, 0, 0, 0, 0, 0]

    def test_uncastable_column_is_named_in_error(self, spark):
        with pytest.raises(SchemaError, match="tags"):
            FeatureSpec(("tags",)).scoring_rows(
                create_local_df(spark, [], "tags array<int>")
            )


class TestFinal:
    @pytest.fixture
    def publish(self, spark, tmp_path, folder):
        def publish_rows(rows, schema=f"{ID} bigint, fraud_probability double"):
            store(create_local_df(spark, rows, schema), str(tmp_path / "predictions"))
            return final.publish_predictions(
                spark, str(tmp_path / "predictions"), folder
            )

        return publish_rows

    def test_drops_extra_columns_and_accepts_boundary_probabilities(
        self, spark, publish
    ):
        rows = [("0", 1, 9), ("1.0", 1, 9)]
        (table,) = publish(rows, f"fraud_probability string, {ID} bigint, run_id int")
        assert table.rows == 2
        assert to_sorted_rows(read_parquet(spark, table.path)) == [(1, 0.0), (1, 1.0)]

    @pytest.mark.parametrize(
        ("offer", "reason"),
        [
            (
                ([(None,)], f"{ID} bigint"),
                "Missing required columns.*fraud_probability",
            ),
            (([(None, 2.0), (None, 0.5), (1, 2.0)],), "Null TransactionID in 2 of 3"),
            (
                ([(1, None), (2, NAN), (3, -0.1), (4, 1.1), (5, 0.5)],),
                "probability in 4 of 5",
            ),
            (
                ([(1, "oops")], f"{ID} bigint, fraud_probability string"),
                "probability in 1 of 1",
            ),
        ],
    )
    def test_contract_error_reports_check_and_preserves_table(
        self, spark, publish, offer, reason
    ):
        (table,) = publish([(7, 0.5)])
        with pytest.raises(ContractError, match=reason):
            publish(*offer)
        assert to_sorted_rows(read_parquet(spark, table.path)) == [(7, 0.5)]

    def test_missing_predictions_error_includes_path(self, spark, folder):
        with pytest.raises(MissingInputError, match="nowhere"):
            final.publish_predictions(spark, f"{folder}/nowhere", folder)
