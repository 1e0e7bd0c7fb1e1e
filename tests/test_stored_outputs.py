"""Tests for the side outputs that jobs write: quarantine tables, vocabularies and fill values."""

import json
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from riskloom.features.categories import category_encoding, encode
from riskloom.models.saved import REPORT_FILE, score_with_saved_model
from riskloom.names import ID
from riskloom.plans.declared_ingest import parse_and_validate_lines, ingest_with_schemas
from riskloom.plans.median_fill import FILL_VALUES_FILE, silver_median_fill
from riskloom.plans.strict_join import silver_strict_join
from riskloom.sources.schemas import DECLARED_SCHEMAS
from riskloom.sources.tables import read_table
from tests.support import (
    NAN,
    make_capture,
    create_input_df,
    make_payment,
    to_sorted_rows,
    write_inputs,
)


def test_ingest_writes_typed_rows_and_quarantines_invalid_lines(spark, folder):
    # The malformed lines are synthetic.
    raw_lines = [
        f"{ID},n,ok",
        "1,007,TRUE",
        "",
        "2,?",
        "3,3000000000,",
        ",x,",
        ",1,",
        "4,,",
        "5,,,",
    ]
    lines = [
        {"file_id": 8, "line_no": line_no, "dataset": "flags", "line": text}
        for line_no, text in enumerate(raw_lines, start=1)
    ]
    schemas = {"flags": StructType.fromDDL(f"{ID} bigint, n int, ok boolean")}
    for _ in range(2):
        counts_df = ingest_with_schemas(
            create_input_df(spark, "csv_lines", lines), schemas, folder
        )
    assert to_sorted_rows(counts_df) == [(8, "flags", 2, 2, 2, 1)]
    assert to_sorted_rows(read_table(spark, folder, "flags")) == [
        (1, 7, True),
        (4, None, None),
    ]
    assert to_sorted_rows(
        read_table(spark, folder, "quarantine"), "line_no", "line", "reason"
    ) == [
        (4, "2,?", "wrong_width"),
        (5, "3,3000000000,", "bad_value"),
        (6, ",x,", "bad_value"),
        (7, ",1,", "missing_key"),
        (9, "5,,,", "wrong_width"),
    ]


@pytest.mark.parametrize(
    ("data_type", "fitting", "unfit"),
    [
        ("int", ["+7", "-007", '"12"', '""'], ["1.5", " 1", "1e3", "2147483648"]),
        (
            "double",
            ["1.", ".5", "-2E+3", "NaN"],
            ["1d", " 1.0", "nan", "Inf", '"12,50"'],
        ),
        ("boolean", ["True", "FALSE"], ["T", "1", "yes"]),
        ("timestamp", ["2024-02-29 23:59:59"], ["2024-03-01", "2024-02-30 00:00:00"]),
        ("string", ['"a,""b"""', 'a"b', '"' + 'x"",' * 9000 + '"'], []),
    ],
)
def test_values_are_validated_against_declared_type(spark, data_type, fitting, unfit):
    lines = [
        {"line_no": n, "line": f"{n},{text}"} for n, text in enumerate(fitting + unfit)
    ]
    schema = StructType.fromDDL(f"{ID} bigint, value {data_type}")
    validated_df = parse_and_validate_lines(
        create_input_df(spark, "csv_lines", lines), schema
    )
    reasons = [
        reason
        for _, reason in to_sorted_rows(validated_df.select(ID, "_rejected.reason"))
    ]
    assert reasons == [None] * len(fitting) + ["bad_value"] * len(unfit)


def test_saved_model_scoring_reports_missing_feature_columns(spark, odd_dir, folder):
    score_with_saved_model(spark, odd_dir, folder)
    assert json.loads(Path(folder, REPORT_FILE).read_text()) == {
        "model_id": 3,
        "defaulted_features": ["D15", "id_05", "id_09", "c1", "retired"],
    }


def test_strict_join_writes_all_columns_and_quarantines_unmatched_captures(
    spark, tmp_path, folder
):
    captures = [
        make_capture(1, 1, id_01=5.0),
        make_capture(1, 2),
        make_capture(None),
        make_capture(9),
        make_capture(9),
    ]
    data_dir = write_inputs(
        tmp_path / "data",
        train_transaction=[make_payment(1)] * 2,
        train_identity=captures,
    )
    silver_strict_join(spark, data_dir, folder)
    joined_df = read_table(spark, folder, "train_joined")
    assert len(joined_df.columns) == 105 + 42 + 1
    assert to_sorted_rows(joined_df, ID, "isFraud", "captures", "id_01") == [
        (1, None, 2, 0.0)
    ]
    quarantine_df = read_table(spark, folder, "train_quarantine")
    assert to_sorted_rows(quarantine_df, ID, "reason") == [
        (None, "null_key"),
        (9, "unknown_key"),
    ]


def test_median_fill_applies_lower_training_median_to_both_splits(
    spark, tmp_path, folder
):
    distances = [9.0, 1.0, NAN, 4.0, None, 7.0]
    data_dir = write_inputs(
        tmp_path / "data",
        train_transaction=[
            make_payment(n, dist1=value, C1=3) for n, value in enumerate(distances)
        ],
        test_transaction=[make_payment(7, dist1=100.0), make_payment(8, dist1=NAN)],
    )
    silver_median_fill(spark, data_dir, folder)
    fill_values = json.loads(Path(folder, FILL_VALUES_FILE).read_text())
    filled_df = read_table(spark, folder, "test_transaction")
    assert (fill_values["dist1"], fill_values["C1"], fill_values["C2"]) == (4, 3, 0)
    assert to_sorted_rows(filled_df, ID, "dist1", "C1", "V49") == [
        (7, 100, 3, None),
        (8, 4, 3, None),
    ]
    assert filled_df.schema == DECLARED_SCHEMAS["test_transaction"]


def test_saved_vocabulary_encodes_new_rows(spark, tmp_path, folder):
    train_rows = [
        make_payment(n, card4=text) for n, text in enumerate(["b", " B", "a", None])
    ]
    category_encoding(
        spark, write_inputs(tmp_path / "data", train_transaction=train_rows), folder
    )
    new_df = create_input_df(
        spark,
        "test_transaction",
        [make_payment(1, card4="A"), make_payment(2, card4="new")],
    )
    encoded_df = encode(new_df, read_table(spark, folder, "vocabulary"), ["card4"])
    assert to_sorted_rows(encoded_df) == [(1, [2], [0.25]), (2, [3], [0.0])]
