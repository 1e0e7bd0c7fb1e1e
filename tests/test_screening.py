"""Tests that schema inference on large CSVs skips parsing conforming rows. All data is synthetic."""

from unittest.mock import patch

import pytest
from pyspark.sql.types import IntegerType

from riskloom.sources import csv
from riskloom.sources.screening import unusual_lines
from tests.support import assert_same_rows, get_physical_plan, to_sorted_rows, settings

# Per column: (typical value, value seen only after the inference sample, expected type).
LATE_VALUES = [
    ("1", "2147483648", "bigint"),
    ("1", '"2147483647"', "int"),
    ("1", "1.5", "double"),
    ("1", " 1", "string"),
    ("1", '""', "int"),
    ("5000000000", "9223372036854775808", "double"),
    ("1.5", "1d", "string"),
    ("1.5", "1e999", "string"),
    ("1.5", '"12,50"', "string"),
    ("true", "fAlSe", "boolean"),
    ("true", "1", "string"),
    ("2024-01-31", "2024-02-29", "date"),
    ("2024-01-31", "2023-02-29", "string"),
    ("2024-01-31", "2024-04-31", "string"),
    ("2024-01-31", "2024-01-31 10:00:00", "timestamp"),
    ("2024-01-31 10:00:00.250000", "2024-01-31 24:30:00", "string"),
    ("", "7", "int"),
    ("", "", "string"),
    ('"a ""b"", é"', "7", "string"),
]


def write_csv(folder, header, sample_line, *late_lines):
    path = folder / "rows.csv"
    path.write_bytes(
        "\n".join(
            [header, *[sample_line] * csv.INFERENCE_SAMPLE_ROWS, *late_lines, ""]
        ).encode()
    )
    return str(path)


@pytest.mark.parametrize("multi_line", [False, True])
def test_values_after_sample_widen_types_without_full_parse(
    spark, tmp_path, large_plans, multi_line
):
    sample_row, late_values, expected = zip(*LATE_VALUES)
    header = ",".join(f"c{i}" for i in range(len(sample_row)))
    lines = (
        ",".join([*sample_row[:i], value, *sample_row[i + 1 :]])
        for i, value in enumerate(late_values)
    )
    path = write_csv(tmp_path, header, ",".join(sample_row), *lines)
    with patch.object(csv, "_fitting_types", wraps=csv._fitting_types) as inference_spy:
        df = csv.read_csv(spark, path, multi_line=multi_line)
    assert tuple(data_type for _, data_type in df.dtypes) == expected
    assert not any(
        "Scan csv" in get_physical_plan(*call.args)
        for call in inference_spy.call_args_list
    )


@pytest.mark.parametrize("multi_line", [False, True])
@pytest.mark.parametrize(
    "line",
    ['1,"x\n2.5,y,3\nz",4', "1.5", "1,x,2.5,y", "", "a,b,c", "1,x,2\r", "1,\uffff,2.5"],
)
def test_screening_matches_full_parse_on_irregular_lines(
    spark, tmp_path, multi_line, line
):
    path = write_csv(tmp_path, "a,b,c", "1,x,2", line, "1,x,5000000000")
    parsed_df = csv.read_csv(spark, path, multi_line=multi_line)
    with patch.object(csv, "is_small", return_value=False):
        screened_df = csv.read_csv(spark, path, multi_line=multi_line)
    assert screened_df.schema == parsed_df.schema
    assert_same_rows(screened_df.toArrow(), parsed_df.toArrow())


def test_only_first_line_of_each_file_is_treated_as_header(spark, tmp_path):
    lines = [f"{n},x" for n in range(100, 160)]
    for name in ("first.csv", "second.csv"):
        (tmp_path / name).write_text("\n".join(["a,b", *lines, "1,2"]))
    small_split_settings = {
        "spark.sql.files.maxPartitionBytes": 100,
        "spark.sql.files.openCostInBytes": 0,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 4,
    }
    with settings(spark, small_split_settings):
        flagged_df = unusual_lines(
            spark, str(tmp_path), [IntegerType()] * 2, multi_line=False
        )
        assert to_sorted_rows(flagged_df) == sorted(zip(lines * 2))
