"""Shared test helpers."""

import math
import os
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom import sizing
from riskloom.sources.schemas import DECLARED_SCHEMAS

# Force the query plans intended for terabyte-scale inputs, even on a few hundred rows.
LARGE_INPUT_SETTINGS = {
    sizing.SMALL_INPUT_BYTES.key: -1,
    sizing.BROADCAST_BYTES.key: -1,
    sizing.TASK_ROWS.key: 10,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}

NAN = float("nan")
TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
MODEL_TERM_TYPE = pa.struct({"feature": pa.string(), "weight": pa.float64()})
INPUT_SCHEMAS = {
    **{name: to_arrow_schema(schema) for name, schema in DECLARED_SCHEMAS.items()},
    "csv_lines": pa.schema(
        {"file_id": "int64", "line_no": "int64", "dataset": "string", "line": "string"}
    ),
    "past_predictions": pa.schema(
        {
            "TransactionID": "int64",
            "fraud_probability": "double",
            "run_id": "int64",
            "scored_at": TIMESTAMP_TYPE,
        }
    ),
    "scoring_runs": pa.schema(
        {
            "run_id": "int64",
            "model_id": "int64",
            "from_day": "int32",
            "to_day": "int32",
            "started_at": TIMESTAMP_TYPE,
        }
    ),
    "saved_models": pa.schema(
        {
            "model_id": "int64",
            "saved_at": TIMESTAMP_TYPE,
            "intercept": "double",
            "terms": pa.list_(MODEL_TERM_TYPE),
        }
    ),
    "fraud_reports": pa.schema(
        {
            "report_id": "int64",
            "TransactionID": "int64",
            "verdict": "string",
            "channel": "string",
            "reported_at": TIMESTAMP_TYPE,
        }
    ),
}


def get_sample_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def timestamp_at(seconds: float) -> datetime:
    """Convert a ``TransactionDT`` offset in seconds to a UTC timestamp."""
    return datetime(2024, 1, 1, tzinfo=timezone.utc) + timedelta(seconds=seconds)


def make_payment(transaction_id: int, seconds: int = 0, **columns) -> dict:
    """Build a transaction row whose ``posted_at`` defaults to its event time."""
    row = {
        "TransactionID": transaction_id,
        "TransactionDT": seconds,
        "posted_at": timestamp_at(seconds),
    }
    return row | columns


def make_capture(transaction_id: int | None, seconds: float = 0, **columns) -> dict:
    """Build an identity row."""
    return {
        "TransactionID": transaction_id,
        "captured_at": timestamp_at(seconds),
    } | columns


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame with an input table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), INPUT_SCHEMAS[table_name])
    )


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override the Spark session config, restoring it on exit."""
    original_conf = spark.conf.getAll
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            if key in original_conf:
                spark.conf.set(key, original_conf[key])
            else:
                spark.conf.unset(key)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_parquet_mtimes(directory: str | Path) -> dict[Path, int]:
    """Map each Parquet part file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*.parquet")
    }


def count_rows_written(
    directory: str | Path, previous_files: Mapping[Path, int]
) -> int:
    """Count the rows in Parquet files added since an earlier ``get_parquet_mtimes`` listing."""
    return sum(
        pq.read_metadata(path).num_rows
        for path in get_parquet_mtimes(directory).keys() - previous_files.keys()
    )


def write_inputs(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables as Parquet. Omitted columns are null; omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, ())), schema)
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL with the input tables as views."""
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(sql).to_arrow_table()


def to_sorted_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    values = (table[name].to_pylist() for name in columns or table.column_names)
    return sorted(zip(*values), key=_nulls_first_key)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order and floating-point noise."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type == expected_col.type
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_list(actual_col.type):
            assert pc.list_value_length(actual_col) == pc.list_value_length(
                expected_col
            ), f"lengths of {name}"
            actual_col = pc.list_flatten(actual_col)
            expected_col = pc.list_flatten(expected_col)
        matches = actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        if pa.types.is_floating(actual_col.type):
            matches &= np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9,
                equal_nan=True,
            )
        else:
            matches &= pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        if not matches.all():
            index = int(matches.argmin())
            raise AssertionError(
                f"{name} differs {(~matches).sum()} times: {actual_col[index]}, {expected_col[index]}"
            )


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by counting the negatives scored below or tied with each positive."""
    scores, labels = np.asarray(scores, float), np.asarray(labels, bool)
    negatives = np.sort(scores[~labels])
    below, at_or_below = (
        np.searchsorted(negatives, scores[labels], side) for side in ("left", "right")
    )
    return (below + at_or_below).mean() / 2 / len(negatives)


def _nulls_first_key(value):
    if isinstance(value, (tuple, list)):
        return 1, [_nulls_first_key(item) for item in value]
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, float(f"{value:.9g}"))
    return (0, 0) if value is None else (1, value)


def _sort_table(table: pa.Table) -> pa.Table:
    """Sort by non-float columns first, so that rounding errors rarely affect row order."""
    exact_keys = [
        f'"{field.name}"'
        for field in table.schema
        if not pa.types.is_floating(field.type)
    ]
    float_keys = [
        f'round("{f.name}", 7)' for f in table.schema if pa.types.is_floating(f.type)
    ]
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        return (
            conn.from_arrow(table)
            .order(", ".join(exact_keys + float_keys))
            .to_arrow_table()
        )
