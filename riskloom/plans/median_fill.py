"""Imputation with training medians, for columns where 0 would look like a real measurement."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.numeric import (
    array_sql,
    columns_to_double_sql,
    nan_to_null,
    quoted,
    get_common_numeric_columns,
)
from riskloom.names import ID, SPLITS
from riskloom.operators.reshape import POSITION, VALUE, unpivot_numeric
from riskloom.operators.running import contains_quantile, with_running_aggregates
from riskloom.parallel import map_concurrently, run_concurrently
from riskloom.sizing import spread
from riskloom.sources import files
from riskloom.sources.tables import create_local_df, read_tables, store
from riskloom.sources.workspace import resolve_output_folder

FILL_VALUES_FILE = "fill_values.json"
REPORT_SCHEMA = (
    "column_name string, fill_value double, train_filled bigint, test_filled bigint, "
    "train_mean double, test_mean double"
)


def compute_lower_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return each column's exact lower median, ignoring null and NaN, or 0 if it has no values."""
    values = unpivot_numeric(df, columns).filter(nan_to_null(VALUE).isNotNull())
    ranked = with_running_aggregates(
        values.groupBy(POSITION, VALUE).count(), [POSITION], [VALUE], sums=["count"]
    )
    medians = dict(
        ranked.filter(contains_quantile("count", 1, 2))
        .select(POSITION, VALUE)
        .collect()
    )
    return {name: medians.get(position, 0.0) for position, name in enumerate(columns)}


def fill_missing_values(df: DataFrame, fill_values: Mapping[str, float]) -> DataFrame:
    """Replace null and NaN with each column's fill value, preserving all columns and types."""
    replacements = {quoted(name): value for name, value in fill_values.items()}
    return df.fillna(replacements) if replacements else df


def silver_median_fill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both transaction tables imputed with training medians; return a per-column report."""
    folder = resolve_output_folder(spark, output_dir, "median-fill")
    table_names = [f"{split}_transaction" for split in SPLITS]
    tables = dict(zip(SPLITS, read_tables(spark, data_dir, *table_names)))
    columns = get_common_numeric_columns(*tables.values(), exclude=[ID])
    medians = compute_lower_medians(spread(tables["train"]), columns)
    files.write_json(spark, files.join(folder, FILL_VALUES_FILE), medians)

    def impute_and_profile(split: str) -> tuple[list[int], list[float | None]]:
        path = files.join(folder, f"{split}_transaction")
        missing_counts, imputed = run_concurrently(
            spark,
            lambda: _aggregate_columns(
                tables[split], columns, "count(*) - count(nanvl({}, NULL))"
            ),
            lambda: store(fill_missing_values(spread(tables[split]), medians), path),
        )
        return missing_counts, _aggregate_columns(imputed, columns, "avg({})")

    missing_counts, means = zip(*map_concurrently(spark, impute_and_profile, SPLITS))
    return create_local_df(
        spark, zip(columns, medians.values(), *missing_counts, *means), REPORT_SCHEMA
    )


def _aggregate_columns(
    df: DataFrame, columns: Sequence[str], agg_template: str
) -> list:
    return df.selectExpr(
        array_sql(map(agg_template.format, columns_to_double_sql(df, columns)))
    ).first()[0]
