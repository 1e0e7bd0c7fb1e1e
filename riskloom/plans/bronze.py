"""Bronze layer: convert raw CSV datasets to typed Parquet tables, preserving every row."""

import logging
import time
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import NumericType, StructField, StructType

from riskloom.functions.numeric import to_double_sql, nan_to_null, quoted
from riskloom.names import DATASETS
from riskloom.operators.reshape import (
    POSITION,
    VALUE,
    unpivot_expressions,
    union_with_source,
)
from riskloom.parallel import map_concurrently
from riskloom.sources import files
from riskloom.sources.csv import read_csv
from riskloom.sources.delivery import (
    DELIVERED,
    RESTORED,
    dataset_path,
    restore_delivery,
)
from riskloom.sources.tables import (
    StoredTable,
    create_local_df,
    read_table,
    read_tables,
    write_table,
)
from riskloom.sources.workspace import resolve_output_folder

log = logging.getLogger(__name__)


def ingest(
    spark: SparkSession,
    raw_dir: str,
    bronze_dir: str,
    *,
    datasets: Sequence[str] = DATASETS,
    schemas: Mapping[str, StructType] | None = None,
    multi_line: bool = False,
    naming: str = DELIVERED,
) -> list[StoredTable]:
    """Load each ``<raw_dir>/<dataset>.csv`` into ``<bronze_dir>/<dataset>``, overwriting the table.

    Schemas are inferred per dataset unless given in ``schemas``. Nothing is written if any input is
    missing, so a missing file cannot leave the layer with a mix of two deliveries. Returns each
    dataset's rows, columns and elapsed seconds, including the time spent on schema inference.
    """
    paths = {dataset: dataset_path(raw_dir, dataset, naming) for dataset in datasets}
    for path in paths.values():
        files.require_exists(spark, path, "CSV input")

    def ingest_dataset(dataset: str) -> StoredTable:
        start_time = time.perf_counter()
        schema = (schemas or {}).get(dataset)
        df = read_csv(spark, paths[dataset], schema, multi_line=multi_line)
        table = write_table(df, files.join(bronze_dir, dataset))
        seconds = round(time.perf_counter() - start_time, 3)
        log.info("Ingested %s in %.1f s", dataset, seconds)
        return replace(table, seconds=seconds)

    return map_concurrently(spark, ingest_dataset, datasets)


def ingest_archive(
    spark: SparkSession, data_dir: str, bronze_dir: str
) -> list[StoredTable]:
    """Restore and ingest the delivery archived in the ``csv_lines`` table."""
    raw_dir = restore_delivery(read_table(spark, data_dir, "csv_lines"))
    return ingest(spark, raw_dir, bronze_dir, naming=RESTORED)


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's type, row count, null count and numeric sum for source reconciliation."""

    def to_value_sql(field: StructField) -> str:
        if isinstance(field.dataType, NumericType):
            return to_double_sql(field)
        return f"IF({quoted(field.name)} IS NULL, NULL, DOUBLE('NaN'))"

    unpivoted = {
        name: unpivot_expressions(df, map(to_value_sql, df.schema))
        for name, df in tables.items()
    }
    totals = (
        union_with_source("dataset", unpivoted)
        .groupBy("dataset", (col(POSITION) + 1).alias("ordinal"))
        .agg(
            count("*").alias("row_count"),
            count_if(col(VALUE).isNull()).alias("null_count"),
            F.sum(nan_to_null(VALUE)).alias("value_sum"),
        )
    )
    columns = create_local_df(
        totals.sparkSession,
        (
            (name, ordinal, field.name, field.dataType.simpleString())
            for name, df in tables.items()
            for ordinal, field in enumerate(df.schema, start=1)
        ),
        "dataset string, ordinal int, column_name string, data_type string",
    )
    profile = columns.join(totals, ["dataset", "ordinal"], "left")
    return profile.fillna(0, ["row_count", "null_count"])


def bronze_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived CSV delivery and return control totals of the stored tables."""
    bronze_dir = resolve_output_folder(spark, output_dir, "bronze")
    ingest_archive(spark, data_dir, bronze_dir)
    return compute_control_totals(
        dict(zip(DATASETS, read_tables(spark, bronze_dir, *DATASETS)))
    )
