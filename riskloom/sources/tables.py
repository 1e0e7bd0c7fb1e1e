"""Parquet table I/O with path validation and write statistics."""

import logging
import posixpath
import time
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.errors import ConfigurationError
from riskloom.parallel import map_concurrently
from riskloom.sources import files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoredTable:
    """Path, row count, column count and write duration of an output table."""

    path: str
    rows: int
    columns: int
    seconds: float = field(default=0.0, compare=False)

    @property
    def name(self) -> str:
        return posixpath.basename(self.path).removesuffix(".parquet")


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    files.require_exists(spark, path, "Parquet input")
    return spark.read.parquet(path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table from ``name``, as the pipeline layers write it, or ``name.parquet``."""
    folder = files.join(data_dir, name)
    return read_parquet(
        spark, folder if files.exists(spark, folder) else f"{folder}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read input tables concurrently, since each file listing and schema read is a Spark job."""
    return map_concurrently(
        spark, lambda name: read_table(spark, data_dir, name), names
    )


def read_split(spark: SparkSession, data_dir: str, split: str) -> list[DataFrame]:
    """Read the transaction and identity tables for the ``train`` or ``test`` split."""
    return read_tables(spark, data_dir, f"{split}_transaction", f"{split}_identity")


def store(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    if _reads_from(df, path):
        raise ConfigurationError(
            f"Overwriting {path} would destroy the rows to be read from it"
        )
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str) -> StoredTable:
    """Write a table with ``store`` and return its statistics, counting rows from Parquet footers.

    An ``Observation`` would count during the write, but in Spark 4.1 it leaves the session unable
    to score with any freshly fitted MLlib classifier.
    """
    start_time = time.monotonic()
    row_count = store(df, path).count()
    table = StoredTable(
        path, row_count, len(df.columns), round(time.monotonic() - start_time, 3)
    )
    log.info("Stored %d rows of %d columns in %s", table.rows, table.columns, path)
    return table


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame that has a known size and needs no Python worker."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    # limit(0) tells the optimiser that the DataFrame is empty, so it can eliminate joins with it.
    return df if records else df.limit(0)


def _reads_from(df: DataFrame, path: str) -> bool:
    if not files.exists(df.sparkSession, path):
        return False
    prefix = files.qualify_path(df.sparkSession, path) + "/"
    return any(
        unquote(uri).replace(":///", ":/").startswith(prefix) for uri in df.inputFiles()
    )
