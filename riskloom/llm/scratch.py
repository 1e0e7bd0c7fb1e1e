"""Materialize intermediate tables in the shared folder and delete them when no longer needed.

A materialized table survives executor loss and truncates the lineage, so upstream shuffle files can
be deleted immediately. An operator's peak disk usage is then that of its largest step, not the sum
of all steps.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.workspace import make_scratch_folder

Materializer = Callable[[DataFrame], DataFrame]

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a table that lasts until the application ends."""
    return _write(df, make_scratch_folder(df.sparkSession, "corpus"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a new folder, which is deleted on exit."""
    folder = make_scratch_folder(spark, "corpus")
    try:
        yield lambda df: _write(df, folder)
    finally:
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def _write(df: DataFrame, folder: str) -> DataFrame:
    spark = df.sparkSession
    path = files.join(folder, files.unique_name("table"))
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
