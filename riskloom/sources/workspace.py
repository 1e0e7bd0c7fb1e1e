"""Working directories on shared cluster storage.

Intermediate results are written under ``spark.checkpoint.dir`` so they survive executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from riskloom.errors import ConfigurationError
from riskloom.sizing import is_small
from riskloom.sources import files

CHECKPOINT_DIR = "spark.checkpoint.dir"


def get_shared_root(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one only in local mode."""
    context = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if context.getCheckpointDir() is None:
        if not configured_dir and context.master.partition("[")[0] != "local":
            raise ConfigurationError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors reach"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
    return configured_dir or context.getCheckpointDir()


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path for the job on shared storage."""
    return output_dir or files.join(
        get_shared_root(spark), "riskloom-output", files.unique_name(job_name)
    )


def make_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a directory for intermediate data that is removed when the application exits."""
    parent = files.join(get_shared_root(spark), "riskloom-scratch")
    return files.make_temporary_folder(spark, parent, purpose)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back so later plans have accurate size stats."""
    scratch_dir = make_scratch_folder(df.sparkSession, "table")
    df.write.mode("append").parquet(scratch_dir)
    return df.sparkSession.read.schema(df.schema).parquet(scratch_dir)


def materialize_if_needed(df: DataFrame) -> DataFrame:
    """Materialize a reused DataFrame unless it is small enough that recomputing is cheaper."""
    return df if is_small(df) else materialize(df)


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to a reliable checkpoint, which is faster than Parquet for ML vectors."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` within the context. Lineage is preserved, so lost blocks can be recomputed."""
    try:
        yield df.persist()
    finally:
        df.unpersist()
