"""File utilities built on the Hadoop FileSystem API, supporting any path Spark can read."""

import json
import posixpath
import uuid
from typing import Any

from pyspark.sql import SparkSession

from riskloom.errors import MissingInputError

join = posixpath.join


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def require_exists(spark: SparkSession, path: str, what: str) -> None:
    if not exists(spark, path):
        raise MissingInputError(f"Missing {what}: {path}")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, with scheme and authority, for equality comparisons."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries, or an empty list if the folder is missing."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not filesystem.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in filesystem.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


def make_folder(spark: SparkSession, folder: str) -> None:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.mkdirs(hadoop_path)


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named folder that Hadoop deletes when the application exits."""
    folder = join(parent, unique_name(prefix))
    make_folder(spark, folder)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, folder)
    filesystem.deleteOnExit(hadoop_path)
    return folder


def move(
    spark: SparkSession, source: str, target: str, *, replace: bool = False
) -> None:
    """Move a path with a single rename. Fail if the target exists, unless ``replace`` is set."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_enum = getattr(hadoop, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE if replace else rename_enum.NONE
    source_path, target_path = (
        hadoop.Path(qualify_path(spark, path)) for path in (source, target)
    )
    context = hadoop.FileContext.getFileContext(
        source_path.toUri(), spark._jsc.hadoopConfiguration()
    )
    context.rename(source_path, target_path, options)


def read_json(spark: SparkSession, path: str, what: str = "document") -> Any:
    require_exists(spark, path, what)
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, document: Any, *, replace: bool = True
) -> None:
    """Write JSON to a hidden temporary file and rename it, so readers never see a partial write."""
    temp_path = join(posixpath.dirname(path), unique_name(".draft"))
    filesystem, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = filesystem.create(hadoop_path)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()
    move(spark, temp_path, path, replace=replace)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
