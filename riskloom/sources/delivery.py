"""Raw CSV deliveries: a folder with one ``<dataset>.csv`` file or folder per dataset.

A delivery can be restored from its archive, a table of (file_id, line_no, dataset, line), or
exported from typed tables, so that historical data can be replayed through ingestion.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, floor, regexp_extract

from riskloom.parallel import map_concurrently
from riskloom.sizing import spread
from riskloom.sources import files
from riskloom.sources.csv import DIALECT
from riskloom.sources.workspace import make_scratch_folder

LINES_PER_PIECE = 250_000
# Dataset path templates. A restored delivery keeps the partition folder names it was written with,
# because renaming a folder on an object store copies it.
DELIVERED, RESTORED = "{}.csv", "dataset={}"


def dataset_path(raw_dir: str, dataset: str, naming: str = DELIVERED) -> str:
    return files.join(raw_dir, naming.format(dataset))


def is_header() -> Column:
    return col("line_no") == 1


def is_record() -> Column:
    return (col("line_no") > 1) & (col("line") != "")


def write_archived_files(
    lines_df: DataFrame, output_dir: str, *partition_columns: str
) -> None:
    """Write archived lines as text files, partitioned by ``partition_columns``, file and chunk.

    Large files are split into chunks that each repeat the header, so they are written in parallel.
    """
    chunked_df = lines_df.withColumn("piece", floor(col("line_no") / LINES_PER_PIECE))
    headers_df = lines_df.filter(is_header()).join(
        chunked_df.select("file_id", "piece").distinct(), "file_id"
    )
    path_columns = [*partition_columns, "file_id", "piece"]
    (
        chunked_df.filter(~is_header())
        .unionByName(headers_df)
        .repartition("file_id", "piece")
        .sortWithinPartitions(*path_columns, "line_no")
        .select(*path_columns, "line")
        .write.mode("overwrite")
        .partitionBy(*path_columns)
        .text(output_dir)
    )


def archived_file_id(path: str) -> Column:
    """Extract the archive's file_id from the path of a file written by ``write_archived_files``."""
    return regexp_extract(path, "/file_id=(-?[0-9]+)/piece=", 1).try_cast("bigint")


def restore_delivery(lines_df: DataFrame) -> str:
    """Restore a delivery from its archive using ``RESTORED`` naming and return its folder."""
    raw_dir = make_scratch_folder(lines_df.sparkSession, "delivery")
    write_archived_files(lines_df, raw_dir, "dataset")
    return raw_dir


def export_delivery(spark: SparkSession, tables: Mapping[str, DataFrame]) -> str:
    """Write typed tables as a delivery and return its folder.

    Whitespace and line breaks are preserved, so read the result with ``multi_line``. Multiline
    files are not splittable anyway, so they are compressed.
    """
    raw_dir = make_scratch_folder(spark, "delivery")

    def export_dataset(dataset: str) -> None:
        spread(tables[dataset]).write.options(
            **DIALECT,
            header=True,
            compression="snappy",
            timestampFormat="yyyy-MM-dd HH:mm:ss.SSSSSS",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            maxRecordsPerFile=LINES_PER_PIECE,
        ).csv(dataset_path(raw_dir, dataset))

    map_concurrently(spark, export_dataset, tables)
    return raw_dir
