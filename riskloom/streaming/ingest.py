"""Exactly-once streaming ingestion of CSV files into the bronze layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit, pmod
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from riskloom.functions.numeric import fill_zero, nan_to_null
from riskloom.names import AMOUNT, ID
from riskloom.operators.reshape import union_with_source
from riskloom.parallel import map_concurrently
from riskloom.sources import csv, files
from riskloom.sources.delivery import archived_file_id, write_archived_files
from riskloom.sources.schemas import DECLARED_SCHEMAS
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import resolve_output_folder
from riskloom.streaming.replay import WAVE, WAVES, FileFeed, replay

STREAMED_DATASETS = ("train_transaction", "test_transaction")
SOURCE_FILE = "source_file"
# By default Spark ignores a file whose modification time is a week behind the newest it has seen.
MAX_FILE_AGE = "36500d"


def read_csv_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Stream typed CSV rows with their ``source_file``. Invalid fields are nulled; rows are kept."""
    reader = spark.readStream.options(
        **csv.DECLARED_SCHEMA_OPTIONS, maxFileAge=MAX_FILE_AGE
    )
    raw_df = reader.schema(csv.string_schema(schema.names)).csv(input_dir)
    return raw_df.selectExpr(
        *csv.typed_fields_sql(schema), f"_metadata.file_path AS {SOURCE_FILE}"
    )


def build_bronze_writer(
    stream: DataFrame, bronze_dir: str, dataset: str
) -> DataStreamWriter:
    """Build a writer that appends to ``<bronze_dir>/<dataset>``.

    The file sink's metadata log hides the files of failed batches from readers.
    """
    return stream.writeStream.format("parquet").options(
        path=files.join(bronze_dir, dataset),
        checkpointLocation=files.join(bronze_dir, "_checkpoints", dataset),
    )


def compute_file_totals(bronze: DataFrame) -> DataFrame:
    """Compute the row count and the ID and amount control totals for each ingested file."""
    return bronze.groupBy(
        archived_file_id(SOURCE_FILE).alias("file_id"), "dataset"
    ).agg(
        count("*").alias("row_count"),
        count_if(isnull(ID)).alias("null_ids"),
        count_if(nan_to_null(AMOUNT).isNull()).alias("missing_amounts"),
        F.sum(fill_zero(AMOUNT)).alias("amount_sum"),
    )


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay archived transaction files into bronze in waves and return per-file control totals."""
    bronze_dir = resolve_output_folder(spark, output_dir, "stream-bronze")
    wave = pmod("file_id", lit(WAVES))
    lines = read_table(spark, data_dir, "csv_lines").withColumn(WAVE, wave)

    def create_feed(dataset: str) -> FileFeed:
        dataset_lines = lines.filter(col("dataset") == dataset)
        return FileFeed(
            spark,
            bronze_dir,
            dataset,
            lambda path: write_archived_files(dataset_lines, path, WAVE),
        )

    feeds = map_concurrently(spark, create_feed, STREAMED_DATASETS)
    streams = {
        dataset: read_csv_stream(spark, feed.inbox, DECLARED_SCHEMAS[dataset])
        for dataset, feed in zip(STREAMED_DATASETS, feeds)
    }
    replay(
        feeds,
        *(
            build_bronze_writer(streams[dataset], bronze_dir, dataset)
            for dataset in streams
        ),
    )

    def read_bronze(dataset: str) -> DataFrame:
        df = spark.read.schema(streams[dataset].schema).parquet(
            files.join(bronze_dir, dataset)
        )
        return df.select(ID, AMOUNT, SOURCE_FILE)

    return compute_file_totals(
        union_with_source(
            "dataset", {dataset: read_bronze(dataset) for dataset in streams}
        )
    )
