"""Bronze ingestion that enforces declared schemas and quarantines invalid lines.

With schema inference, a single ``?`` makes a numeric column a string and drops it from the model.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from riskloom.functions.numeric import quoted
from riskloom.names import ID
from riskloom.operators.reshape import union_by_name
from riskloom.parallel import map_concurrently
from riskloom.sizing import spread
from riskloom.sources import csv, files
from riskloom.sources.delivery import is_record
from riskloom.sources.schemas import DECLARED_SCHEMAS
from riskloom.sources.tables import read_table, store, write_table
from riskloom.sources.workspace import cached, resolve_output_folder

REJECTION_REASONS = ("wrong_width", "bad_value", "missing_key")


def parse_and_validate_lines(records: DataFrame, schema: StructType) -> DataFrame:
    """Parse each line into typed columns, setting ``_rejected`` for lines that fail validation.

    ``_rejected`` holds the file id, line number, raw text and the first of ``REJECTION_REASONS``
    that applies.
    """
    line = col("_source.line")
    matches_schema = line.rlike(csv.line_pattern(schema)) & isnull(csv.UNPARSED)
    reason = (
        when(matches_schema, when(isnull(ID), "missing_key"))
        .when(
            line.rlike(csv.line_pattern(csv.string_schema(schema.names))), "bad_value"
        )
        .otherwise("wrong_width")
    )
    source = struct("file_id", "line_no", "line").alias("_source")
    rejected_sql = (
        "IF(_reason IS NULL, NULL, struct(_source.*, _reason AS reason)) AS _rejected"
    )
    return (
        records.select(source, csv.parse_fields("line", schema))
        .withColumn("_reason", reason)
        .selectExpr(rejected_sql, *map(quoted, schema.names))
    )


def ingest_with_schemas(
    lines: DataFrame, schemas: Mapping[str, StructType], bronze_dir: str
) -> DataFrame:
    """Overwrite the typed tables and ``quarantine``; return accepted and rejected counts per file."""

    def ingest_dataset(dataset: str) -> DataFrame:
        records = spread(lines.filter(is_record() & (col("dataset") == dataset)))
        with cached(parse_and_validate_lines(records, schemas[dataset])) as parsed:
            accepted = parsed.filter(isnull("_rejected")).drop("_rejected")
            rejected = parsed.filter(isnotnull("_rejected")).select("_rejected.*")
            write_table(accepted, files.join(bronze_dir, dataset))
            quarantine = store(
                rejected, files.join(bronze_dir, "quarantine", f"dataset={dataset}")
            )
        return quarantine.withColumn("dataset", lit(dataset))

    input_lines = lines.filter(col("dataset").isin(*schemas)).withColumn(
        "offered", is_record()
    )
    return (
        union_by_name(
            [
                input_lines,
                *map_concurrently(lines.sparkSession, ingest_dataset, schemas),
            ]
        )
        .groupBy("file_id", "dataset")
        .agg(
            (count_if("offered") - count("reason")).alias("accepted"),
            *(
                count_if(col("reason") == reason).alias(reason)
                for reason in REJECTION_REASONS
            ),
        )
    )


def declared_schema_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the archived delivery with the declared schemas and return outcome counts per file."""
    bronze_dir = resolve_output_folder(spark, output_dir, "declared-bronze")
    return ingest_with_schemas(
        read_table(spark, data_dir, "csv_lines"), DECLARED_SCHEMAS, bronze_dir
    )
