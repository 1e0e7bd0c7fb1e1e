"""Detect text values in numeric CSV columns, which are then inferred as strings and not modelled."""

import csv

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, isnull, struct, when

from riskloom.functions.numeric import DECIMAL_PATTERN
from riskloom.operators.reshape import POSITION, VALUE, unpivot_expressions
from riskloom.sizing import collect_bounded, spread
from riskloom.sources.csv import parse_fields, string_schema
from riskloom.sources.delivery import is_header, is_record
from riskloom.sources.tables import create_local_df, read_table
from riskloom.sources.workspace import materialize


def find_type_conflicts(lines_df: DataFrame) -> DataFrame:
    """Find archived CSV columns that mix numbers and text, and report where the text occurs."""
    column_keys = ["dataset", POSITION]
    headers = _parse_headers(lines_df)
    field_names = [
        f"field_{i}" for i in range(max(map(len, headers.values()), default=1))
    ]
    records_df = spread(lines_df.filter(is_record()))
    fields_df = records_df.select(
        "dataset", "file_id", parse_fields("line", string_schema(field_names))
    )
    text_value = when(~col(VALUE).rlike(f"^ *(?:{DECIMAL_PATTERN}|NaN) *$"), col(VALUE))
    counts_df = materialize(
        unpivot_expressions(fields_df, field_names, "dataset", "file_id")
        .filter(col(VALUE).isNotNull())
        .groupBy(*column_keys, "file_id", text_value.alias("text"))
        .count()
    )
    numeric_counts_df = (
        counts_df.filter(isnull("text"))
        .groupBy(*column_keys)
        .agg(F.sum("count").alias("numbers"))
    )
    text_counts_df = counts_df.filter(isnotnull("text"))
    text_stats_df = text_counts_df.groupBy(*column_keys).agg(
        F.sum("count").alias("texts"),
        count_distinct("file_id").alias("files_with_text"),
        F.min("file_id").alias("first_file"),
    )
    text_mode_df = (
        text_counts_df.groupBy(*column_keys, "text")
        .agg((-F.sum("count")).alias("rarity"))
        .groupBy(*column_keys)
        .agg(F.min(struct("rarity", "text"))["text"].alias("commonest_text"))
    )
    names_df = create_local_df(
        lines_df.sparkSession,
        (
            (dataset, *indexed_name)
            for dataset, header in headers.items()
            for indexed_name in enumerate(header)
        ),
        f"dataset string, {POSITION} int, column_name string",
    )
    return (
        names_df.join(numeric_counts_df, column_keys)
        .join(text_stats_df, column_keys)
        .join(text_mode_df, column_keys)
        .drop(POSITION)
    )


def _parse_headers(lines_df: DataFrame) -> dict[str, list[str]]:
    headers_df = lines_df.filter(is_header()).select("dataset", "line").distinct()
    return {
        dataset: next(csv.reader([line]))
        for dataset, line in collect_bounded(headers_df, "headers")
    }


def csv_type_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that cause a numeric CSV column to be read as text and dropped from the model."""
    return find_type_conflicts(read_table(spark, data_dir, "csv_lines"))
