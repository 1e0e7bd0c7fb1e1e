"""Five-stage ``riskloom.llm`` pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains the ``labels`` and
``benchmark`` tables. All stages but the last preserve the columns of ``docs``. Each result is
materialized to shared storage before the next stage reads it, so losing an executor never
triggers recomputation of an earlier stage.

Null and empty texts are not explicitly filtered out; any that reach packing become a single
separator token. Duplicate rows are reduced to one, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, struct, when
from pyspark.sql.types import StructField

from riskloom.llm.decontamination import find_contamination
from riskloom.llm.jobs import (
    PIECE_COLUMNS,
    resolve_tokenizer_path,
    read_training_labels,
)
from riskloom.llm.line_chunks import remove_repeated_chunks
from riskloom.llm.near_duplicates import drop_near_duplicates
from riskloom.llm.packing import tokenize_into_pieces, assign_to_sequences
from riskloom.llm.quality import THRESHOLD, fit_quality, score_quality
from riskloom.llm.scratch import materialize_for_application, temporary_tables
from riskloom.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality classifier score. Blank texts score the positive class prior."""
    model = fit_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    scored_df = score_quality(_pack_metadata(docs), model)
    return _unpack_metadata(scored_df.filter(col("quality") >= THRESHOLD), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update ``n_chars``, and drop documents with no lines left."""
    deduped_df = remove_repeated_chunks(_pack_metadata(docs)).filter(
        "n_removed < n_lines"
    )
    updated_text = when(col("n_removed") > 0, col("kept_text"))
    return _unpack_metadata(
        deduped_df, docs, text=updated_text, n_chars=length(updated_text)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-ID document per near-duplicate cluster (80% five-word shingle similarity)."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap any benchmark item."""
    flagged_df = find_contamination(
        _pack_metadata(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged_df.filter("NOT contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ``ids`` and position in a 2048-token sequence."""
    packed_df = assign_to_sequences(
        tokenize_into_pieces(docs, resolve_tokenizer_path("byte_bpe_50k.json"))
    )
    return packed_df.withColumn("ids_crc32", crc32("ids")).select(*PIECE_COLUMNS, "ids")


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", cut_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the materialized pieces."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, packing_stage) = STAGES
    with temporary_tables(spark) as materialize:
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_for_application(packing_stage(spark, docs, sf_dir))


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct so operator outputs cannot overwrite them."""
    return docs.select("doc_id", "text", struct("*").dropFields("text").alias("others"))


def _unpack_metadata(df: DataFrame, docs: DataFrame, **updates: Column) -> DataFrame:
    """Restore the columns of ``docs``, overriding values with ``updates`` where non-null."""

    def restore_column(field: StructField) -> Column:
        name = field.name.lower()
        value = col("text") if name == "text" else col("others")[field.name]
        if name in updates:
            value = coalesce(updates[name].cast(field.dataType), value)
        return value.alias(field.name)

    return df.select(*map(restore_column, docs.schema))
