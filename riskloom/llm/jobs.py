"""Jobs that run each operator on its full table in ``data_dir`` and return compact result rows.

The tables are ``documents``, ``labels``, ``benchmark`` and ``embeddings``. A quarter of the documents
are marked ``held_out``. Classifiers never train on their labels, so they can be used for evaluation.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from riskloom.errors import ConfigurationError
from riskloom.llm import quality, secret_scan, toxicity
from riskloom.llm.decontamination import find_contamination
from riskloom.llm.language import fit_dictionaries, identify_language
from riskloom.llm.line_chunks import remove_repeated_chunks
from riskloom.llm.near_duplicates import group_near_duplicates
from riskloom.llm.packing import tokenize_into_pieces, assign_to_sequences
from riskloom.llm.sampling import held_out
from riskloom.llm.substrings import remove_repeated_substrings
from riskloom.llm.top_k import quantize, top_inner_products
from riskloom.sources.tables import read_table

PIECE_COLUMNS = (
    "doc_id",
    "piece",
    "start",
    "length",
    "ids_crc32",
    "sequence_id",
    "offset",
)


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ConfigurationError(
            f"Set TOKENIZER_DIR to the folder that holds {filename}"
        )
    return os.path.join(tokenizer_dir, filename)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return labels.select("doc_id", col(label_col).alias("label"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_into_pieces(
        _read_texts(spark, data_dir),
        resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir),
    )
    return assign_to_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    ).select(*PIECE_COLUMNS)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, and mark one per group."""
    return group_near_duplicates(_read_texts(spark, data_dir), shingle_words=4)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``language`` is ``und`` if the margin is too small."""
    docs = read_table(spark, data_dir, "documents")
    return identify_language(docs, fit_dictionaries(docs.filter(~held_out()))).select(
        "doc_id",
        held_out().alias("held_out"),
        col("best_language").alias("lang_pred"),
        col("margin").alias("score"),
        "language",
    )


def secret_spans(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """List each document's secrets, with counts and a digest of those in known formats."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    ranks_path = resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    return secret_scan.find_secrets(_read_texts(spark, data_dir), ranks_path).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_FORMATS
        ),
        sha2(serialize_spans(filter_by_kind(*secret_scan.SECRET_FORMATS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(col("secrets")).alias("spans"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 35 or more words; return counts and a digest of the remaining text."""
    digest = sha2("kept_text", 256).alias("kept_sha256")
    deduplicated = remove_repeated_substrings(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "longest_repeat"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those scoring 0.3 or higher."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _select_predictions(
        toxicity.score_toxicity(docs, model), "toxicity", toxicity.THRESHOLD
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the matched items and spans."""
    annotated = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id", "contaminated", "n_overlap", "item_ids", "overlaps"
    )


def repeated_line_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate blocks of lines across all texts, keeping the first occurrence."""
    deduplicated = remove_repeated_chunks(_read_texts(spark, data_dir))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", col("kept_text").alias("text")
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, excluding itself."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality and accept those scoring 0.7 or higher."""
    docs = _read_texts(spark, data_dir)
    model = quality.fit_quality(docs, read_training_labels(spark, data_dir, "quality"))
    return _select_predictions(
        quality.score_quality(docs, model), "quality", quality.THRESHOLD
    )


JOBS = {
    job.__name__: job
    for job in (
        packed_pieces,
        near_duplicate_groups,
        document_languages,
        secret_spans,
        repeated_passages,
        toxicity_scores,
        benchmark_overlaps,
        repeated_line_chunks,
        nearest_vectors,
        quality_scores,
    )
}


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents").select("doc_id", "text")


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    score = col(score_col)
    predicted = (score >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), score.alias("score"), predicted
    )
