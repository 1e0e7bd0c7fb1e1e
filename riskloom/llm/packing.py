"""Pack documents into training sequences without splitting those that fit (Ding et al., 2024).

    sequences = assemble_sequences(assign_to_sequences(tokenize_into_pieces(docs, tokenizer_file)))

Best-fit decreasing bin packing runs over the whole corpus, regardless of partitioning. Spark counts
the pieces of each length, ``best_fit`` builds a plan from that histogram, and each piece is
assigned a position from its rank among pieces of the same length.
"""

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    cbrt,
    ceil,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.errors import ConfigurationError
from riskloom.llm.best_fit import Placement, best_fit_decreasing
from riskloom.llm.documents import doc_id, flat_map_batches, select_keyed_texts
from riskloom.llm.encoding import Encoder
from riskloom.llm.ragged import (
    counts_to_offsets,
    counts_to_parent_indices,
    concat_ranges,
)
from riskloom.llm.scratch import materialize_for_application
from riskloom.llm.spans import to_binary_array
from riskloom.sizing import MEBIBYTE
from riskloom.sources.tables import create_local_df

MAX_SEQUENCE_LENGTH = 2048


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    separator: int = 0,
) -> DataFrame:
    """Tokenize once into a materialized table of ``doc_id, piece, start, length, ids``.

    Each document is encoded as its token ids followed by ``separator``, so a null or empty text
    yields just the separator. Only documents longer than ``capacity`` are split: the first piece
    holds the remainder and the rest are full. ``ids`` holds little-endian unsigned 32-bit integers.
    Every row is a separate document, even if it is a duplicate or its id is null.
    """
    if capacity < 1:
        raise ConfigurationError("The capacity must be at least one token")
    kernel = partial(
        _tokenize_batches, Path(tokenizer_file).read_text("utf-8"), capacity, separator
    )
    texts = select_keyed_texts(docs, {"doc_id": doc_id()})
    ddl = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return materialize_for_application(
        flat_map_batches(texts, kernel, ddl, 2 * MEBIBYTE)
    )


def assign_to_sequences(
    pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH
) -> DataFrame:
    """Add ``sequence_id``, consecutive from 0, and the ``offset`` of each piece in its sequence.

    Only ``doc_id``, ``piece`` and ``length`` are read. Other columns are shuffled once, so drop
    those that are not needed. Ties between pieces of equal length are broken by id, not by row
    order.
    """
    spark = pieces.sparkSession
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ConfigurationError(f"Every piece must have from 1 to {capacity} tokens")
    ddl = ", ".join(f"{name} bigint" for name in Placement._fields)
    plan = create_local_df(spark, best_fit_decreasing(histogram, capacity), ddl)
    joined = _rank_within_length(pieces, histogram).join(broadcast(plan), "length")
    passthrough_columns = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    return joined.filter("rank >= first_rank AND rank < end_rank").select(
        *(col("row")[name].alias(name) for name in passthrough_columns),
        expr("first_bin + (rank - first_rank) div per_bin").alias("sequence_id"),
        expr("first_offset + (rank - first_rank) % per_bin * length").alias("offset"),
    )


def assemble_sequences(assigned_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        assigned_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), pieces)
        .select(
            "sequence_id",
            "length",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def _rank_within_length(pieces: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the n pieces of each length in hash buckets, so that no single task sorts them all.

    A piece with its ids is far larger than a bucket's count, so buckets hold only cbrt(n) pieces.
    """
    counts = create_local_df(
        pieces.sparkSession, histogram.items(), "length bigint, pieces bigint"
    )

    def assign_buckets(*columns: Column | str) -> DataFrame:
        hashed = pieces.select(
            "length", xxhash64("doc_id", "piece").alias("draw"), *columns
        )
        bucket = pmod("draw", ceil(col("pieces") / cbrt("pieces")))
        return hashed.join(broadcast(counts), "length").withColumn("slice", bucket)

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    bucket_offsets = (
        assign_buckets()
        .groupBy("length", "slice")
        .count()
        .withColumn("earlier", preceding_count)
    )
    bucketed = assign_buckets(struct("*").alias("row")).join(
        bucket_offsets.hint("shuffle_hash"), ["length", "slice"]
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "slice").orderBy("draw")
    )
    return bucketed.select(
        "row", "length", (col("earlier") + rank_in_bucket - 1).alias("rank")
    )


def _tokenize_batches(
    definition: str, capacity: int, separator: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    encoder = None
    for batch in batches:
        encoder = encoder or Encoder(definition)
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], separator).astype("<u4")
        doc_lengths = np.diff(offsets) + 1
        piece_counts = -(-doc_lengths // capacity)
        doc_index = counts_to_parent_indices(piece_counts)
        piece_index = concat_ranges(0, piece_counts)
        end = (
            doc_lengths[doc_index]
            - (piece_counts[doc_index] - 1 - piece_index) * capacity
        )
        start = np.maximum(end - capacity, 0)
        yield {
            "doc_id": batch["doc_id"].take(doc_index),
            "piece": piece_index,
            "start": start,
            "length": end - start,
            "ids": to_binary_array(ids, counts_to_offsets(end - start)),
        }
