"""Deduplicate repeated blocks of lines across the corpus, such as footers, menus and licences.

Uses content-defined chunking: texts are split after each line where a rolling hash of the line
hashes has a local minimum. A boundary depends only on a few neighbouring lines, so a block is split
the same way wherever it appears. Two minima are never adjacent, so every chunk has several lines
and a common line is never removed on its own.

Hashes only identify candidates, and only candidate chunks are shuffled for an exact comparison.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    collect_list,
    collect_set,
    isnull,
    size,
    sort_array,
    struct,
)

from riskloom.errors import ConfigurationError
from riskloom.llm.documents import (
    ROW_KEY,
    annotate,
    join_annotations,
    take_columns,
    doc_id,
    flat_map_batches,
    hash_join,
    select_keyed_texts,
    row_key,
)
from riskloom.llm.ragged import (
    spans_to_mask,
    counts_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from riskloom.llm.scratch import (
    Materializer,
    materialize_for_application,
    temporary_tables,
)
from riskloom.llm.spans import GOLDEN_GAMMA, Spans, mix64, split_lines

_CHUNK_DDL = "id_hash bigint, text_hash bigint, start int, end int"


def remove_repeated_chunks(
    docs: DataFrame, window: int = 2, radius: int = 1
) -> DataFrame:
    """Keep only the first occurrence of each distinct chunk, ordered by ``doc_id`` and position.

    The rolling hash covers ``window`` lines, and a boundary is its minimum within ``radius`` lines.
    Chunks have at least ``radius + 1`` lines, and ``2 * radius + 1`` on average. The added columns
    are ``removed_lines`` (half-open ranges, or null), ``kept_text``, ``n_lines`` and ``n_removed``.

    Lines are split on line feeds and compared byte by byte. Single-line texts (including null or
    empty ones) and whitespace-only chunks are always kept. Null ids sort last. Rows with the same
    id and text are treated as one document and get the same result.
    """
    if min(window, radius) < 1:
        raise ConfigurationError("The window and the radius must be at least one line")
    with temporary_tables(docs.sparkSession) as materialize:
        candidates = materialize(
            _find_candidate_chunks(docs, window, radius, materialize)
        )
        duplicates = materialize_for_application(
            _find_duplicate_chunks(docs, candidates)
        )
    ddl = "kept_text string, n_lines bigint, n_removed bigint"
    return annotate(
        join_annotations(docs, duplicates, row_key()),
        _remove_duplicate_lines,
        ddl,
        "removed_lines",
    )


def find_chunk_ends(lines: Spans, window: int, radius: int) -> np.ndarray:
    """Return the index of the last line of each chunk."""
    hashes = lines.hashes()
    lines_before = concat_ranges(0, lines.counts)
    lines_after = np.repeat(lines.counts, lines.counts) - 1 - lines_before
    rolling = hashes
    for lag in range(1, window):
        rolling = mix64(
            rolling * GOLDEN_GAMMA + np.roll(hashes, lag) * (lines_before >= lag)
        )
    is_boundary = (lines_before >= radius) & (lines_after > radius)
    for distance in range(1, radius + 1):
        is_boundary &= (rolling < np.roll(rolling, distance)) & (
            rolling < np.roll(rolling, -distance)
        )
    return np.flatnonzero(is_boundary | (lines_after == 0))


def _find_candidate_chunks(
    docs: DataFrame, window: int, radius: int, materialize: Materializer
) -> DataFrame:
    """Return each document's chunks whose hash occurs more than once in the corpus."""
    kernel = partial(_chunks, window, radius)
    chunks = materialize(
        flat_map_batches(
            select_keyed_texts(docs, row_key()), kernel, f"{_CHUNK_DDL}, hash bigint"
        )
    )
    duplicate_hashes = chunks.groupBy("hash").count().filter("count > 1").select("hash")
    candidates = hash_join(chunks, materialize(duplicate_hashes), ["hash"])
    return candidates.groupBy(*ROW_KEY).agg(
        collect_set(struct("start", "end")).alias("suspects")
    )


def _find_duplicate_chunks(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Group candidates by content and return the line ranges of all but the first occurrence."""
    texts = hash_join(
        select_keyed_texts(docs, row_key() | {"doc_id": doc_id()}), candidates, ROW_KEY
    )
    line_range = struct("start", "end").alias("lines")
    sort_key = struct(isnull("doc_id"), "doc_id", *ROW_KEY, line_range)
    first_occurrences = (
        flat_map_batches(
            texts,
            _extract_chunk_contents,
            f"{_CHUNK_DDL}, doc_id bigint, content binary",
        )
        .groupBy("content")
        .agg(F.min(sort_key).alias("first"))
        .select("first.*")
        .groupBy(*ROW_KEY)
        .agg(collect_list("lines").alias("firsts"))
    )
    duplicate_ranges = coalesce(array_except("suspects", "firsts"), "suspects")
    annotations = candidates.join(first_occurrences, ROW_KEY, "left")
    annotations = annotations.select(
        *ROW_KEY, sort_array(duplicate_ranges).alias("removed_lines")
    )
    return annotations.filter(size("removed_lines") > 0)


def _chunks(
    window: int, radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        lines = split_lines(batch["text"])
        last = find_chunk_ends(lines, window, radius)
        first = np.append(0, last[:-1] + 1)
        byte_offsets = np.column_stack([lines.starts[first], lines.ends[last]]).ravel()
        non_blank = np.maximum.reduceat(
            np.append(lines.data, np.uint8(0)), byte_offsets
        )[::2] > ord(" ")
        first, last = (indices[non_blank & (last > first)] for indices in (first, last))
        rows = counts_to_parent_indices(lines.counts)[first]
        chunks = Spans(
            lines.data, lines.starts[first], lines.ends[last], np.array([0, len(rows)])
        )
        yield take_columns(batch, rows, ROW_KEY) | {
            "start": first - lines.bounds[rows],
            "end": last + 1 - lines.bounds[rows],
            "hash": chunks.hashes().view(np.int64),
        }


def _extract_chunk_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        lines = split_lines(batch["text"])
        rows = counts_to_parent_indices(batch["suspects"].value_lengths().to_numpy())
        start, end = (
            field.to_numpy() for field in batch["suspects"].flatten().flatten()
        )
        content = lines.excerpts(
            lines.bounds[rows] + start, lines.bounds[rows] + end - 1
        )
        columns = {"start": start, "end": end, "content": content}
        yield take_columns(batch, rows, [*ROW_KEY, "doc_id"]) | columns


def _remove_duplicate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        lines = split_lines(batch["text"])
        is_removed = spans_to_mask(batch["removed_lines"], lines.bounds)
        yield {
            "kept_text": lines.joined(~is_removed, "\n"),
            "n_lines": lines.counts,
            "n_removed": segment_sums(is_removed, lines.bounds),
        }
