"""Detect benchmark contamination in training documents with substitution-tolerant spaced seeds.

An overlap is a window of 13 aligned terms in which a document and a benchmark item match on at
least 11. For any two substituted positions, one of the ``SEED_MASKS`` fits in the window while
skipping both. Joining on the masked hashes therefore finds every overlap, and each hit is then
verified by comparing the surrounding terms.

A size-capped Bloom filter drops nearly all seeds of clean text before the join. It is only a
prefilter: a benchmark that saturates it makes the join larger but does not change the result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    bit_or,
    coalesce,
    col,
    collect_set,
    element_at,
    explode,
    expr,
    get,
    greatest,
    least,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from riskloom.llm.documents import (
    ROW_KEY,
    join_annotations,
    take_columns,
    flat_map_batches,
    hash_join,
    select_keyed_texts,
    row_key,
)
from riskloom.llm.ragged import matrix_to_lists
from riskloom.llm.scratch import materialize_for_application, temporary_tables
from riskloom.llm.spans import GOLDEN_GAMMA, mix64, split_terms

WINDOW = 13
MIN_MATCHING_TERMS = 11
# A 0 marks a position that the seed ignores.
SEED_MASKS = ("1111111", "1110100111", "11001110101")
# Shorter items are skipped as common phrases. Items below MIN_MATCHING_TERMS must match in full.
MIN_ITEM_TERMS = 8
# The Bloom filter has one 64-bit word per seed, up to 32 MiB.
MAX_FILTER_WORDS = 1 << 22

# Each hit includes enough context to cover every window that contains its seed.
_LEFT_CONTEXT_TERMS = WINDOW - min(map(len, SEED_MASKS))
# Each seed sets four bits in one word, chosen by the 6-bit hash fields at these offsets.
_FILTER_SHIFTS = (40, 46, 52, 58)
_SEED_DDL = "seed bigint, position int, terms int, context array<int>"


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Annotate each document with its overlaps with ``benchmark`` (columns ``item_id, text``).

    Terms are lowercased runs of letters and digits. The added columns are:

    - ``overlaps``: merged half-open term ranges, and ``n_overlap``, the number of terms they cover;
    - ``item_ids``: the matched items. If several are identical around a hit, the smallest id is used;
    - ``contaminated``: whether there is any overlap.

    Each row is evaluated on its own text, regardless of its id. Null and empty texts on either side
    never match, and an empty benchmark marks all documents as clean.
    """
    with temporary_tables(docs.sparkSession) as materialize:
        benchmark_seeds = materialize(_build_benchmark_seeds(benchmark))
        kernel = partial(
            _generate_seeds,
            ROW_KEY,
            docs.sparkSession.sparkContext.broadcast(
                _build_bloom_filter(benchmark_seeds)
            ),
        )
        ddl = f"id_hash bigint, text_hash bigint, {_SEED_DDL}"
        doc_seeds = materialize(
            flat_map_batches(select_keyed_texts(docs, row_key()), kernel, ddl)
        )
        annotations = materialize_for_application(
            _verify_hits(hash_join(doc_seeds, benchmark_seeds, ["seed"]))
            .groupBy(*ROW_KEY)
            .agg(
                _merged(sort_array(collect_set("span"))).alias("overlaps"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )
    overlaps = coalesce("overlaps", array())
    return join_annotations(docs, annotations, row_key()).withColumns(
        {
            "overlaps": overlaps,
            "item_ids": coalesce("item_ids", array()),
            "n_overlap": aggregate(
                overlaps, lit(0), lambda acc, span: acc + span["end"] - span["start"]
            ),
            "contaminated": col("overlaps").isNotNull(),
        }
    )


def _build_benchmark_seeds(benchmark: DataFrame) -> DataFrame:
    items = select_keyed_texts(benchmark, {"item_id": col("item_id").cast("bigint")})
    required_matches = least("terms", lit(MIN_MATCHING_TERMS)).alias("needed")
    return (
        flat_map_batches(
            items,
            partial(_generate_seeds, ["item_id"], None),
            f"item_id bigint, {_SEED_DDL}",
        )
        .filter(col("terms") >= MIN_ITEM_TERMS)
        .groupBy("seed", col("context").alias("expected"), required_matches)
        .agg(F.min("item_id").alias("item_id"))
    )


def _build_bloom_filter(benchmark_seeds: DataFrame) -> np.ndarray:
    words = np.zeros(
        min(1 << benchmark_seeds.count().bit_length(), MAX_FILTER_WORDS), np.int64
    )
    bits = expr(
        " | ".join(
            f"shiftleft(1L, int((seed >> {shift}) & 63))" for shift in _FILTER_SHIFTS
        )
    )
    word_index = col("seed").bitwiseAND(len(words) - 1).alias("word")
    nonzero_words = (
        benchmark_seeds.groupBy(word_index).agg(bit_or(bits).alias("bits")).toArrow()
    )
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words


def _verify_hits(hits: DataFrame) -> DataFrame:
    """Return each ``span`` around a hit that has enough matching terms within one window."""

    def is_match(index: Column) -> Column:
        return (get("context", index) == get("expected", index)) & (
            get("context", index) != 0
        )

    def build_span(first: Column, index: Column) -> Column:
        last = get("equal", index + col("needed") - 1)
        offset = col("position") - _LEFT_CONTEXT_TERMS
        span = struct((offset + first).alias("start"), (offset + last + 1).alias("end"))
        return when(last - first < WINDOW, span)

    compared = hits.withColumn(
        "equal", F.filter(lit(list(range(_LEFT_CONTEXT_TERMS + WINDOW))), is_match)
    )
    spans = explode(array_compact(transform("equal", build_span)))
    return compared.select(*ROW_KEY, "item_id", spans.alias("span"))


def _merged(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        last = element_at(acc, -1)
        extended_last = last.withField("end", greatest(last["end"], span["end"]))
        merged = array_append(F.slice(acc, 1, size(acc) - 1), extended_last)
        has_gap = span["start"] > last["end"]
        return when(has_gap, array_append(acc, span)).otherwise(merged)

    return aggregate(spans, F.slice(spans, 1, 1), merge_span)


def _generate_seeds(
    key: list[str], wanted: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield seed hashes with their surrounding term hashes, zero-padded outside the text."""
    for batch in batches:
        terms = split_terms(batch["text"])
        hashes = terms.hashes()
        for mask in SEED_MASKS:
            seeds = np.full(
                max(len(hashes) - len(mask) + 1, 0), int(mask, 2), np.uint64
            )
            for offset in (offset for offset, bit in enumerate(mask) if bit == "1"):
                seeds = seeds * GOLDEN_GAMMA + hashes[offset : offset + len(seeds)]
            seeds = mix64(seeds).view(np.int64)
            hits = (
                np.arange(len(seeds))
                if wanted is None
                else _probe_bloom_filter(seeds, wanted.value)
            )
            rows = np.searchsorted(terms.bounds, hits, "right") - 1
            seed_in_bounds = hits + len(mask) <= terms.bounds[rows + 1]
            hits = hits[seed_in_bounds]
            rows = rows[seed_in_bounds]
            context_indices = hits[:, None] + np.arange(-_LEFT_CONTEXT_TERMS, WINDOW)
            context_mask = (context_indices >= terms.bounds[rows, None]) & (
                context_indices < terms.bounds[rows + 1, None]
            )
            context = (
                hashes.take(context_indices, mode="clip").astype(np.int32) | 1
            ) * context_mask
            yield take_columns(batch, rows, key) | {
                "seed": seeds[hits],
                "position": hits - terms.bounds[rows],
                "terms": terms.counts[rows],
                "context": matrix_to_lists(context),
            }


def _probe_bloom_filter(seeds: np.ndarray, words: np.ndarray) -> np.ndarray:
    bits = reduce(or_, (1 << (seeds >> shift & 63) for shift in _FILTER_SHIFTS))
    return np.flatnonzero(words[seeds & (len(words) - 1)] & bits == bits)
