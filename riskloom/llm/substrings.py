"""Remove repeated substrings, found level by level by doubling the window length.

A window can only be repeated if every shorter window inside it is. Each level therefore counts
windows of one length in the remaining candidate passages, prunes those that occur once, and doubles
the length for the rest, until no candidates remain. For ``min_words`` of 35 the lengths are 9, 18,
35, 70, 140 and so on.

- Below ``min_words``, each window of ``min_words`` is represented by one probe: the minimizer
  (lowest-hash sub-window of half the length) of its probe at the next level. Identical windows
  select identical probes, so no repeat is missed, while adjacent windows usually share a probe, so
  only about a tenth of all positions are shuffled.
- At ``min_words``, every remaining window is counted by its 128-bit fingerprint. The repeated ones
  are removed from the text.
- Higher levels measure the length of the repeats, which distinguishes boilerplate from duplicates.

Each level looks for unique windows rather than repeated ones. That is a plain aggregation with a
map-side combine, so even a passage found in a third of all documents causes no task skew.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    first,
    lit,
    sort_array,
    struct,
    when,
)

from riskloom.errors import ConfigurationError
from riskloom.llm.documents import (
    TEXT_KEY,
    annotate,
    join_annotations,
    take_columns,
    flat_map_batches,
    select_keyed_texts,
    text_key,
)
from riskloom.llm.ragged import (
    spans_to_mask,
    counts_to_parent_indices,
    find_run_offsets,
    segment_sums,
)
from riskloom.llm.scratch import materialize_for_application, temporary_tables
from riskloom.llm.spans import split_runs, compute_rolling_hashes
from riskloom.operators.reshape import union_by_name

# Shorter windows repeat by chance so often that counting them would prune few candidates.
MIN_PROBE_WORDS = 8

_PASSAGE_KEY = [*TEXT_KEY, "offset"]
_PASSAGE_DDL = "text_hash bigint, text_check bigint, offset int"


def remove_repeated_substrings(docs: DataFrame, min_words: int = 35) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that occurs more than once.

    Words are split on ASCII whitespace and compared without normalization. Repeats are detected on
    the original input, and every occurrence is removed, including those within a single document.
    Adds the following columns:

    - ``repeats``: null, or a struct of ``copied`` (the whole text is duplicated), ``spans`` (word
      ranges repeated in this or another text) and ``level`` (the last level with a repeat);
    - ``kept_text``: the remaining words, joined by single spaces; empty for a null text;
    - ``n_words`` and ``n_removed``;
    - ``longest_repeat``: ``min_words`` times the highest power of two at which the document still
      has a repeated window, or 0.

    Document IDs are ignored, so a duplicate row counts as a duplicate text.
    """
    if min_words < 1:
        raise ConfigurationError("A window must have at least one word")
    docs_with_repeats = join_annotations(
        docs, _find_repeats(docs, min_words), text_key()
    )
    ddl = "kept_text string, n_words bigint, n_removed bigint, longest_repeat bigint"
    return annotate(
        docs_with_repeats, partial(_remove_repeated_spans, min_words), ddl, "repeats"
    )


def get_probe_lengths(min_words: int) -> list[int]:
    """Return ascending probe lengths up to ``min_words``, each half of the next, rounded up."""
    lengths = [min_words]
    while (half := -(-lengths[0] // 2)) >= MIN_PROBE_WORDS:
        lengths.insert(0, half)
    return lengths


def _find_repeats(docs: DataFrame, min_words: int) -> DataFrame:
    """Return the duplicate flag, repeated spans and last level of each text that has a repeat."""
    probe_lengths = get_probe_lengths(min_words)
    grouped_texts = select_keyed_texts(docs, text_key()).groupBy(*TEXT_KEY)
    passages = grouped_texts.agg(lit(0).alias("offset"), first("text").alias("text"))
    match_dfs = [grouped_texts.agg((F.count("*") > 1).alias("copied")).filter("copied")]
    with temporary_tables(docs.sparkSession) as store:
        for length in chain(probe_lengths, (min_words << level for level in count(1))):
            nested = [size for size in probe_lengths if size >= length] or [length]
            passages = store(_find_candidate_passages(passages, nested))
            match_dfs.append(passages.drop("text").withColumn("level", lit(length)))
            if length >= min_words:
                passages = passages.filter(col("words") >= 2 * length)
            if passages.isEmpty():
                break
        span = expr("struct(offset AS start, offset + words AS end)")
        repeats = struct(
            F.max("copied").isNotNull().alias("copied"),
            sort_array(collect_list(when(col("level") == min_words, span))).alias(
                "spans"
            ),
            F.max("level").alias("level"),
        )
        confirmed_df = union_by_name(match_dfs).filter(
            f"copied OR level >= {min_words}"
        )
        return materialize_for_application(
            confirmed_df.groupBy(*TEXT_KEY).agg(repeats.alias("repeats"))
        )


def _find_candidate_passages(passages: DataFrame, nested: list[int]) -> DataFrame:
    """Return the maximal passages whose windows of ``nested[-1]`` words all have repeated probes."""
    passages = passages.select(*_PASSAGE_KEY, "text")
    ddl = f"hash bigint, check bigint, {_PASSAGE_DDL}, start int, end int"
    location_aggs = [
        first(name).alias(name) for name in (*_PASSAGE_KEY, "start", "end")
    ]
    unique_spans_df = (
        flat_map_batches(passages, partial(_generate_probes, nested), ddl)
        .groupBy("hash", "check")
        .agg(F.count("*").alias("occurrences"), *location_aggs)
        .filter("occurrences = 1")
        .repartition(*_PASSAGE_KEY)
        .groupBy(*_PASSAGE_KEY)
        .agg(collect_list(struct("start", "end")).alias("struck"))
    )
    joined_df = passages.join(
        unique_spans_df.hint("shuffle_hash"), _PASSAGE_KEY, "left"
    )
    return flat_map_batches(
        joined_df,
        partial(_split_passages, nested[-1]),
        f"{_PASSAGE_DDL}, words int, text string",
    )


def _generate_probes(
    nested: list[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield each probe of ``nested[0]`` words with the range of windows that it represents."""
    for batch in batches:
        words = split_runs(batch["text"])
        hashes = words.hashes()
        windows, counts = words.windows(nested[-1])
        minimizers = windows
        fingerprints = compute_rolling_hashes(hashes, nested[0])
        for outer, inner in pairwise(reversed(nested)):
            inner_hashes = (
                fingerprints
                if inner == nested[0]
                else compute_rolling_hashes(hashes, inner)
            )
            minimizers = _sliding_argmin(inner_hashes, outer - inner + 1)[minimizers]
        runs = find_run_offsets(minimizers)
        probes = minimizers[runs[:-1]]
        rows = counts_to_parent_indices(counts)[runs[:-1]]
        check_hashes = np.zeros(len(probes), np.uint64)
        if len(nested) == 1:
            check_hashes = compute_rolling_hashes(words.hashes(seed=1), nested[0])[
                probes
            ]
        start = windows[runs[:-1]] - words.bounds[rows]
        yield take_columns(batch, rows, _PASSAGE_KEY) | {
            "hash": fingerprints[probes].view(np.int64),
            "check": check_hashes.view(np.int64),
            "start": start,
            "end": start + np.diff(runs),
        }


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum in each window of ``width`` hashes; ties go to the first."""
    index_mask = np.uint64(0xFFFFFFFF)
    keys = hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while step := min(covered, width - covered):
        keys = np.minimum(keys[:-step], keys[step:])
        covered = covered + step
    return (keys & index_mask).view(np.int64)


def _split_passages(length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        words = split_runs(batch["text"])
        windows, counts = words.windows(length)
        is_candidate = ~spans_to_mask(batch["struck"], words.bounds)[windows]
        windows = windows[is_candidate]
        rows = counts_to_parent_indices(counts)[is_candidate]
        runs = find_run_offsets(windows - np.arange(len(windows)), rows)
        starts = windows[runs[:-1]]
        sizes = np.diff(runs) + length - 1
        rows = rows[runs[:-1]]
        yield take_columns(batch, rows, TEXT_KEY) | {
            "offset": batch["offset"].to_numpy()[rows] + starts - words.bounds[rows],
            "words": sizes,
            "text": words.excerpts(starts, starts + sizes - 1),
        }


def _remove_repeated_spans(
    min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in batches:
        words = split_runs(batch["text"])
        copied, spans, level = batch["repeats"].flatten()
        is_duplicate = np.asarray(copied.fill_null(False)) & (words.counts >= min_words)
        is_removed = spans_to_mask(spans, words.bounds) | np.repeat(
            is_duplicate, words.counts
        )
        longest = level.fill_null(0).to_numpy().astype(np.int64)
        longest[is_duplicate] = min_words << np.log2(
            words.counts[is_duplicate] // min_words
        ).astype(np.int64)
        yield {
            "kept_text": words.joined(~is_removed, " "),
            "n_words": words.counts,
            "n_removed": segment_sums(is_removed, words.bounds),
            "longest_repeat": longest,
        }
