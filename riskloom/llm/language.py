"""Identify a text's language by finding the dictionary that compresses it best.

Each language has a zstandard raw-content dictionary of its top words by document frequency. Case,
digits and punctuation carry little signal, so they are removed from both dictionaries and texts.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    desc,
    explode,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from riskloom.llm.documents import annotate
from riskloom.llm.sampling import sample_labelled_documents

UNDETERMINED = "und"
# Uses lazy matching. Faster levels miss short words; slower ones improve neither ratio nor accuracy.
COMPRESSION_LEVEL = 6
# Compress in chunks, or a long text would mostly match against itself instead of the dictionary.
CHUNK_BYTES = 4096
# Rank each language's words in this many hash buckets, so no task processes a whole language.
SHARES = 128


def fit_dictionaries(
    docs: DataFrame, sample_rows: int = 4000, vocab_size: int = 16_384
) -> dict[str, bytes]:
    """Build a dictionary of about ``vocab_size`` words per non-null ``lang`` whose texts have letters.

    Each is fitted on the full text of about ``sample_rows`` documents in that language.
    """
    labels = docs.select("doc_id", col("lang").cast("string").alias("label"))
    # Scripts without spaces produce long runs of letters, which are split into several words.
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}]{1,24}"), 0)
    bucket_window = Window.partitionBy("label", pmod(xxhash64("word"), lit(SHARES)))
    top_words = (
        sample_labelled_documents(docs, labels, sample_rows, per_label=True)
        .select("label", explode(array_distinct(words)).alias("word"))
        .groupBy("label", "word")
        .count()
        .withColumn(
            "rank",
            row_number().over(bucket_window.orderBy(desc("count"), F.hash("word"))),
        )
        .filter(col("rank") <= -(-vocab_size // SHARES))
    )
    # Put the most frequent words last, where back-references to them are shortest.
    words_by_language = defaultdict(list)
    for _, word, language in sorted(
        top_words.select("count", "word", "label").collect()
    ):
        words_by_language[language].append(word)
    return {
        language: f" {' '.join(words_by_language[language])} ".encode()
        for language in sorted(words_by_language)
    }


def identify_language(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.04
) -> DataFrame:
    """Add ``best_language``, its ``margin`` and the final ``language``, using only the text.

    The margin is the best dictionary's relative size reduction over the runner-up, from 0 to 1.
    The runner-up can be the no-dictionary baseline, so unknown languages get a small margin.
    Below ``min_margin``, ``language`` is ``und``. Ties are broken alphabetically by language.

    Texts that are null or have no letters get ``und`` in both columns and a margin of 0, as do all
    texts when ``dictionaries`` is empty. Duplicate rows get the same result.
    """
    kernel = partial(
        _identify_language_batches, dict(sorted(dictionaries.items())), min_margin
    )
    return annotate(
        docs, kernel, "best_language string, margin double, language string"
    )


def _identify_language_batches(
    dictionaries: dict[str, bytes], min_margin: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    languages = np.array([*dictionaries, UNDETERMINED])
    compressors = [
        _build_compressor(content) for content in (*dictionaries.values(), b"")
    ]
    frame_overhead = len(compressors[-1].compress(b""))
    for batch in batches:
        rows = np.flatnonzero(pc.match_substring_regex(batch["text"], r"\pL"))
        best = np.full(len(batch), -1)
        margin = np.zeros(len(batch))
        if dictionaries and len(rows):
            chunks, starts = _normalize_and_chunk(batch["text"].take(rows))
            sizes = np.array(
                [[len(c.compress(chunk)) for chunk in chunks] for c in compressors]
            )
            sizes = np.add.reduceat(sizes - frame_overhead, starts, axis=1)
            best[rows] = sizes[:-1].argmin(axis=0)
            runner_up_size = np.sort(sizes, axis=0)[1]
            bytes_saved = np.maximum(runner_up_size - sizes[:-1].min(axis=0), 0)
            margin[rows] = bytes_saved / runner_up_size
        predicted = np.where(margin >= min_margin, best, -1)
        yield {
            "best_language": languages[best],
            "margin": margin,
            "language": languages[predicted],
        }


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dictionary if content else None, write_content_size=False
    )


def _normalize_and_chunk(texts: pa.Array) -> tuple[list[bytes], list[int]]:
    """Return chunks of lowercased, single-spaced words and the index of each text's first chunk."""
    separator_pattern = r"[^\pL\pM]{2,}|[^\pL\pM ]"
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), separator_pattern, " "
    )
    chunks, starts = [], []
    for text in normalized.cast(pa.large_binary()).to_pylist():
        padded = b" %b " % text.strip()
        starts.append(len(chunks))
        chunks += [
            padded[offset : offset + CHUNK_BYTES]
            for offset in range(0, len(padded), CHUNK_BYTES)
        ]
    return chunks, starts
