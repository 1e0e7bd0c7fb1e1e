"""Detect credentials in text using known formats and the BPE compression ratio.

A BPE vocabulary averages three to five characters per token on prose or code, but fewer than two on
random strings. Digests and identifiers are excluded first, since they are not secrets regardless of
how they tokenize.
"""

import base64
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from riskloom.llm.documents import annotate

# Known formats: (pattern, capture group to check, minimum length of that group).
SECRET_FORMATS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
}
RANDOM_KIND = "random"
SECRET_KINDS = (*SECRET_FORMATS, RANDOM_KIND)

# Pre-tokenization pattern that byte-level BPE applies before merging.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# BPE merging takes superlinear time, so long strings are tokenized in chunks.
CHUNK_CHARS = 256

# Public values that look random: UUIDs, MD5 to SHA-512 in hex, and integrity attributes.
_DIGEST = re.compile(
    r"""(?<![0-9a-z]) (?:
        [0-9a-f]{8} (?:-[0-9a-f]{4}){3} -[0-9a-f]{12}
        | (?:0x)? (?:[0-9a-f]{32} | [0-9a-f]{40} | [0-9a-f]{56} | (?:[0-9a-f]{32}){2,4})
        | sha(?:1|256|384|512)-[0-9a-z+/]{27,86}=*
    ) (?![0-9a-z])""",
    re.IGNORECASE | re.VERBOSE,
)
# The parts of a name in snake case, camel case or a path.
_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
# An acronym, or syllables with at most five consonants between them.
_WORD = re.compile(
    "[a-z]{3,4}|(?:[^aeiouy]{0,5}[aeiouy])+[^aeiouy]{0,4}", re.IGNORECASE
)
_HEX = re.compile("[0-9a-f]{16}", re.IGNORECASE)


def find_secrets(
    docs: DataFrame,
    ranks_file: str,
    min_length: int = 20,
    max_chars_per_token: float = 2.0,
) -> DataFrame:
    """Add ``secrets``: ``(kind, start, end)`` spans in code points, sorted by start and then kind.

    Matches of ``SECRET_FORMATS`` are always reported. A run of at least ``min_length`` base64 or
    URL characters is reported as ``random`` if it is not a digest or identifier and has at most
    ``max_chars_per_token`` under the tiktoken vocabulary in ``ranks_file``.

    Each row is scanned independently, regardless of its id. A null or empty text has no spans.
    """
    kernel = partial(
        _scan_batches, Path(ranks_file).read_bytes(), min_length, max_chars_per_token
    )
    return annotate(
        docs, kernel, "secrets array<struct<kind: string, start: int, end: int>>"
    )


def redact(scanned: DataFrame, mask: str = "[REDACTED]") -> DataFrame:
    """Replace the spans found by ``find_secrets`` with ``mask``, merging overlapping spans."""
    return annotate(scanned, partial(_redact_batches, mask), "text string", "secrets")


def is_identifier(value: str) -> bool:
    """Check if ``value`` is mostly numbers and pronounceable words, with few undelimited breaks."""
    parts = _PART.findall(value)
    if all(part.isdigit() for part in parts):
        return True
    total_chars = sum(map(len, parts))
    transitions = len(parts) - len(re.findall("[A-Za-z0-9]+", value))
    readable_chars = sum(
        len(part) for part in parts if part.isdigit() or _WORD.fullmatch(part)
    )
    return (
        total_chars > 3.5 * transitions
        and readable_chars >= 0.8 * total_chars
        and not _HEX.search(value)
    )


def _scan_batches(
    ranks: bytes, min_length: int, max_ratio: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    merges = {
        base64.b64decode(t): int(rank)
        for t, rank in map(bytes.split, ranks.splitlines())
    }
    tokenizer = tiktoken.Encoding(
        "secrets", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )

    def is_random(value: str) -> bool:
        value = _DIGEST.sub("", value)
        if len(value) < min_length or is_identifier(value):
            return False
        chunks = (
            value[start : start + CHUNK_CHARS]
            for start in range(0, len(value), CHUNK_CHARS)
        )
        return len(value) <= max_ratio * sum(
            len(tokenizer.encode_ordinary(c)) for c in chunks
        )

    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        for kind, (pattern, group, min_group_length) in enumerate(
            SECRET_FORMATS.values()
        ):
            for row, match in _iter_matches(batch["text"], pattern):
                if len(match[group]) >= min_group_length:
                    findings[row].append((match.start(), kind, match.end()))
        for row, match in _iter_matches(
            batch["text"], rf"[A-Za-z0-9+/_-]{{{min_length},}}={{0,2}}"
        ):
            if is_random(match[0]):
                findings[row].append(
                    (match.start(), SECRET_KINDS.index(RANDOM_KIND), match.end())
                )
        yield {
            "secrets": [
                [(SECRET_KINDS[k], start, end) for start, k, end in sorted(row)]
                for row in findings
            ]
        }


def _iter_matches(texts: pa.Array, pattern: str) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` pairs, prefiltering texts with Arrow's much faster regex engine."""
    for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
        for match in re.finditer(pattern, texts[row].as_py(), re.ASCII):
            yield row, match


def _redact_batches(mask: str, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    def redact_text(text: str, spans: list[dict]) -> str:
        parts, position = [], 0
        for span in spans:
            if span["start"] >= position:
                parts += [text[position : span["start"]], mask]
            position = max(position, span["end"])
        return "".join([*parts, text[position:]])

    for batch in batches:
        yield {
            "text": list(
                map(
                    redact_text, batch["text"].to_pylist(), batch["secrets"].to_pylist()
                )
            )
        }
