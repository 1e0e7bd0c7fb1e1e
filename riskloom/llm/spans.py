"""Split a batch of texts into words or lines and hash them, without a Python object per word."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.ragged import (
    counts_to_offsets,
    concat_ranges,
    segment_sums,
    to_list_array,
)

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_FACTORS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_SPACES = string.whitespace.encode()
_LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Byte class lookup tables for ``split_runs``. Class 0 marks delimiters.
NON_SPACE = bytes(byte not in _SPACES for byte in range(256))
ALPHANUMERIC = bytes(byte in _LETTERS for byte in range(256))
WORDS_AND_SYMBOLS = bytes(map(sum, zip(NON_SPACE, ALPHANUMERIC)))


@dataclass(frozen=True)
class Spans:
    """Byte ranges of ``data``. Spans from ``bounds[i]`` to ``bounds[i + 1]`` belong to text i."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each window of ``length`` spans, and the count per text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each span, reading eight bytes at a time."""
        sizes = self.ends - self.starts
        n_blocks = sizes // 8 + 1
        block_index = concat_ranges(0, n_blocks)
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        offsets = np.repeat(self.starts, n_blocks) + 8 * block_index
        values = (
            uint64_view[offsets]
            & _LOW_BYTES[np.minimum(np.repeat(self.ends, n_blocks) - offsets, 8)]
        )
        keys = mix64(
            np.arange(n_blocks.max(initial=0), dtype=np.uint64)
            + np.uint64((seed + 1) << 32)
        )
        return mix64(
            segment_sums(mix64(values ^ keys[block_index]), counts_to_offsets(n_blocks))
            + sizes.astype(np.uint64)
        )

    def excerpts(self, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """Return the text from each span in ``first`` through the matching span in ``last``."""
        sizes = self.ends[last] - self.starts[first]
        return strings(
            self.data[concat_ranges(self.starts[first], sizes)],
            counts_to_offsets(sizes),
        )

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        offsets = np.column_stack(
            [self.starts[selection], self.ends[selection]]
        ).ravel()
        spans_and_gaps = strings(self.data, np.append(offsets, len(self.data)))
        return spans_and_gaps.take(np.arange(0, len(offsets), 2))

    def joined(self, mask: np.ndarray, separator: str) -> pa.Array:
        """Rebuild each text by joining the spans selected by ``mask`` with ``separator``."""
        texts = to_list_array(
            self.strings(mask), counts_to_offsets(segment_sums(mask, self.bounds))
        )
        return pc.binary_join(texts, pa.scalar(separator, pa.large_string()))


def to_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets; the inverse of ``to_utf8_buffer``."""
    return to_binary_array(data, offsets).view(pa.large_string())


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of the values between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def classify_bytes(data: np.ndarray, classes: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(classes), np.uint8)


def split_runs(texts: pa.Array, classes: bytes = NON_SPACE) -> Spans:
    """Split texts into maximal runs of one byte class. By default, split on ASCII whitespace."""
    data, offsets = to_utf8_buffer(texts)
    class_ids = classify_bytes(data, classes)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[offsets] = True
    run_offsets = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(class_ids[run_offsets[:-1]])
    starts = run_offsets[token_runs]
    return Spans(
        data, starts, run_offsets[token_runs + 1], np.searchsorted(starts, offsets)
    )


def split_terms(texts: pa.Array) -> Spans:
    """Split texts into lowercase alphanumeric terms, so matching ignores case and punctuation."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\x00-\x7F\pL\pM\pN]", " "
    )
    return split_runs(normalized, ALPHANUMERIC)


def split_lines(texts: pa.Array) -> Spans:
    """Split texts on line feeds. A text with n line feeds always has n + 1 lines."""
    data, offsets = to_utf8_buffer(texts)
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.concatenate([offsets[:-1], newlines + 1]))
    ends = np.sort(np.concatenate([newlines, offsets[1:]]))
    return Spans(
        data, starts, ends, np.searchsorted(newlines, offsets) + np.arange(len(offsets))
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = values ^ (values >> np.uint64(30))
    values *= MIX_FACTORS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_FACTORS[1]
    values ^= values >> np.uint64(31)
    return values


def compute_rolling_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Compute rolling hashes in log(length) passes. Element i covers ``hashes[i : i + length]``."""
    width = 1
    while width < length:
        step = min(width, length - width)
        hashes = mix64(hashes[:-step] * GOLDEN_GAMMA + hashes[step:])
        width += step
    return hashes
