"""Encode texts as token ids, tokenizing each distinct word only once.

Byte-level BPE never merges across the space before a word or the punctuation after it, so a text's
ids are the concatenation of its segments' ids. Most segments are cache hits, which makes this
several times faster than encoding each text separately. Other tokenizer types fall back to encoding
whole texts.
"""

import codecs
import string
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from riskloom.llm.ragged import counts_to_offsets, find_run_offsets, to_list_array
from riskloom.llm.spans import classify_bytes, strings, to_utf8_buffer
from riskloom.sizing import MEBIBYTE

CACHE_BYTES = 24 * MEBIBYTE
BYTES_PER_CALL = 1024

_TOKEN_IDS_TYPE = pa.list_(pa.uint32())
_ASCII_WORD = (string.ascii_letters + string.digits).encode()
# Also includes UTF-8 lead bytes that can never start a whitespace character.
_WORD_START = _ASCII_WORD + bytes([*range(0xC3, 0xE1), *range(0xE4, 0xF5)])
# Segments that the pre-tokenizer would not split, so they can bypass it.
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ɏΑ-Ρα-ωА-я]+$"
# The characters that represent each byte in a byte-level vocabulary. 0xFF never occurs in UTF-8.
_ALPHABET = sorted(pre_tokenizers.ByteLevel.alphabet())
_SUBSTITUTE_CHARS = (char for char in _ALPHABET if ord(char) > 255)
_BYTE_TO_UNICODE = "".join(
    chr(b) if chr(b) in _ALPHABET else next(_SUBSTITUTE_CHARS) for b in range(256)
)


class Encoder:
    """Caching encoder that returns the ids of ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._merges_only = Tokenizer(self._tokenizer.model)
        vocabulary = self._tokenizer.get_vocab()
        self._splits = _supports_segmented_encoding(self._tokenizer, vocabulary)
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offsets into them."""
        if not self._splits:
            ids = pa.array(
                [self._ids(texts.slice(row, 1)) for row in range(len(texts))],
                _TOKEN_IDS_TYPE,
            )
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        data, offsets = to_utf8_buffer(texts)
        split_points = _find_safe_split_points(data, offsets)
        segments = strings(data, split_points).dictionary_encode()
        ids = self._look_up(segments.dictionary).take(segments.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(split_points, offsets)],
        )

    def _look_up(self, segments: pa.Array) -> pa.Array:
        table_indices = np.full(len(segments) + 1, -1)
        cache_to_segment = (
            pc.index_in(self._known, value_set=segments)
            .fill_null(len(segments))
            .to_numpy()
        )
        table_indices[cache_to_segment] = np.arange(len(cache_to_segment))
        misses = np.flatnonzero(table_indices[:-1] < 0)
        is_plain_word = np.asarray(
            pc.match_substring_regex(segments.take(misses), _PLAIN_WORD)
        )
        misses = np.concatenate([misses[is_plain_word], misses[~is_plain_word]])
        table_indices[misses] = len(cache_to_segment) + np.arange(len(misses))
        new_segments = segments.take(misses)
        word_ids = self._encode_each(
            new_segments[: is_plain_word.sum()], self._word_ids
        )
        other_ids = self._encode_each(new_segments[is_plain_word.sum() :], self._ids)
        id_table = pa.concat_arrays([self._known_ids, word_ids, other_ids])
        if self._known.nbytes + new_segments.nbytes + id_table.nbytes <= CACHE_BYTES:
            self._known, self._known_ids = (
                pa.concat_arrays([self._known, new_segments]),
                id_table,
            )
        return id_table.take(table_indices[:-1])

    def _encode_each(
        self, segments: pa.Array, encode: Callable[[pa.Array], list]
    ) -> pa.Array:
        """Encode segments in batches, then recover their boundaries from token byte lengths."""
        flat_ids, (_, offsets) = [], to_utf8_buffer(segments)
        for start, end in pairwise(find_run_offsets(offsets[1:] // BYTES_PER_CALL)):
            flat_ids += encode(segments.slice(start, end - start))
        ids = np.array(flat_ids, np.uint32)
        return to_list_array(
            ids, np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        )

    def _ids(self, segments: pa.Array) -> list[int]:
        texts = segments.to_pylist()
        return self._tokenizer.encode(
            texts, is_pretokenized=True, add_special_tokens=False
        ).ids

    def _word_ids(self, words: pa.Array) -> list[int]:
        """Apply BPE merges to many words in one call, separated by a byte that never merges."""
        joined = b"\xff".join(words.cast(pa.large_binary()).to_pylist())
        byte_level_text, _ = codecs.charmap_decode(joined, "strict", _BYTE_TO_UNICODE)
        separator_id = self._merges_only.token_to_id(_BYTE_TO_UNICODE[-1])
        return [
            token_id
            for token_id in self._merges_only.encode(byte_level_text).ids
            if token_id != separator_id
        ]


def _find_safe_split_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the text boundaries plus positions where the byte-level pre-tokenizer always splits."""

    def match_bytes(byte_set: bytes) -> np.ndarray:
        return classify_bytes(
            data, bytes(byte in byte_set for byte in range(256))
        ).view(bool)

    is_split = np.zeros(len(data) + 1, bool)
    is_split[offsets] = True
    word_follows = match_bytes(_WORD_START)[1:] & ~is_split[1:-1]
    is_split[:-2] |= match_bytes(b" \n")[:-1] & word_follows
    is_split[1:-1] |= (data[:-1] == ord("\n")) & word_follows
    is_split[1:-1] |= match_bytes(_ASCII_WORD)[:-1] & match_bytes(b'.,;:!?)"')[1:]
    return np.flatnonzero(is_split)


def _supports_segmented_encoding(
    tokenizer: Tokenizer, vocabulary: dict[str, int]
) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and vocabulary.keys() >= set(_BYTE_TO_UNICODE)
        and "".join(vocabulary).count(_BYTE_TO_UNICODE[-1]) == 1
        and all(
            token.content.isascii() and token.content.startswith("<")
            for token in added_tokens
        )
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(
            len(_find_safe_split_points(*to_utf8_buffer(pa.array([token.content]))))
            == 2
            for token in added_tokens
        )
    )
