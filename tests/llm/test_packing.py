import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.errors import ConfigurationError
from riskloom.llm.best_fit import best_fit_decreasing
from riskloom.llm.encoding import Encoder
from riskloom.llm.jobs import packed_pieces, resolve_tokenizer_path
from riskloom.llm.packing import (
    assemble_sequences,
    tokenize_into_pieces,
    assign_to_sequences,
)
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_text_df,
    generate_text,
)
from tests.support import to_sorted_rows, get_sample_dir

EDGE_CASE_FRAGMENTS = [
    *",) \n\t'sa1é語.  \u0085😀",
    "  ",
    "\n\n",
    " the",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return resolve_tokenizer_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = resolve_tokenizer_path(request.param)
    return Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def compute_bin_loads_sequentially(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        best_fit_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_fit_load:
            loads.remove(best_fit_load)
        loads.append(best_fit_load + length)
    return sorted(loads)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
    )
)
def test_cached_encoder_matches_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    token_ids, offsets = encoder.encode(pa.array(texts))
    actual = [part.tolist() for part in np.split(token_ids, offsets[1:-1])]
    assert actual == [get_token_ids(tokenizer, text) for text in texts]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 24), max_size=120))
def test_batched_best_fit_matches_sequential_best_fit(lengths):
    loads = Counter()
    for step in best_fit_decreasing(Counter(lengths), 24):
        for index in range((step.end_rank - step.first_rank) // step.per_bin):
            assert loads[step.first_bin + index] == step.first_offset
            loads[step.first_bin + index] += step.per_bin * step.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == compute_bin_loads_sequentially(lengths, 24)


def test_packing_plan_stays_small_for_a_trillion_pieces():
    counts = np.random.default_rng(0).integers(1, 10**9, 2048).tolist()
    plan = list(best_fit_decreasing(dict(enumerate(counts, start=1)), 2048))
    assert sum(step.end_rank - step.first_rank for step in plan) == sum(counts)
    assert len(plan) < 20_000


def test_documents_round_trip_through_packed_sequences(spark, vocabulary):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, n) for n in range(40)),
        generate_text(1, 20_000),
        " a" * 63,
        " a" * 64,
    ]
    packed_df = assign_to_sequences(
        tokenize_into_pieces(make_documents_df(spark, texts), vocabulary, 64), 64
    )
    sequences = dict(
        to_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    pieces = to_sorted_rows(
        packed_df, "doc_id", "piece", "start", "length", "sequence_id", "offset"
    )
    restored = defaultdict(list)
    for doc_id, piece, start, length, sequence_id, offset in pieces:
        assert start == len(restored[doc_id]) and (piece == 0 or length == 64)
        restored[doc_id] += np.frombuffer(
            sequences[sequence_id], "<u4", length, 4 * offset
        ).tolist()
    tokenizer = Tokenizer.from_file(vocabulary)
    assert list(restored.values()) == [
        [*get_token_ids(tokenizer, text), 0] for text in texts
    ]
    loads = sorted(len(ids) // 4 for ids in sequences.values())
    assert loads == compute_bin_loads_sequentially([piece[3] for piece in pieces], 64)


def test_packing_is_independent_of_partitioning(spark):
    rows = [(n, 0, 1 + n * n % 9, "kept") for n in range(300)]
    pieces_df = create_local_df(
        spark, rows, "doc_id long, piece int, length long, rank string"
    )
    assert to_sorted_rows(assign_to_sequences(pieces_df, 10)) == to_sorted_rows(
        assign_to_sequences(pieces_df.repartition(7), 10)
    )
    with pytest.raises(ConfigurationError):
        assign_to_sequences(pieces_df, 4)


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, vocabulary):
    packed_df = assign_to_sequences(
        tokenize_into_pieces(
            make_text_df(spark, [(1, "a"), (1, "a"), (None, "a")]), vocabulary
        )
    )
    assert to_sorted_rows(packed_df, "sequence_id", "offset") == [
        (0, 0),
        (0, 2),
        (0, 4),
    ]
    assert assemble_sequences(
        assign_to_sequences(tokenize_into_pieces(make_text_df(spark, []), vocabulary))
    ).isEmpty()


def test_job_reports_checksums_and_packs_near_optimally(spark, vocabulary):
    data_dir = get_sample_dir("sf0.001")
    tokenizer = Tokenizer.from_file(vocabulary)
    texts = to_sorted_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    token_ids = {
        doc_id: np.array([*get_token_ids(tokenizer, text), 0], "<u4")
        for doc_id, text in texts
    }
    pieces = packed_pieces(spark, data_dir).collect()
    assert all(
        p.ids_crc32 == zlib.crc32(token_ids[p.doc_id][p.start :][: p.length])
        for p in pieces
    )
    total_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in pieces) == total_tokens
    assert (
        len({piece.sequence_id for piece in pieces}) <= 1.02 * total_tokens / 2048 + 1
    )
