from itertools import pairwise

import pyarrow as pa
import pytest

from riskloom.llm import line_chunks
from riskloom.llm.line_chunks import find_chunk_ends, remove_repeated_chunks
from riskloom.llm.spans import split_lines
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    make_text_df,
    generate_text,
)
from tests.support import to_sorted_rows


def make_text_block(seed, num_lines):
    return "\n".join(generate_text(1000 * seed + line, 6) for line in range(num_lines))


def split_into_chunks(text, window=2, radius=1):
    lines = text.split("\n")
    ends = find_chunk_ends(split_lines(pa.array([text])), window, radius)
    return ["\n".join(lines[a + 1 : b + 1]) for a, b in pairwise([-1, *ends])]


def deduplicate_chunks_sequentially(texts):
    seen = set()
    for text in texts:
        retained_chunks = []
        for chunk in split_into_chunks(text or ""):
            if chunk not in seen or "\n" not in chunk or not chunk.strip():
                retained_chunks.append(chunk)
            seen.add(chunk)
        yield "\n".join(retained_chunks)


TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(
        f"{make_text_block(n, n)}\n{make_text_block(0, 30)}\n{make_text_block(50 + n, 3)}"
        for n in range(1, 30)
    ),
    *(
        f"{make_text_block(100 + n, 4)}\nA common line\n{make_text_block(200 + n, 4)}"
        for n in range(5)
    ),
    *[
        make_text_block(300, 2),
        make_text_block(301, 9) + "\n",
        make_text_block(301, 9).replace("\n", "\r\n"),
        "same\n" * 9,
    ]
    * 2,
    "\n".join(
        [
            make_text_block(302, 20),
            make_text_block(303, 20_000),
            make_text_block(302, 20),
        ]
    ),
]


@pytest.mark.parametrize(("window", "radius"), [(1, 1), (2, 1), (3, 2)])
def test_chunks_are_content_defined_and_meet_minimum_size(window, radius):
    original = split_into_chunks(make_text_block(0, 200), window, radius)
    assert min(chunk.count("\n") for chunk in original) >= radius
    for shift in range(1, 6):
        shifted = split_into_chunks(
            f"{make_text_block(1, shift)}\n{make_text_block(0, 200)}", window, radius
        )
        assert set(original[2:]) <= set(shifted)


def test_keeps_only_first_occurrence_of_each_chunk(spark, either_plan):
    rows = collect_sorted_by_id(remove_repeated_chunks(make_documents_df(spark, TEXTS)))
    assert [row["kept_text"] for row in rows] == list(
        deduplicate_chunks_sequentially(TEXTS)
    )
    first_count, *later_counts = [
        row["n_removed"]
        for row in rows
        if make_text_block(0, 30) in (row["text"] or "")
    ]
    assert first_count == 0 and all(
        20 <= num_removed <= 30 for num_removed in later_counts
    )
    assert sum("A common line" in row["kept_text"] for row in rows) == 5


def test_hash_collisions_do_not_remove_distinct_chunks(spark, monkeypatch):
    original_chunks = line_chunks._chunks

    def force_hash_collisions(*args):
        return (
            columns | {"hash": columns["hash"] % 2}
            for columns in original_chunks(*args)
        )

    monkeypatch.setattr(line_chunks, "_chunks", force_hash_collisions)
    rows = collect_sorted_by_id(remove_repeated_chunks(make_documents_df(spark, TEXTS)))
    assert [row["kept_text"] for row in rows] == list(
        deduplicate_chunks_sequentially(TEXTS)
    )


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_last(spark):
    deduplicated_df = remove_repeated_chunks(
        make_text_df(spark, [(doc_id, "a\nb") for doc_id in (None, 5, 5, 7)])
    )
    assert to_sorted_rows(deduplicated_df, "doc_id", "kept_text") == [
        (None, ""),
        (5, "a\nb"),
        (5, "a\nb"),
        (7, ""),
    ]
    assert remove_repeated_chunks(make_text_df(spark, [])).isEmpty()
