import random
from collections import Counter

import pytest

from riskloom.llm.substrings import get_probe_lengths, remove_repeated_substrings
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_words,
    make_text_df,
    generate_text,
    split_words,
)
from tests.support import to_sorted_rows


def find_repeated_window_starts(tokenized_docs, size):
    windows = [
        [tuple(words[i : i + size]) for i in range(len(words) - size + 1)]
        for words in tokenized_docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    return [
        [i for i, window in enumerate(doc_windows) if counts[window] > 1]
        for doc_windows in windows
    ]


def remove_repeats_brute_force(texts, size):
    tokenized_docs = [split_words(text) for text in texts]
    longest_repeats, length = [0] * len(texts), size
    while any(starts := find_repeated_window_starts(tokenized_docs, length)):
        longest_repeats = [
            length if doc_starts else previous
            for doc_starts, previous in zip(starts, longest_repeats)
        ]
        length *= 2
    for words, starts, longest_repeat in zip(
        tokenized_docs,
        find_repeated_window_starts(tokenized_docs, size),
        longest_repeats,
    ):
        removed_positions = {
            start + offset for start in starts for offset in range(size)
        }
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield kept_text, len(words), len(removed_positions), longest_repeat


def assert_matches_brute_force(spark, texts, size):
    rows = collect_sorted_by_id(
        remove_repeated_substrings(make_documents_df(spark, texts), size)
    )
    actual = [
        (r["kept_text"], r["n_words"], r["n_removed"], r["longest_repeat"])
        for r in rows
    ]
    assert actual == list(remove_repeats_brute_force(texts, size))


def test_probe_lengths_double_up_to_window_size():
    assert [get_probe_lengths(size) for size in (3, 35, 100)] == [
        [3],
        [9, 18, 35],
        [13, 25, 50, 100],
    ]


def test_removes_repeated_passages_at_exact_word_boundaries(spark, large_plans):
    def add_context(seed, passage):
        return f"{generate_text(seed, 20)} before{seed}\n{passage}\t after{seed} {generate_text(-seed - 99, 9)}"

    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            add_context(2 * size + n, generate_text(size, size))
            for size in (34, 35, 36, 150)
            for n in (0, 1)
        ),
        *[generate_text(1, 34), generate_text(2, 35), generate_text(3, 90)] * 3,
        add_context(5, generate_text(3, 40)),
        *(
            generate_text(6, 400),
            replace_words(generate_text(6, 400), 35, 70, 106, 399),
            generate_text(6, 400).upper(),
        ),
        *(
            f"{generate_text(7, 40)} stop {generate_text(7, 40)}",
            "la " * 35,
            "lo " * 36,
            "a b c " * 40,
        ),
        f"{generate_text(8, 12_000)} {generate_text(2, 35)}",
    ]
    assert_matches_brute_force(spark, texts, 35)


@pytest.mark.parametrize("size", [2, 17, 35])
def test_small_vocabulary_texts_match_brute_force(spark, size):
    rng = random.Random(size)
    texts = [
        " ".join(rng.choices("ab", (9, 1), k=rng.randrange(120))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, size)


def test_duplicate_rows_count_as_repeats_and_empty_input_returns_no_rows(spark):
    rows = [
        (1, generate_text(1, 40)),
        (1, generate_text(1, 40)),
        (None, generate_text(2, 40)),
    ]
    deduplicated_df = remove_repeated_substrings(make_text_df(spark, rows))
    assert to_sorted_rows(deduplicated_df, "doc_id", "n_removed") == [
        (None, 0),
        (1, 40),
        (1, 40),
    ]
    assert remove_repeated_substrings(make_text_df(spark, [])).isEmpty()
