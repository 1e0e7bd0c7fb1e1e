import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import forest, near_duplicates
from riskloom.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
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


def get_shingles(text, size):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def cluster_brute_force(texts, shingle_size):
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if (
            component_ids[i] != component_ids[j]
            and a
            and 100 * len(a & b) >= 80 * len(a | b)
        ):
            min_id, max_id = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                min_id if component_id == max_id else component_id
                for component_id in component_ids
            ]
    return [
        (i, len(shingle_sets[i]), component_id, i == component_id)
        for i, component_id in enumerate(component_ids)
    ]


def make_near_duplicates(seed, num_copies):
    """Return lightly edited copies of a text, excluding the original. Some edits coincide."""
    rng = random.Random(seed)
    original = generate_text(seed, 90)
    edits = (rng.sample(range(0, 90, 3), rng.randint(1, 5)) for _ in range(num_copies))
    return [
        replace_words(original, *positions, tag=rng.randrange(3)) for positions in edits
    ]


def test_groups_match_brute_force(spark, either_plan):
    shared_prefix = generate_text(1, 13)
    long_text = generate_text(2, 30_000)
    edit_chain = [
        replace_words(generate_text(3, 100), *range(5, end, 10))
        for end in range(0, 100, 10)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *("One Two", "one\ttwo", "two one", "É", "é"),
        *(long_text, replace_words(long_text, 7), long_text[: len(long_text) // 2]),
        *edit_chain,
        *make_near_duplicates(4, 250),
        *(f"{shared_prefix} {generate_text(n, 1 + n % 3)}" for n in range(60)),
    ]
    random.Random(0).shuffle(texts)
    groups_df = group_near_duplicates(make_documents_df(spark, texts), shingle_words=4)
    assert to_sorted_rows(groups_df) == cluster_brute_force(texts, 4)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join(part) for part in (words[:24], words[:20], words[100:], words[100:180])
    ]
    groups_df = group_near_duplicates(make_documents_df(spark, texts))
    assert to_sorted_rows(groups_df, "doc_id", "component_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    ]


def test_large_cluster_needs_few_comparisons_per_document(spark, monkeypatch):
    pair_counts = []
    original_confirmed = near_duplicates._confirmed

    def count_and_confirm(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_and_confirm)
    rng = random.Random(0)
    original = generate_text(0, 150)
    copies = [
        replace_words(original, *rng.sample(range(150), 1 + n % 3), tag=n)
        for n in range(1500)
    ]
    texts = [*copies, *[original] * 1000]
    assert [
        row["doc_id"]
        for row in collect_sorted_by_id(
            drop_near_duplicates(make_documents_df(spark, texts))
        )
    ] == [0]
    assert sum(pair_counts) < 4 * len(copies)


def test_removes_duplicate_rows_and_prefers_non_null_ids(spark):
    rows = [
        (2, "a b"),
        (2, "a b"),
        (None, "A b"),
        (None, "c"),
        (2, "d"),
        (3, None),
        (4, None),
    ]
    expected = [(None, "c"), (2, "a b"), (2, "d"), (3, None), (4, None)]
    assert to_sorted_rows(drop_near_duplicates(make_text_df(spark, rows))) == expected


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_text_df(spark, [])).isEmpty()


def test_band_collision_rate_follows_jaccard_similarity():
    texts = [
        generate_text(0, 300),
        replace_words(generate_text(0, 300), *range(10, 300, 35)),
    ]
    a, b = (get_shingles(text, 5) for text in texts)
    bands = forest.compute_signatures(
        *forest.build_shingle_sets(pa.array(texts), 5), trees=2000
    )
    expected = (len(a & b) / len(a | b)) ** forest.BAND_DIGITS
    assert (bands[0] == bands[1]).mean() == pytest.approx(expected, abs=0.04)


def test_leaf_depth_increases_only_in_dense_regions():
    sparse, dense = [5, 4, 0], [9, 9, 9, 6, 7, 7, 4]
    assert forest.compute_leaf_depths(np.array(sparse + dense)).tolist() == [4] * 3 + [
        7
    ] * 7 + [5]
