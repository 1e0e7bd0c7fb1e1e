import random
import re
from itertools import combinations

from riskloom.llm import decontamination
from riskloom.llm.decontamination import (
    SEED_MASKS,
    MIN_MATCHING_TERMS,
    WINDOW,
    find_contamination,
)
from riskloom.sources.tables import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents_df,
    replace_words,
    make_text_df,
    generate_text,
)
from tests.support import to_sorted_rows

BENCHMARK_ITEMS = [
    generate_text(1, 40),
    generate_text(2, 13),
    generate_text(3, 9),
    generate_text(4, 7),
    f"Où est l’été? {generate_text(5, 9)}",
]
BENCHMARK_ITEMS += [None, ""]


def create_benchmark_df(spark, items=BENCHMARK_ITEMS):
    return create_local_df(spark, enumerate(items), "item_id bigint, text string")


def compute_overlap_brute_force(text):
    terms = re.findall(r"[^\W_]+", (text or "").lower())
    covered_positions, matched_ids = set(), set()
    for item_id, item in enumerate(BENCHMARK_ITEMS):
        item_terms = re.findall(r"[^\W_]+", (item or "").lower())
        for shift in (
            range(-len(item_terms), len(terms)) if len(item_terms) >= 8 else ()
        ):
            aligned = enumerate(item_terms, shift)
            matches = [
                i for i, term in aligned if 0 <= i < len(terms) and terms[i] == term
            ]
            for first, last in zip(
                matches, matches[min(len(item_terms), MIN_MATCHING_TERMS) - 1 :]
            ):
                if last - first < WINDOW:
                    covered_positions.update(range(first, last + 1))
                    matched_ids.add(item_id)
    return covered_positions, sorted(matched_ids)


def assert_matches_brute_force(spark, texts):
    rows = collect_sorted_by_id(
        find_contamination(make_documents_df(spark, texts), create_benchmark_df(spark))
    )
    for row, text in zip(rows, texts, strict=True):
        covered_positions, matched_ids = compute_overlap_brute_force(text)
        assert {
            i for s in row["overlaps"] for i in range(s["start"], s["end"])
        } == covered_positions
        assert (row["item_ids"], row["n_overlap"]) == (
            matched_ids,
            len(covered_positions),
        )
    return [row["contaminated"] for row in rows]


def test_seed_masks_tolerate_any_two_substitutions():
    seed_positions = [
        {shift + i for i, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for shift in range(WINDOW - len(mask) + 1)
    ]
    for edit_positions in combinations(range(WINDOW), WINDOW - MIN_MATCHING_TERMS):
        assert any(seed.isdisjoint(edit_positions) for seed in seed_positions)


def test_flags_perturbed_benchmark_items_but_not_clean_texts(spark, either_plan):
    contaminated = [
        *(
            replace_words(BENCHMARK_ITEMS[1], *positions)
            for positions in combinations(range(13), 2)
        ),
        f"{generate_text(6, 5000)} {replace_words(BENCHMARK_ITEMS[0], *range(6, 40, 7))}",
        f"{BENCHMARK_ITEMS[2].upper().replace(' ', '!! ')}\n{generate_text(7, 9)}\n“{BENCHMARK_ITEMS[4].upper()}”",
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        generate_text(8, 500),
        BENCHMARK_ITEMS[3],
        replace_words(BENCHMARK_ITEMS[2], 8),
        replace_words(BENCHMARK_ITEMS[1], 2, 6, 9),
    ]
    item_halves = [
        " ".join(BENCHMARK_ITEMS[1].split()[:7]),
        " ".join(BENCHMARK_ITEMS[1].split()[7:]),
    ]
    flags = assert_matches_brute_force(spark, contaminated + clean + item_halves)
    assert flags == [True] * len(contaminated) + [False] * len(clean + item_halves)


def test_saturated_filter_does_not_change_results(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", 1)
    rng = random.Random(0)
    edited_items = [
        replace_words(BENCHMARK_ITEMS[0], *rng.sample(range(40), n % 20))
        for n in range(80)
    ]
    texts = [
        f"{generate_text(100 + n, n % 9)} {text}" for n, text in enumerate(edited_items)
    ]
    assert set(assert_matches_brute_force(spark, texts)) == {True, False}


def test_handles_null_ids_duplicate_ids_and_empty_inputs(spark):
    docs = make_text_df(
        spark,
        [
            (None, BENCHMARK_ITEMS[0]),
            (1, BENCHMARK_ITEMS[0]),
            (1, BENCHMARK_ITEMS[0]),
            (1, "other"),
        ],
    )
    result_df = find_contamination(
        docs, create_benchmark_df(spark, [BENCHMARK_ITEMS[0]] * 2)
    )
    assert to_sorted_rows(result_df, "doc_id", "item_ids") == [
        (None, [0]),
        (1, []),
        (1, [0]),
        (1, [0]),
    ]
    assert (
        find_contamination(docs, create_benchmark_df(spark, []))
        .filter("NOT contaminated")
        .count()
        == 4
    )
    assert find_contamination(
        make_text_df(spark, []), create_benchmark_df(spark)
    ).isEmpty()
