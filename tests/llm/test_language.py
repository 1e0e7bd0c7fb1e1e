import pytest
from pyspark.sql.functions import avg, expr

from riskloom.llm.jobs import document_languages
from riskloom.llm.language import fit_dictionaries, identify_language
from riskloom.sources.tables import create_local_df, read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted_by_id,
    make_documents_df,
    make_text_df,
    generate_text,
)
from tests.support import to_sorted_rows, get_sample_dir

SYLLABLES_BY_LANGUAGE = {
    "aa": SYLLABLES,
    "bb": "sch ung ei ach ör ßt um".split(),
    "cc": list("日本語文字山川"),
}


@pytest.fixture(scope="module")
def examples(spark):
    rows = [
        (n, generate_text(n, 80, SYLLABLES_BY_LANGUAGE[lang]), lang)
        for n, lang in enumerate([*SYLLABLES_BY_LANGUAGE] * 30)
    ]
    rows += [
        (100, "unlabelled", None),
        (101, None, "dd"),
        (102, "42", "dd"),
        (None, "x", "ee"),
    ]
    return create_local_df(
        spark, rows + rows[:5], "doc_id bigint, text string, lang string"
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return fit_dictionaries(examples)


def test_identifies_language_from_full_text_ignoring_case(spark, dictionaries):
    texts = [
        generate_text(-1, 12, syllables).upper()
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ]
    texts.append(
        f"{generate_text(1, 5000)} {generate_text(2, 60_000, SYLLABLES_BY_LANGUAGE['bb'])}"
    )
    rows = collect_sorted_by_id(
        identify_language(make_documents_df(spark, texts), dictionaries)
    )
    assert list(dictionaries) == list(SYLLABLES_BY_LANGUAGE)
    assert [row["language"] for row in rows] == [*SYLLABLES_BY_LANGUAGE, "bb"]


def test_low_margin_predictions_are_undetermined(spark, dictionaries):
    unseen_language_df = make_documents_df(
        spark, [generate_text(0, 60, list("абвгдежз"))]
    )
    (row,) = collect_sorted_by_id(identify_language(unseen_language_df, dictionaries))
    assert row["language"] == "und" and row["best_language"] in SYLLABLES_BY_LANGUAGE
    identical_dictionaries = {"zz": dictionaries["aa"], "aa": dictionaries["aa"]}
    (row,) = collect_sorted_by_id(
        identify_language(
            make_documents_df(spark, [generate_text(0, 60)]), identical_dictionaries
        )
    )
    assert (row["best_language"], row["margin"], row["language"]) == ("aa", 0, "und")


def test_only_texts_without_letters_have_no_best_language(spark, dictionaries):
    for row in collect_sorted_by_id(
        identify_language(make_documents_df(spark, EDGE_CASE_TEXTS * 2), dictionaries)
    ):
        assert (row["best_language"] != "und") == any(
            map(str.isalpha, row["text"] or "")
        )
        assert 0 <= row["margin"] <= 1


def test_handles_empty_inputs(spark, examples, dictionaries):
    assert fit_dictionaries(examples.limit(0)) == {}
    assert to_sorted_rows(
        identify_language(make_text_df(spark, [(None, "a")]), {}), "language"
    ) == [("und",)]
    assert identify_language(make_text_df(spark, []), dictionaries).isEmpty()


def test_sampling_is_independent_of_partitioning(examples, dictionaries):
    sampled_dictionaries = fit_dictionaries(examples, sample_rows=8)
    assert (
        sampled_dictionaries
        == fit_dictionaries(examples.repartition(5), sample_rows=8)
        != dictionaries
    )


def test_held_out_accuracy(spark):
    data_dir = get_sample_dir("sf0.01")
    ground_truth_df = read_table(spark, data_dir, "documents")
    result_df = document_languages(spark, data_dir).join(ground_truth_df, "doc_id")
    assert (
        result_df.filter("held_out").agg(avg(expr("int(lang = lang_pred)"))).first()[0]
        >= 0.98
    )
