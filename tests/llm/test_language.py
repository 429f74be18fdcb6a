import random

import numpy as np
import pytest

from swingwatch.llm.language import (
    fit_language_filters,
    identify_languages,
    keep_known_languages,
)
from tests.llm.corpora import make_document, make_df, make_documents_df, generate_text
from tests.support.compare import collect_by_key, rows

GREEK_TEXT = " ".join(
    "".join(random.Random(n).choices("αβγδεζηθικλμνξοπ", k=7)) for n in range(3000)
)


@pytest.fixture(scope="module")
def examples(spark):
    training_docs = [
        make_document(n, generate_text(n, lang=lang), lang)
        for n in range(8)
        for lang in ("aa", "bb")
    ]
    return make_df(spark, training_docs)


def test_prediction_uses_full_text_and_is_case_insensitive(spark, examples):
    texts = [
        generate_text(50, 40_000, "aa") + " " + generate_text(51, 50_000, "bb"),
        generate_text(52, 5, "bb").upper(),
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, texts), fit_language_filters(examples)
    )
    assert collect_by_key(predictions_df, "doc_id", "lang_pred") == {0: "bb", 1: "bb"}


def test_scores_are_corrected_for_false_positive_rate(spark, examples):
    filters = fit_language_filters(examples, slot_bits=11)
    assert filters.false_positive_rates().min() > 0.25
    predictions_df = identify_languages(
        make_documents_df(spark, [GREEK_TEXT, generate_text(60)]), filters
    )
    scores = collect_by_key(predictions_df, "doc_id", "score")
    assert scores[0] < 0.05 and scores[1] > 0.8


def test_drops_unknown_languages_and_texts_without_letters(spark, examples):
    documents_df = make_documents_df(
        spark,
        [generate_text(60), GREEK_TEXT, "123", "", None, generate_text(61, lang="bb")],
    )
    filtered_df = keep_known_languages(documents_df, fit_language_filters(examples))
    assert filtered_df.columns == documents_df.columns and sorted(
        rows(filtered_df, "doc_id")
    ) == [(0,), (5,)]
    untrained_result_df = keep_known_languages(
        documents_df, fit_language_filters(examples.where("false"))
    )
    assert sorted(rows(untrained_result_df, "doc_id")) == [(0,), (1,), (5,)]


def test_supports_more_than_eight_languages_regardless_of_row_order_and_partitioning(
    spark,
):
    def make_text(lang_index: int, seed: int) -> str:
        char_map = {
            ord(char): 0x4E00 + 16 * lang_index + n
            for n, char in enumerate("kalomitursenp")
        }
        return generate_text(seed).translate(char_map)

    training_docs = [
        make_document(n, make_text(n % 20, n), f"l{n % 20}") for n in range(200)
    ]
    filters = fit_language_filters(make_df(spark, training_docs), sample_size=4)
    refitted = fit_language_filters(
        make_df(spark, training_docs[::-1]).repartition(3), sample_size=4
    )
    assert filters.languages == refitted.languages and np.array_equal(
        filters.masks, refitted.masks
    )
    predictions_df = identify_languages(
        make_documents_df(spark, [make_text(n, 999) for n in range(20)]), filters
    )
    assert collect_by_key(predictions_df, "doc_id", "lang_pred") == {
        n: f"l{n}" for n in range(20)
    }


def test_breaks_ties_by_training_document_count_then_name(spark):
    training_docs = [
        make_document(1, "same words", lang) for lang in ("a", "c", "c", "b", "b")
    ]
    filters = fit_language_filters(make_df(spark, training_docs))
    predictions_df = identify_languages(make_documents_df(spark, ["same"]), filters)
    assert rows(predictions_df, "lang_pred", "score") == [("b", 1.0)]


@pytest.mark.parametrize("sample_size", [20, 10_000])
def test_duplicate_texts_do_not_dominate_training_sample(spark, examples, sample_size):
    def fit_with_duplicates(num_copies: int):
        duplicates_df = make_df(
            spark,
            [make_document(100 + n, "kalo mitu " * 50) for n in range(num_copies)],
        )
        return fit_language_filters(
            examples.union(duplicates_df), sample_size=sample_size
        )

    filters = fit_with_duplicates(3000)
    assert (
        keep_known_languages(
            make_documents_df(spark, [generate_text(60)]), filters, min_score=0.8
        ).count()
        == 1
    )
    assert np.array_equal(filters.masks, fit_with_duplicates(1).masks)
