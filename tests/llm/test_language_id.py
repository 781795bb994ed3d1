"""Test language identification on synthetic languages, using enough of them to require a two-byte bitmask."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from chainhouse.llm.language_id import (
    N_HASHES,
    LanguageFilters,
    identify_languages,
    train_language_filters,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_words

LABELLED_SCHEMA = "doc_id long, text string, lang string"
ALPHABETS = ["abcdefghijklmnopqrstuvwxyzé"] * 9 + [
    "абвгдежзиклмнопрст",
    "山川日月水火木金土人大小",
]


def generate_text(language, seed, n_words):
    rng = random.Random(language)
    return " ".join(
        random_words(
            seed,
            n_words,
            ["".join(rng.choices(ALPHABETS[language], k=2)) for _ in range(14)],
        )
    )


@pytest.fixture(scope="module")
def filters(spark):
    rows = [(i, generate_text(i % 11, i, 200), str(i % 11)) for i in range(220)]
    mislabelled = [(i, generate_text(i, -i, 100), "0") for i in range(11)]
    edge_cases = [
        (1, generate_text(1, 1, 50), None),
        (2, None, "silent"),
        (None, "123", "silent"),
    ]
    return train_language_filters(
        documents(spark, rows + mislabelled + edge_cases, LABELLED_SCHEMA)
    )


def test_identifies_short_held_out_texts(spark, filters):
    rows = [
        (i, generate_text(i % 11, i, 5).upper(), "wrong") for i in range(1_000, 1_330)
    ]
    predictions_df = identify_languages(
        documents(spark, rows, LABELLED_SCHEMA), filters
    ).where("score > 0.6")
    assert to_multiset(predictions_df, "doc_id", "lang_pred") == Counter(
        (i, str(i % 11)) for i, _, _ in rows
    )


def test_scores_long_text_without_truncation(spark, filters):
    text = generate_text(3, 1, 60_000) + " " + generate_text(4, 2, 90_000)
    assert (
        identify_languages(documents(spark, [(1, text)]), filters).first().lang_pred
        == "4"
    )


def test_handles_edge_case_rows(spark, filters):
    docs_df = documents(spark, [*EDGE_CASE_ROWS, (1, "12 ² 😀 _"), (2, "ω")])
    predictions_df = identify_languages(docs_df, filters)
    assert to_multiset(
        predictions_df.where("score between 0 and 1"), "doc_id"
    ) == to_multiset(docs_df, "doc_id")
    undetermined_df = predictions_df.where("lang_pred = 'und'")
    assert set(to_multiset(undetermined_df, "doc_id", "score")) == {
        (i, 0) for i in (1, 900, 901, 902, None)
    }
    assert "silent" not in filters.languages


def test_corrects_for_false_positives_of_saturated_bloom_filter(filters):
    saturated_masks = filters.masks.copy()
    saturated_masks[:, 0] |= np.random.default_rng(0).random(len(saturated_masks)) < 0.9
    fp_rates = np.array(
        [(saturated_masks[:, 0] & 1).mean() ** N_HASHES, *filters.false_positives[1:]]
    )
    noise = " ".join(
        random_words(
            0, 2_000, [chr(code_point) for code_point in range(0x5000, 0x5100)]
        )
    )
    texts = pa.array([generate_text(int(filters.languages[1]), 0, 1_500) + " " + noise])
    assert LanguageFilters(filters.languages, saturated_masks, fp_rates).identify(
        texts
    )[0] == [filters.languages[1]]
    assert LanguageFilters(filters.languages, saturated_masks, 0 * fp_rates).identify(
        texts
    )[0] == [filters.languages[0]]


def test_tie_break_prefers_language_with_more_training_text(spark):
    filters = train_language_filters(
        documents(
            spark,
            [(1, "same", "a"), (2, "same", "b"), (2, "same", "b")],
            LABELLED_SCHEMA,
        )
    )
    assert (
        identify_languages(documents(spark, [(1, "same")]), filters).first().lang_pred
        == "b"
    )


def test_handles_empty_inputs(spark, filters):
    assert identify_languages(documents(spark, []), filters).isEmpty()
    empty_filters = train_language_filters(documents(spark, [], LABELLED_SCHEMA))
    assert to_multiset(
        identify_languages(documents(spark, [(1, "words")]), empty_filters), "*"
    ) == {(1, "und", 0.0): 1}
