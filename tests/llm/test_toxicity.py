"""Tests for the string kernel and the toxicity model. The insults and their obfuscated variants are synthetic."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from chainhouse.llm import toxicity
from chainhouse.llm.string_kernel import (
    KERNEL_DEGREE,
    GAP_DECAY,
    MAX_SKIPPED_CHARS,
    Landmarks,
    Sentences,
)
from chainhouse.llm.toxicity import (
    TOXICITY_THRESHOLD,
    drop_toxic,
    train_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_words

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["stupid", "worthless", "pathetic", "disgusting"]


def generate_sentence(seed, insult=None):
    words = random_words(seed, 9) + [insult] * bool(insult)
    random.Random(seed).shuffle(words)
    return " ".join(words) + "."


def create_labelled_sentences(spark):
    rows = [
        (i, generate_sentence(i, INSULTS[i // 3 % 4] if i % 3 == 0 else None))
        for i in range(600)
    ]
    labels = [(i, int(i % 3 == 0)) for i in range(600)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (900, 1),
        (904, 0),
        (999, 1),
    ]
    return documents(spark, rows + EDGE_CASE_ROWS), documents(
        spark, labels, LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_toxicity_model(*create_labelled_sentences(spark))


def scores(spark, model, texts):
    scored_df = score_toxicity(documents(spark, list(enumerate(texts))), model)
    return [score for _, score in sorted(scored_df.collect())]


def test_kernel_matches_brute_force_subsequence_sum():
    def extract_features(word):
        padded, weights = f"^{word}$", Counter()
        for i, j, k in combinations(range(len(padded)), 3):
            weights[padded[i] + padded[j] + padded[k]] += GAP_DECAY ** (k - i - 2) * (
                k - i - 2 <= MAX_SKIPPED_CHARS
            )
        return Counter(
            {
                key: weight / np.linalg.norm(list(weights.values()))
                for key, weight in weights.items()
            }
        )

    def reference_kernel(left, right):
        return sum(weight * right[key] for key, weight in left.items()) ** KERNEL_DEGREE

    landmarks = ["stupid", "banana", "é"]
    words = ["stxupid", "nanana", "é", "", "zzz", "stupid" * 9]
    expected = [
        [
            reference_kernel(extract_features(word), extract_features(landmark))
            for landmark in landmarks
        ]
        for word in words
    ]
    assert Landmarks(pa.array(landmarks)).kernel(pa.array(words)) == pytest.approx(
        np.array(expected), abs=1e-5
    )


def test_nystroem_features_reproduce_kernel_on_landmarks():
    landmarks = Landmarks(pa.array(INSULTS + ["stupor", "worthy"]))
    kernel = landmarks.kernel(landmarks.words)
    features = kernel @ landmarks.whitening()
    assert features @ features.T == pytest.approx(kernel, abs=1e-5)


def test_splits_sentences_at_punctuation_newlines_and_document_boundaries():
    sentences = Sentences.of(pa.array(['One, one TWO!" b a d x.y\nend a', "", "b c"]))
    word_sets = [
        set(sentences.vocabulary.take(indices).to_pylist())
        for indices in sentences.words.to_lists().to_pylist()
    ]
    assert list(zip(sentences.text, word_sets)) == [
        (0, {"one", "two"}),
        (0, {"bad", "xy"}),
        (0, {"end", "a"}),
        (2, {"b", "c"}),
    ]


def test_classifies_unseen_sentences_and_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "stupid",
        "STU*PID",
        "s.t.u.p.i.d",
        "s t u p i d",
        "stuupid",
        "worthxless",
        "pathettic",
        "disgustng",
    ]
    assert (
        min(
            scores(
                spark,
                model,
                [
                    generate_sentence(-1 - i / 2, word)
                    for i, word in enumerate(obfuscated_insults)
                ],
            )
        )
        >= TOXICITY_THRESHOLD
    )
    clean_texts = [
        generate_sentence(1_000 + i, word)
        for i, word in enumerate([None] * 50 + ["student", "world", "path"])
    ]
    assert max(scores(spark, model, clean_texts)) < TOXICITY_THRESHOLD


def test_detects_toxicity_at_end_of_long_document(spark, model):
    clean_text = " ".join(random_words(1, 100_000)) + "".join(random_words(2, 5_000))
    clean_score, toxic_score = scores(
        spark,
        model,
        [clean_text, clean_text + "\nyou are stupid and worthless." * 1_000],
    )
    assert clean_score < TOXICITY_THRESHOLD <= toxic_score


def test_edge_case_rows_are_scored_and_pass_filter(spark, model):
    documents_df = documents(
        spark, [(1, generate_sentence(1, "pathetic")), *EDGE_CASE_ROWS]
    )
    scored_df = score_toxicity(documents_df, model)
    assert to_multiset(
        scored_df.where("score between 0 and 1"), "doc_id"
    ) == to_multiset(documents_df, "doc_id")
    assert set(to_multiset(scored_df.where("score = 0"), "doc_id")) == {
        (900,),
        (901,),
        (902,),
        (None,),
    }
    assert to_multiset(drop_toxic(documents_df, model), "*") == to_multiset(
        documents(spark, EDGE_CASE_ROWS), "*"
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert scores(spark, model, [None]) == [0]


@pytest.mark.parametrize(
    "labels, expected",
    [([], 0), ([(903, 0)], 0), ([(903, 1)], 1), ([(900, 1), (903, 0)], 0.5)],
)
def test_score_falls_back_to_base_rate_when_a_class_has_no_text(
    spark, labels, expected
):
    model = train_toxicity_model(
        documents(spark, EDGE_CASE_ROWS), documents(spark, labels, LABELS_SCHEMA)
    )
    assert scores(spark, model, ["any words"]) == pytest.approx([expected], abs=1e-3)


def test_training_sample_respects_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "fit_model", lambda *args: args)
    _, is_toxic, base_rate = train_toxicity_model(
        *create_labelled_sentences(spark), texts_per_label=20
    )
    assert Counter(is_toxic) == {True: 20, False: 20} and base_rate == pytest.approx(
        201 / 602
    )
    texts, _, _ = train_toxicity_model(
        *create_labelled_sentences(spark), bytes_per_label=500
    )
    assert 800 < len("".join(texts.to_pylist())) <= 1_000
