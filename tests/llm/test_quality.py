"""Test quality signals against brute force, and the false rejection bound of the calibrated cutoffs."""

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from chainhouse.llm.quality import (
    COUNT_COLUMNS,
    binomial_cdf,
    calibrate_cutoffs,
    evaluate_quality,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_words,
    split_words,
)

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string"
LABELS_SCHEMA = "doc_id long, quality int"
SIGNALS_SCHEMA = (
    "doc_id long, stratum string, text_hash long, n_symbols long, n_words long, word_chars long, "
    "n_repeat_words long, n_lines long, n_dup_lines long, base_failed boolean"
)


def brute_force_quality_signals(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeated = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * n_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
        not failed,
    )


def run_calibration(spark, rows, **kwargs):
    """Return cutoffs by stratum, calibrated on (stratum, text hash, symbols per 1,000 words, label) rows."""
    signals = [(i, *row[:3], 1000, 5000, 0, 10, 0, False) for i, row in enumerate(rows)]
    labels_df = spark.createDataFrame(
        [(i, row[3]) for i, row in enumerate(rows)], LABELS_SCHEMA
    )
    cutoffs_df = calibrate_cutoffs(
        spark.createDataFrame(signals, SIGNALS_SCHEMA), labels_df, **kwargs
    )
    return {row.stratum: row for row in cutoffs_df.collect()}


def test_counts_and_base_rules_match_brute_force(spark):
    repeated_words = random_words(1, 15)
    texts = [
        "a a a a",
        "a b c",
        "a b c x a b c\n \n \na b c x a b c\na b c x a b c\r\n#*$%&|<>",
        " ".join(random_words(2, 49)),
        " ".join(random_words(2, 50)),
        " ".join(repeated_words + random_words(3, 30) + repeated_words),
        " ".join(repeated_words + random_words(3, 29) + repeated_words),
        " ".join(random_words(4, 150_000)),
    ]
    rows = [(*row, None) for row in (*enumerate(texts), *EDGE_CASE_ROWS)]
    result_df = evaluate_quality(
        documents(spark, rows, DOCUMENTS_SCHEMA), documents(spark, [], LABELS_SCHEMA)
    )
    expected = Counter(
        (doc_id, *brute_force_quality_signals(text)) for doc_id, text, _ in rows
    )
    assert (
        to_multiset(result_df, "doc_id", *COUNT_COLUMNS, "base_failed", "kept")
        == expected
    )


@pytest.mark.parametrize(
    "successes, trials", [(0, 1), (0, 200), (3, 200), (40, 1_000), (950, 20_000)]
)
def test_binomial_cdf_matches_exact_value(spark, successes, trials):
    expected = Fraction(
        sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1)),
        20**trials,
    )
    actual = (
        spark.range(1)
        .select(binomial_cdf(F.lit(successes), F.lit(trials), 0.05))
        .first()[0]
    )
    assert actual == pytest.approx(float(expected), rel=1e-9)


def test_rejects_low_quality_only_in_strata_with_enough_labels(spark):
    rows = []
    labels = [(None, 1), (0, None), (0, 1), (1, 0)]
    for lang, n_good in (("many", 200), (None, 200), ("few", 20)):
        for i in range(n_good + 10):
            is_low_quality = i >= n_good
            labels.append((len(rows), int(not is_low_quality)))
            rows.append(
                (
                    len(rows),
                    ("### " if is_low_quality else " ").join(
                        random_words(len(rows), 60)
                    ),
                    lang,
                )
            )
    result_df = evaluate_quality(
        documents(spark, rows, DOCUMENTS_SCHEMA),
        documents(spark, labels, LABELS_SCHEMA),
    )
    expected_rejections = [
        (doc_id, ("symbols_per_word",))
        for doc_id, text, lang in rows
        if "#" in text and lang != "few"
    ]
    assert result_df.count() == len(rows)
    assert to_multiset(
        result_df.where("not kept"), "doc_id", "failed_rules"
    ) == Counter(expected_rejections)


def test_false_rejection_rate_is_within_limit_in_every_stratum(spark):
    rng = random.Random(0)
    rows = []
    for stratum in range(8):
        max_symbols = 1000 * (stratum + 1)
        rows += [
            (str(stratum), text_hash, rng.randrange(max_symbols), 1)
            for text_hash in range(1_500)
        ]
        rows += [
            (
                str(stratum),
                -1 - text_hash,
                rng.randrange(max_symbols // 2, max_symbols),
                0,
            )
            for text_hash in range(1_500)
        ]
    cutoffs = run_calibration(spark, rows, max_false_rejection=0.2)
    true_rates = [
        1 - cutoffs[str(stratum)].cutoffs[0] / (stratum + 1) for stratum in range(8)
    ]
    assert 0.05 < min(true_rates) and max(true_rates) <= 0.2


def test_duplicate_texts_do_not_count_as_independent_samples(spark):
    low_quality_rows = [("copies", -1, 900, 0), ("distinct", -1, 900, 0)]
    rows = (
        [("copies", 1, 0, 1)] * 300
        + [("distinct", text_hash, 0, 1) for text_hash in range(300)]
        + low_quality_rows
    )
    assert list(run_calibration(spark, rows)) == ["distinct"]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(
        documents(spark, [], DOCUMENTS_SCHEMA),
        documents(spark, [(1, 1)], LABELS_SCHEMA),
    ).isEmpty()
