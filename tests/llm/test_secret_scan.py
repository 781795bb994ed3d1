"""Tests for secret scanning and redaction. All keys and passwords are fake test data."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from chainhouse.llm.randomness import (
    ENCODINGS,
    randomness_z_scores,
    select_random_tokens,
    infer_alphabet,
    ordinary_text_p_value,
)
from chainhouse.llm.secret_scan import redact_secrets, scan_secrets
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents

RANDOM_KEY = "".join(random.Random(1).choices(ENCODINGS["base62"], k=40))
TEXTS = [
    "😀é PassWord = 'hunter2!' and API_KEY:\"abc.def-ghi\" but token=short",
    "token:token:abcdefgh secret=secret=abcdefgh",
    "xAKIA" + "A" * 16 + " AKIA" + "B" * 15 + " AKIAAKIA" + "7" * 12,
    "a" * 23 + " " + "f" * 24 + "g" + "0" * 30,
    "apikey=" + "0123456789abcdef" * 2 + "\npasswd\n=abcdefgh ſecret=abcdefgh",
    "line é " * 20_000 + ("b" * 24 + " ") * 5_000,
]


def find_pattern_spans(text):
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    matches = [
        (m.start(), 0, "assign", m.end())
        for m in re.finditer(assignment_regex, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    matches += [
        (m.start(), 1, "access", m.end())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    matches += [
        (m.start(), 2, "hex", m.end())
        for m in re.finditer("[0-9a-f]+", text)
        if len(m[0]) >= 24
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def random_tokens(alphabet, length, count):
    rng = random.Random(length)
    return ["".join(rng.choices(alphabet, k=length)) for _ in range(count)]


def random_token_detection_rate(spark, tokens):
    scanned_df = scan_secrets(
        documents(spark, [(0, f"see {token} here") for token in tokens])
    )
    return scanned_df.where(F.array_contains("spans.kind", "random")).count() / len(
        tokens
    )


def test_pattern_spans_match_reference_regexes(spark):
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    pattern_spans = F.filter("spans", lambda span: span["kind"] != "random")
    actual = to_multiset(scan_secrets(documents(spark, rows)), "doc_id", pattern_spans)
    assert actual == Counter(
        (doc_id, find_pattern_spans(text or "")) for doc_id, text in rows
    )


def test_detects_random_key_that_matches_no_pattern(spark):
    actual = to_multiset(
        scan_secrets(documents(spark, [(1, f"😀 use {RANDOM_KEY}, please")])), "spans"
    )
    assert list(actual) == [((("random", 6, 46),),)]


@pytest.mark.parametrize(
    "encoding", ["upper_hex", "base32", "base36", "base62", "base64", "base64url"]
)
def test_detects_most_random_keys_in_each_encoding(spark, encoding):
    assert (
        random_token_detection_rate(spark, random_tokens(ENCODINGS[encoding], 40, 300))
        > 0.9
    )


def test_detection_rate_increases_with_key_length(spark):
    short_rate, long_rate = (
        random_token_detection_rate(
            spark, random_tokens(ENCODINGS["base62"], length, 300)
        )
        for length in (20, 80)
    )
    assert 0.5 < short_rate < long_rate and long_rate > 0.99


def test_ignores_identifiers_paths_and_patterned_strings(spark):
    non_secrets = [
        "AbstractSingletonProxyFactoryBean",
        "getElementsByClassNameAndAttribute",
        "Donaudampfschifffahrtsgesellschaft",
        "usr/local/share/applications/defaults",
        "max_concurrent_requests_per_host",
        "how-to-bake-bread-in-10-easy-steps",
        "THIS_IS_A_VERY_LONG_CONSTANT_NAME",
        "123e4567-e89b-12d3-a456-426614174000",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "a1" * 20,
        "31415926535897932384626433",
    ]
    assert random_token_detection_rate(spark, non_secrets) == 0


def test_z_scores_match_reference_formulas(spark):
    alphabet = ENCODINGS["base62"]
    token = F.lit(RANDOM_KEY)
    inferred_alphabet, scores = (
        spark.range(1).select(infer_alphabet(token), randomness_z_scores(token)).first()
    )
    centered = np.array([alphabet.index(char) for char in RANDOM_KEY]) - 30.5
    lag_products = centered[1:] * centered[:-1]
    expected_count = 40 / 62
    chi_squared = sum(
        (RANDOM_KEY.count(char) - expected_count) ** 2 / expected_count
        for char in alphabet
    )
    assert inferred_alphabet == alphabet
    assert scores.symbols == pytest.approx(
        ((chi_squared / 61) ** (1 / 3) - 1 + 2 / 549) / (2 / 549) ** 0.5
    )
    assert scores.runs == pytest.approx(
        ((lag_products < 0).sum() - 39 / 2) / (39 / 4) ** 0.5
    )
    assert scores.serial == pytest.approx(
        lag_products.sum() / np.arange(62).var() / 39**0.5
    )


def test_selected_tokens_match_weighted_benjamini_hochberg(spark):
    tokens = [
        token
        for length in (20, 24, 48)
        for token in random_tokens(ENCODINGS["base62"], length, 10)
    ]
    tokens += [f"some_ordinary_identifier_{i}" for i in range(40)]
    candidates = F.transform(
        F.lit(tokens), lambda token: F.struct(token.alias("value"))
    )
    p_values, selected = (
        spark.range(1)
        .select(
            F.transform(F.lit(tokens), ordinary_text_p_value),
            select_random_tokens(candidates, 0.05)["value"],
        )
        .first()
    )
    weights = np.log([len(token) for token in tokens])
    ranked = sorted(zip(p_values / (weights / weights.mean()), tokens))
    cutoff_rank = max(
        rank for rank, (p, _) in enumerate(ranked, 1) if p <= 0.05 * rank / len(tokens)
    )
    assert 10 <= cutoff_rank < 30 and set(selected) == {
        token for _, token in ranked[:cutoff_rank]
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    secret_rows = [(1, f"{RANDOM_KEY} é😀"), (2, f"é😀 token={'ab12' * 8}; {'c' * 24}")]
    docs_df = documents(spark, [*secret_rows, *EDGE_CASE_ROWS])
    expected_df = documents(
        spark,
        [(1, "[REDACTED] é😀"), (2, "é😀 [REDACTED]; [REDACTED]"), *EDGE_CASE_ROWS],
    )
    assert to_multiset(redact_secrets(docs_df), "*") == to_multiset(expected_df, "*")


def test_redacts_long_text_without_truncation(spark):
    redacted = redact_secrets(documents(spark, [(1, TEXTS[-1])]), "#").first().text
    assert redacted == "line é " * 20_000 + "# " * 5_000


def test_empty_input_returns_no_rows(spark):
    assert (
        scan_secrets(documents(spark, [])).isEmpty()
        and redact_secrets(documents(spark, [])).isEmpty()
    )
