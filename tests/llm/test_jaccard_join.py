"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chainhouse.llm import jaccard_join, tables
from chainhouse.llm.jaccard_join import (
    drop_near_duplicates,
    near_duplicate_groups,
    overlap_if_enough,
    similar_pairs,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    lower_ascii,
    random_words,
    split_words,
)


def shingles(text, width=5):
    words = split_words(lower_ascii(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(rows, width, percent):
    sets = [shingles(text, width) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    return [
        (a, b)
        for a, b in pairs
        if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]


def brute_force_jaccard_join(rows, width=5, percent=75):
    groups = list(range(len(rows)))
    for a, b in find_similar_pairs(rows, width, percent):
        groups = [groups[a] if group == groups[b] else group for group in groups]
    member_ids = [
        [
            row[0]
            for row, other in zip(rows, groups)
            if other == group and row[0] is not None
        ]
        for group in groups
    ]
    return Counter(
        (row[0], len(shingles(row[1], width)), min(ids, default=None))
        for row, ids in zip(rows, member_ids)
    )


def generate_near_duplicates(seed):
    """Generate clusters of texts, each an edit of an earlier one, so many pairs are near the similarity threshold."""
    rng, texts = random.Random(seed), []
    for cluster_id in range(12):
        versions = [random_words(cluster_id, rng.choice([6, 12, 40, 90]))]
        for _ in range(20):
            words = list(rng.choice(versions))
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(3)] = random_words(
                rng.random(), rng.randrange(3)
            )
            versions.append(words)
        texts += [" ".join(words) for words in versions]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("width, percent", [(5, 75), (2, 50), (1, 90)])
def test_groups_match_brute_force(spark, many_tasks, width, percent):
    rows = generate_near_duplicates(width)
    groups_df = near_duplicate_groups(documents(spark, rows), width, percent)
    assert to_multiset(
        groups_df, "doc_id", "n_shingles", "component_id"
    ) == brute_force_jaccard_join(rows, width, percent)


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    rows = sorted(
        {
            text: (doc_id, text)
            for doc_id, text in reversed(generate_near_duplicates(7))
        }.values()
    )
    expected = Counter(
        (rows[a][0], rows[b][0]) for a, b in find_similar_pairs(rows, 5, 75)
    )
    assert (
        to_multiset(
            similar_pairs(documents(spark, generate_near_duplicates(7))),
            "left_id",
            "right_id",
        )
        == expected
    )


def test_handles_edge_cases_exact_threshold_and_long_texts(spark):
    at_threshold = random_words(1, 8)
    below_threshold = random_words(2, 7)
    long_doc = random_words(3, 120_000)
    texts = [
        at_threshold,
        at_threshold[:7],
        below_threshold,
        below_threshold[:6],
        long_doc,
        long_doc[:100_000],
        long_doc[:50_000],
    ]
    texts += [["ONE"], ["É"], ["é"]]
    rows = [*enumerate(map(" ".join, texts)), *EDGE_CASE_ROWS, (None, "one"), (906, "")]
    groups = to_multiset(
        near_duplicate_groups(documents(spark, rows)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert groups == brute_force_jaccard_join(rows)
    assert (1, 3, 0) in groups and (3, 2, 3) in groups


def test_large_near_duplicate_group_needs_linear_comparisons(spark, monkeypatch):
    base_words = random_words(0, 150)
    pair_counts = []
    original_verify = jaccard_join._verify

    def verify_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(jaccard_join, "_verify", verify_spy)
    rows = [
        (i, " ".join([*base_words[: i % 150], f"edit{i}", *base_words[i % 150 + 1 :]]))
        for i in range(1_500)
    ]
    assert to_multiset(
        near_duplicate_groups(documents(spark, rows)), "component_id"
    ) == {(0,): 1_500}
    assert sum(pair_counts) <= 3 * len(rows)


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_keeps_one_row_per_group(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    text = " ".join(random_words(1, 60))
    docs_df = documents(
        spark,
        [
            (3, text),
            (2, text + " more"),
            (4, text),
            (None, text),
            (901, ""),
            *EDGE_CASE_ROWS,
        ],
    )
    expected_df = documents(
        spark, [(2, text + " more"), (901, ""), *dict.fromkeys(EDGE_CASE_ROWS)]
    )
    assert to_multiset(drop_near_duplicates(docs_df), "*") == to_multiset(
        expected_df, "*"
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_groups(documents(spark, [])).isEmpty()


@settings(database=None, deadline=None)
@given(st.sets(st.integers(0, 40)), st.sets(st.integers(0, 40)), st.integers(1, 12))
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    overlap = len(left & right)
    assert overlap_if_enough(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    ) == overlap * (overlap >= min_overlap)
