"""Test substring deduplication against a brute-force index of all sliding windows."""

import math
import random
from collections import Counter

import pytest

from chainhouse.llm.substring_dedup import (
    COVER_PERIOD,
    difference_cover,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    random_words,
    split_words,
)


def brute_force_substring_dedup(rows, window_size=50):
    docs = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    min_ranks = {}
    for _, rank, words in docs:
        for start in range(len(words) - window_size + 1):
            window = " ".join(words[start : start + window_size])
            min_ranks[window] = min(rank, min_ranks.get(window, rank))
    for doc_id, rank, words in docs:
        duplicate_starts = [
            pos
            for pos in range(len(words) - window_size + 1)
            if min_ranks[" ".join(words[pos : pos + window_size])] < rank
        ]
        removed = {
            pos
            for start in duplicate_starts
            for pos in range(start, start + window_size)
        }
        yield doc_id, len(words), " ".join(
            word for pos, word in enumerate(words) if pos not in removed
        )


def assert_matches_brute_force(spark, rows, window_size=50):
    result_df = remove_repeated_passages(documents(spark, rows), window_size)
    assert to_multiset(result_df, "doc_id", "n_words", "text") == Counter(
        brute_force_substring_dedup(rows, window_size)
    )


@pytest.mark.parametrize("period", [1, 2, 7, 20, COVER_PERIOD])
def test_difference_cover_covers_every_shift(period):
    cover = difference_cover(period)
    for shift in range(period):
        assert any((residue + shift) % period in cover for residue in cover)
    assert len(cover) <= math.isqrt(period) + 2


def test_detects_single_window_duplicate_at_every_offset_pair(spark):
    rows = []
    for pair_id in range(COVER_PERIOD**2):
        for offset in divmod(pair_id, COVER_PERIOD):
            rows.append(
                (
                    len(rows),
                    " ".join(
                        [
                            *(f"{len(rows)}.{pos}" for pos in range(offset)),
                            *random_words(pair_id, 50),
                        ]
                    ),
                )
            )
    removed = to_multiset(
        remove_repeated_passages(documents(spark, rows)), "doc_id", "removed"
    )
    offsets = [i // 2 % COVER_PERIOD for i in range(len(rows))]
    assert removed == Counter(
        (i, ((offset, offset + 50),) if i % 2 else ())
        for i, offset in enumerate(offsets)
    )


def test_handles_edge_cases_duplicates_and_long_texts(spark, many_tasks):
    passage = random_words(1, 70)
    other_passage = random_words(2, 60)
    long_doc = random_words(3, 100_000)
    docs = [
        (5, passage + ["x"] + passage),
        (5, passage + ["x"] + passage),
        (5, passage),
        (6, passage),
        (7, passage[:49]),
        (8, passage[:49]),
        (9, [word.upper() for word in passage]),
        (10, ["a"] + passage[:50] + ["b"] + passage[10:] + passage[:55]),
        (None, passage + other_passage),
        (None, other_passage),
        (11, long_doc),
        (12, ["c"] + long_doc[-60:]),
    ]
    assert_matches_brute_force(
        spark, [(doc_id, " \n".join(words)) for doc_id, words in docs] + EDGE_CASE_ROWS
    )


@pytest.mark.parametrize("size", [1, 9])
def test_matches_brute_force_on_two_word_vocabulary(spark, size):
    rng = random.Random(size)
    rows = [
        (rng.randrange(60), " ".join(rng.choices("ab", k=rng.randrange(40))))
        for _ in range(60)
    ]
    assert_matches_brute_force(spark, rows, size)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).isEmpty()
