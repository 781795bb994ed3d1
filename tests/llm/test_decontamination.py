"""Test benchmark decontamination against a brute-force n-gram search."""

import random
import re
from collections import Counter

import pytest

from chainhouse.llm import tables
from chainhouse.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    lower_ascii,
    random_words,
)

BENCHMARK_SCHEMA = "item_id long, text string"
ITEM_WORDS = random_words(1, 25)
BENCHMARK_ITEMS = [
    (2, " ".join(ITEM_WORDS)),
    (2, " ".join(ITEM_WORDS)),
    (10, " ".join(ITEM_WORDS[5:15])),
    (3, "Same, ROW?"),
    (4, "É"),
    (5, "text of this"),
    (None, "without an id"),
    (6, None),
    (7, "?!"),
]
TEXTS = [
    " ".join(ITEM_WORDS[:9]),
    "_".join(ITEM_WORDS[:10]).upper(),
    " ".join(ITEM_WORDS[15:] + random_words(2, 5) + ITEM_WORDS[3:17]),
    " ".join(reversed(ITEM_WORDS)),
    " ".join(ITEM_WORDS[:9] + ["x"] + ITEM_WORDS[10:19]),
    "é É",
    " ".join(random_words(3, 150_000) + ITEM_WORDS[15:]),
]


def brute_force_contamination(rows, items, ngram_size=10):
    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))

    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - ngram_size + 1, bool(words))):
            ngram_index.setdefault(words[start : start + ngram_size], set()).add(
                item_id
            )
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        spans = (
            (start, start + n)
            for n in set(map(len, ngram_index))
            for start in range(len(words) - n + 1)
        )
        matches = [
            (start, end) for start, end in spans if words[start:end] in ngram_index
        ]
        item_ids = {
            str(item)
            for start, end in matches
            for item in ngram_index[words[start:end]]
            if item is not None
        }
        yield doc_id, len(words), tuple(
            sorted({pos for span in matches for pos in range(*span)})
        ), tuple(sorted(item_ids))


@pytest.mark.parametrize("broadcast_bytes", [tables.BROADCAST_BYTES, 0])
def test_matches_brute_force_with_and_without_broadcast(
    spark, monkeypatch, configure, broadcast_bytes
):
    monkeypatch.setattr(tables, "BROADCAST_BYTES", broadcast_bytes)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [*enumerate(TEXTS), *EDGE_CASE_ROWS]
    result_df = find_contamination(
        documents(spark, rows), documents(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert to_multiset(result_df, "*") == Counter(
        brute_force_contamination(rows, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("size", [2, 6])
def test_matches_brute_force_on_three_word_vocabulary(spark, size):
    rng = random.Random(size)

    def generate_rows(count):
        return [
            (i, " ".join(rng.choices("abc", k=rng.randrange(count))))
            for i in range(count)
        ]

    rows, items = generate_rows(60), generate_rows(12)
    result_df = find_contamination(
        documents(spark, rows), documents(spark, items, BENCHMARK_SCHEMA), size
    )
    assert to_multiset(result_df, "*") == Counter(
        brute_force_contamination(rows, items, size)
    )


def test_drops_only_contaminated_rows(spark):
    rows = [
        *enumerate(TEXTS[:-1]),
        *EDGE_CASE_ROWS,
        (1, "a clean text under the id of a contaminated one"),
    ]
    clean_rows = [
        row
        for row, (_, _, hits, _) in zip(
            rows, brute_force_contamination(rows, BENCHMARK_ITEMS)
        )
        if not hits
    ]
    result_df = drop_contaminated(
        documents(spark, rows), documents(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    )
    assert to_multiset(result_df, "*") == to_multiset(documents(spark, clean_rows), "*")


def test_handles_empty_inputs(spark):
    assert find_contamination(
        documents(spark, []), documents(spark, BENCHMARK_ITEMS, BENCHMARK_SCHEMA)
    ).isEmpty()
    result_df = find_contamination(
        documents(spark, EDGE_CASE_ROWS), documents(spark, [], BENCHMARK_SCHEMA)
    )
    assert to_multiset(result_df, "*") == Counter(
        brute_force_contamination(EDGE_CASE_ROWS, [])
    )
