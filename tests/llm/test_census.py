"""Tests for corpus-wide counts of hashed keys (here, words), shuffled to their buckets directly or via relays."""

from collections import Counter

import numpy as np
import pytest

from chainhouse.llm import census
from chainhouse.llm.batches import Ragged, word_hashes
from tests.llm.corpus import to_multiset, documents, random_words, split_words


@pytest.mark.parametrize("most_blocks", [census.MOST_BLOCKS_WITHOUT_RELAYS, 1])
def test_returns_global_word_counts_per_distinct_text(
    spark, many_tasks, monkeypatch, most_blocks
):
    monkeypatch.setattr(census, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(census, "MOST_BLOCKS_WITHOUT_RELAYS", most_blocks)
    texts = ["", *(" ".join(["hot", *random_words(seed, 40)]) for seed in range(60))]
    rows = (
        [(1_000 - i, texts[1]) for i in range(50)]
        + list(enumerate(texts))
        + [(None, texts[2]), (70, None)]
    )

    def get_word_counts(batch, lookup_counts):
        hashes = word_hashes(batch)
        return {
            "counts": Ragged(
                lookup_counts(hashes.values).astype(np.int64), hashes.lengths
            ).to_lists()
        }

    result_df = census.describe_distinct_texts(
        documents(spark, rows),
        lambda batch: word_hashes(batch).values,
        get_word_counts,
        "counts array<long>",
    )
    counts = Counter(word for text in texts for word in split_words(text))
    expected = Counter(
        (i, tuple(counts[word] for word in split_words(text)))
        for i, text in enumerate(texts)
    )
    assert to_multiset(result_df, "first_id", "counts") == expected
