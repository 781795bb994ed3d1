"""Compare the max-plus encoder with SentencePiece, using small chunks to exercise chunk boundaries."""

import os
import random
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from chainhouse.llm.piece_lattice import Vocabulary, best_boundary_states
from chainhouse.llm.tokenization import (
    CHUNK_CHARACTERS,
    DEFAULT_MODEL,
    decode_documents,
    encode_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset, documents, random_words

# Appending this to a serialized model sets its type to unigram, which treats the existing piece scores as weights.
UNIGRAM_MODEL_OVERRIDE = b"\x12\x02\x18\x01"


@pytest.fixture(scope="module")
def model():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def vocabulary(model):
    return Vocabulary(model)


def build_edge_case_rows():
    rng = random.Random(0)
    fragments = [
        " ",
        " ",
        "   ",
        "\n",
        "the",
        "inter",
        "national",
        "ing",
        "a",
        "=",
        "é",
        "梦",
        "😀",
        "𐍈",
        "\x00",
        "<s>",
        "7",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(80)]
    texts += [
        pattern * repeats
        for pattern in (" ", "a", "-", "ab")
        for repeats in (31, 32, 33, 63, 64, 301)
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, texts[-1]), (None, texts[-1])]


@pytest.mark.parametrize("chunk", [32, 45, CHUNK_CHARACTERS])
def test_token_ids_match_sentencepiece_and_round_trip(spark, model, vocabulary, chunk):
    rows = build_edge_case_rows()
    processor = SentencePieceProcessor(model_proto=model)
    decoded_df = decode_documents(
        encode_documents(documents(spark, rows), vocabulary, chunk), vocabulary
    )
    expected = Counter(
        (doc_id, tuple(processor.encode(text or "")), text or "", True)
        for doc_id, text in rows
    )
    assert (
        to_multiset(decoded_df, "doc_id", "token_ids", "text", "round_trip") == expected
    )


def test_encodes_large_documents_with_and_without_spaces(
    spark, many_tasks, model, vocabulary
):
    rows = [
        (1, " ".join(random_words(1, 150_000))),
        (2, "".join(random_words(2, 7_000))),
    ]
    processor = SentencePieceProcessor(model_proto=model)
    expected = Counter((doc_id, tuple(processor.encode(text))) for doc_id, text in rows)
    assert (
        to_multiset(
            encode_documents(documents(spark, rows), vocabulary), "doc_id", "token_ids"
        )
        == expected
    )


def test_unigram_path_score_matches_sentencepiece(spark, model):
    processor = SentencePieceProcessor(model_proto=model + UNIGRAM_MODEL_OVERRIDE)
    texts = [
        separator.join(random_words(seed, 60))
        for seed in range(10)
        for separator in (" ", "")
    ]
    encoded_df = encode_documents(
        documents(spark, list(enumerate(texts))),
        Vocabulary(model + UNIGRAM_MODEL_OVERRIDE),
        37,
    )
    for doc_id, token_ids in to_multiset(encoded_df, "doc_id", "token_ids"):
        assert processor.decode(list(token_ids)) == texts[doc_id]
        assert sum(processor.get_score(list(token_ids))) == sum(
            processor.get_score(processor.encode(texts[doc_id]))
        )


def test_best_boundary_states_match_brute_force_search():
    state_counts = [1, 3, 2, 4, 3, 2, 1]
    matrices = [
        np.random.default_rng(i).normal(size=shape)
        for i, shape in enumerate(zip(state_counts, state_counts[1:]))
    ]
    paths = product(*map(range, state_counts))
    best_path = max(
        paths,
        key=lambda path: sum(
            matrix[transition]
            for matrix, transition in zip(matrices, zip(path, path[1:]))
        ),
    )
    assert best_boundary_states(matrices) == list(best_path[1:-1])


def test_text_containing_whitespace_marker_fails_round_trip(spark, vocabulary):
    encoded_df = encode_documents(
        documents(spark, [(1, "a▁b"), (2, "a▁b " * 20)]), vocabulary, 32
    )
    assert to_multiset(encoded_df, "round_trip") == {(False,): 2}


def test_decodes_null_empty_and_special_token_ids(spark, model, vocabulary):
    processor = SentencePieceProcessor(model_proto=model)
    token_id_lists = [
        None,
        [],
        [1, *processor.encode("a▁b"), 2],
        [processor.piece_to_id("<0xFF>")],
        [300, None],
    ]
    tokens_df = spark.createDataFrame(
        list(enumerate(token_id_lists)), "doc_id long, token_ids array<int>"
    ).coalesce(1)
    assert [row.text for row in decode_documents(tokens_df, vocabulary).collect()] == [
        None,
        "",
        "a b",
        "�",
        None,
    ]


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert decode_documents(
        encode_documents(documents(spark, []), vocabulary), vocabulary
    ).isEmpty()
