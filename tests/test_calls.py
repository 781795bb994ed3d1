"""Compare call data decoding with a pure Python reference implementation."""

import pytest

from chainhouse.operators import calls
from chainhouse.sources.chain import open_chain
from tests.rows import (
    A,
    B,
    C,
    block,
    create_chain,
    read_served_transactions,
    tx,
    tx_hash,
    values,
)


def decode_transfer(row):
    data = row["input"] or b""
    words = [data[start : start + 32] for start in range(4, len(data) - 31, 32)]
    if data[:4].hex() == "a9059cbb" and len(words) >= 2:
        return (
            "transfer",
            row["from_address"],
            words[0][12:],
            str(int.from_bytes(words[1])),
        )
    if data[:4].hex() == "23b872dd" and len(words) >= 3:
        return (
            "transfer_from",
            words[0][12:],
            words[1][12:],
            str(int.from_bytes(words[2])),
        )
    return None


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_decodes_token_transfers(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = [
        (
            row["transaction_hash"],
            row["block_number"],
            row["to_address"],
            *decode_transfer(row),
        )
        for row in read_served_transactions(data_dir)
        if row["success"] and row["to_address"] and decode_transfer(row)
    ]
    assert expected
    assert values(calls.token_transfer_calls(open_chain(spark, data_dir))) == sorted(
        expected
    )


def test_deployments_include_only_successful_contract_creations(spark):
    # The sender and its first contract address come from the well-known published example.
    sender = bytes.fromhex("6ac7ea33f8831ea9dcc53393aaa88b25a785dbf0")
    contract_address = bytes.fromhex("cd234a471b72ba2f1ccf0a70fcaba648a5eecd8d")
    rows = [
        tx(1, 1, 0, sender, b"", nonce=0, input=bytes(130_000)),
        tx(2, 1, 1, sender, None, nonce=None, input=b""),
        tx(3, 1, 2, sender[1:], None, nonce=0),
        tx(4, 1, 3, sender, None, nonce=1, success=False),
        tx(5, 1, 4, sender, None, nonce=2, success=None),
        tx(6, 1, 5, sender, B, nonce=3),
    ]
    deployments_df = calls.contract_deployments(
        create_chain(spark, [block(1)], rows * 2)
    )
    assert values(
        deployments_df, "transaction_hash", "contract_address", "code_bytes"
    ) == [
        (tx_hash(1), contract_address, 130_000),
        (tx_hash(2), None, 0),
        (tx_hash(3), None, None),
    ]


def test_sandwich_candidates_include_overlaps_and_duplicate_transaction_indexes(spark):
    indexed_senders = [(0, A), (1, B), (2, A), (2, A), (3, B), (5, A)]
    rows = [
        tx(n, 1, index, sender, C, input=b"call")
        for n, (index, sender) in enumerate(indexed_senders)
    ]
    candidates = values(
        calls.sandwich_candidates(create_chain(spark, [block(1)], rows))
    )
    expected_triples = [(0, 1, 2), (0, 1, 3), (1, 2, 4), (1, 3, 4)]
    assert [row[:3] for row in candidates] == [
        tuple(map(tx_hash, triple)) for triple in expected_triples
    ]
