"""A small synthetic chain with many nulls, duplicates, ties and extreme values, randomly generated for the tests."""

import random
from datetime import UTC, date, datetime, timedelta

from tests.rows import ETH, GWEI, address, block, block_hash, tx, tx_hash

# 2023-10-29 01:00 UTC, when daylight saving time ends.
DST_TRANSITION_TS = 1_698_541_200

BLOCK_NUMBERS = [
    -1,
    0,
    *range(1, 24),
    *range(26, 34),
    *range(1_020, 1_028),
    *range(49_997, 50_003),
    150_010,
]
DECIMAL_EDGE_CASES = [
    *(
        None,
        "",
        "  ",
        "0",
        "000",
        "1",
        "-5",
        "+5",
        "1.5",
        "1e3",
        "\u0661\u0662",
        "\u200b7",
        "7 7",
    ),
    *(
        "5000000000",
        "15000000000",
        "25000000000",
        " 999999995000000000\n",
        "\u00a042\u3000",
    ),
    *(
        str(ETH),
        str(1_234_567 * ETH + 1),
        "1" + "0" * 35,
        "0" * 36 + "1",
        "0" * 38,
        "9" * 38,
        str(2**256 - 1),
    ),
]
HEX_EDGE_CASES = [
    *(
        None,
        "",
        "0x",
        "0",
        "0x0x1",
        "12g4",
        " 0X10000000000000000 ",
        "DE0B6B3A7640000",
        "f" * 32,
        "f" * 64,
    ),
    *(f"{10**37 - 1:064x}", f"{10**37:064x}", f"{2**64 - 1:x}", f"{25 * GWEI:080x}"),
]
GAS_PRICES = [
    None,
    0,
    50_000,
    250_000,
    GWEI,
    GWEI,
    2 * GWEI,
    3 * GWEI,
    30 * GWEI,
    500_000 * GWEI,
]
CALLDATA_SAMPLES = [
    *(None, b"", b"\x00\xff\xc3", b"\x01\x02\x03\x04", b"\x01\x02\x03\x04\x00\x00\xe2"),
    bytes.fromhex("a9059cbb")
    + address(9).rjust(32, b"\xff")
    + (2**256 - 1).to_bytes(32),
    bytes.fromhex("a9059cbb") + address(9).rjust(32, b"\0") + bytes(33),
    bytes.fromhex("a9059cbb") + bytes(63),
    bytes.fromhex("23b872dd")
    + address(8).rjust(32, b"\0")
    + address(9).rjust(32, b"\0")
    + (10**40).to_bytes(32),
    bytes.fromhex("23b872dd") + bytes(64),
]


def generate_edge_case_tables(seed=1):
    """Generate the rows of every table in a data directory, keyed by table name."""
    rng = random.Random(seed)
    blocks = [
        _random_block(rng, number, step) for step, number in enumerate(BLOCK_NUMBERS)
    ]
    tx_counts = {number: rng.choice([0, 1, 3, 6]) for number in BLOCK_NUMBERS} | {
        0: 2,
        7: 130,
        24: 2,
        150_011: 2,
    }
    positions = [
        (number, index)
        for number, count in tx_counts.items()
        for index in range(count)
        if rng.random() < 0.95
    ]
    transactions = [
        _random_transaction(rng, number, *position)
        for number, position in enumerate(positions)
    ]
    return {
        "source_blocks": _shuffle_with_duplicates(rng, blocks),
        "source_transactions": _shuffle_with_duplicates(rng, transactions)
        + [transactions[-3]] * 40,
        **_generate_late_tables(rng, blocks, transactions),
        **_generate_fork_tables(rng, blocks, transactions),
        **_generate_request_tables(transactions),
    }


def _random_block(rng, number, step):
    timestamp = (
        DST_TRANSITION_TS
        + rng.choice([1_800, 3_600, 40_000]) * (step - 20)
        + rng.choice([0, 0, 1, -1])
    )
    return block(
        number,
        author=rng.choice(
            [None, b"", address(1), address(1), address(1), address(2), b"\x01" * 20]
        ),
        gas_used=rng.choice([None, 0, 21_000, 63_000]),
        extra_data=rng.choice([None, b"", b"tag", b"\xff\xfe"]),
        timestamp=rng.choice([timestamp] * 9 + [None]),
        base_fee_per_gas=rng.choice([None, 0, GWEI, 5 * GWEI]),
        chain_id=rng.choice([None, 7]),
    )


def _random_transaction(rng, tx_number, block_number, tx_index):
    calldata = rng.choice(CALLDATA_SAMPLES)
    return tx(
        tx_number * 7_919 % 100_003,
        block_number,
        tx_index,
        rng.choice(
            [address(1)] * 4
            + [
                address(2),
                address(3),
                address(rng.randrange(40)),
                b"\x11" * 20,
                b"\x05",
            ]
        ),
        rng.choice(
            [address(2)] * 9
            + [address(1), address(rng.randrange(40)), None, b"", b"\xad\x00"]
        ),
        nonce=rng.choice([None, -1, 0, 1, 2, 127, 128, 2**40]),
        value_string=rng.choice(DECIMAL_EDGE_CASES),
        value_binary_hex=rng.choice(HEX_EDGE_CASES),
        value_f64=rng.choice([None, 0.0, 1.5]),
        input=calldata,
        gas_limit=rng.choice([None, 0, 21_000, 90_000]),
        gas_used=rng.choice([None, 0, 21_000, 21_000, 50_000]),
        gas_price=rng.choice(GAS_PRICES),
        transaction_type=rng.choice([None, 0, 2]),
        max_fee_per_gas=rng.choice(GAS_PRICES),
        success=rng.choice([True] * 6 + [False, None]),
        n_input_bytes=rng.choice([None, len(calldata or b"")]),
        n_input_zero_bytes=rng.choice(
            [None, 1, (calldata or b"").count(0), (calldata or b"").count(0)]
        ),
    )


def _shuffle_with_duplicates(rng, rows):
    rows = rows + rng.sample(rows, len(rows) // 4)
    return rng.sample(rows, len(rows))


def _generate_late_tables(rng, blocks, transactions):
    late_blocks = [
        _random_block(rng, number, 30)
        for number in (0, 3, 7, 7, 7, 24, 25, 1_021, 150_011, 150_012, 150_012)
    ]
    heights = [0, 3, 7, 24, 40, 1_021, 150_011, 150_012]
    new_txs = [
        _random_transaction(rng, 1_000 + i % 20, rng.choice(heights), 200 + i)
        for i in range(30)
    ]
    moved_txs = [
        row | {"block_number": 1_021, "transaction_index": 300 + i}
        for i, row in enumerate(transactions[::40])
    ]
    modified_txs = [
        row | {"to_address": rng.choice([None, address(4)]), "success": False}
        for row in new_txs[:8] + moved_txs
    ]
    return {
        "late_blocks": _shuffle_with_duplicates(rng, late_blocks + blocks[10:14]),
        "late_transactions": _shuffle_with_duplicates(
            rng, new_txs + moved_txs + modified_txs + transactions[5:15]
        ),
    }


def _generate_fork_tables(rng, blocks, transactions):
    heights = [0, 7, 9, 24, 1_022, 150_010]
    fork_blocks = [
        _random_block(rng, number, 30)
        | {"block_hash": block_hash(rng.randrange(10**6))}
        for number in heights * 2
    ]
    invalid_blocks = [
        block(9, block_hash=None),
        block(11, block_hash=None),
        block(12) | {"block_number": None},
    ]
    positions = [
        (rng.choice([*heights, 11, 12]), rng.choice([0, 1, 2, 400 + i]))
        for i in range(60)
    ]
    new_txs = [
        _random_transaction(rng, 2_000 + i % 50, *position)
        for i, position in enumerate(positions)
    ]
    existing_txs = [
        row | {"block_number": rng.choice([7, 9])} for row in transactions[::15]
    ]
    required_columns = [
        "transaction_hash",
        "block_number",
        "transaction_index",
        "from_address",
    ]
    incomplete_txs = [
        row | {rng.choice(required_columns): None} for row in new_txs[:16]
    ]
    return {
        "fork_blocks": _shuffle_with_duplicates(
            rng, fork_blocks + invalid_blocks + blocks[14:17]
        ),
        "fork_transactions": _shuffle_with_duplicates(
            rng, new_txs + existing_txs + incomplete_txs
        ),
    }


def _generate_request_tables(transactions):
    known_hash = transactions[20]["transaction_hash"].hex()
    known_address = address(2).hex()
    terms = [
        *(
            None,
            "",
            " ",
            "0x",
            "0",
            "7",
            "007",
            " 7",
            "7\n",
            "-1",
            "24",
            "\u0667",
            "9" * 19,
            "0" * 63 + "7",
        ),
        *(
            known_hash,
            f" 0X{known_hash.upper()}\u00a0",
            f"\u200b{known_hash}",
            f"0x0x{known_hash[2:]}",
        ),
        *(
            known_address,
            f"\u30000x{known_address}\r\n",
            f"0x {known_address}",
            address(999).hex(),
        ),
        *(
            "1" * 40,
            "0x" + "1" * 40,
            "z" * 40,
            "\U0001f600" * 64,
            tx_hash(10**9).hex(),
            block_hash(7).hex(),
        ),
        *(row["transaction_hash"].hex() for row in transactions[::4]),
    ]
    search_requests = [
        (term, page)
        for term in terms
        for page in ("search", "block", "tx", "address", "Block", None)
    ]
    day = date(2023, 10, 29)
    now = datetime.fromtimestamp(DST_TRANSITION_TS + 7_200.75, UTC)
    date_ranges = [
        (day, None),
        (day, day - timedelta(1)),
        (None, day),
        (date(1, 1, 1), date(9_999, 12, 31)),
    ]
    date_requests = [
        (*date_range, limit)
        for date_range in date_ranges
        for limit in (None, 9, 10, 20, 20_000, 20_001)
    ]
    presets = [
        (name, now, None, None)
        for name in (None, "Last 1 hour", "Last 7 days", "Last 30 days", "last 1 hour")
    ]
    durations = [
        -1,
        0,
        0.5,
        21_600,
        21_601,
        86_400,
        86_401,
        604_800,
        604_801,
        2_592_000,
        2_592_001,
        10**9,
    ]
    custom_ranges = [
        ("Custom", None, now - timedelta(seconds=duration), now)
        for duration in durations
    ]
    incomplete = [
        ("Custom", now, None, now),
        ("Custom", now, now, None),
        ("Last 6 hours", None, now, now),
    ]
    return {
        "search_terms": _to_numbered_rows(["term_id", "term", "page"], search_requests),
        "date_requests": _to_numbered_rows(
            ["request_id", "start_date", "end_date", "max_rows"], date_requests
        ),
        "gas_requests": _to_numbered_rows(
            ["request_id", "timeframe", "asked_at", "custom_start", "custom_end"],
            presets + custom_ranges + incomplete,
        ),
        "watchlist": _to_numbered_rows(
            ["watch_id", "address"],
            [(None,), (address(3),), (address(3),), (address(999),)],
        ),
        "ingestion_meta": [
            {"pipeline_name": name, "last_ingested_block": number, "updated_at": now}
            for name, number in (("serving_tables_v1", 6), ("another/load", 10**6))
        ],
    }


def _to_numbered_rows(columns, rows):
    return [dict(zip(columns, (row_id, *row))) for row_id, row in enumerate(rows)]
