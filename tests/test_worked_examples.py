"""Test reports on a small dataset against hand-calculated results."""

from datetime import date, datetime

import pytest

from chainhouse.reports.catalog import REPORTS
from tests.rows import (
    GWEI,
    A,
    B,
    C,
    block,
    sort_rows,
    tx,
    tx_hash,
    values,
    write_data_folder,
)

# 10:00 and 22:00 UTC on Sunday, 1 October 2023: Sunday 12:00 and Monday 00:00 in Central Europe.
NOON, MIDNIGHT = 1_696_154_400, 1_696_197_600
SUNDAY = date(2023, 10, 1)
MONDAY = date(2023, 10, 2)
WEEK_BEFORE = date(2023, 9, 25)
CALLDATA = b"\x01\x02\x03\x04"
MISMATCHED_INPUT_LENGTH = {"input": b"\0", "n_input_bytes": 7}
CHECKPOINT = {
    "pipeline_name": "serving_tables_v1",
    "last_ingested_block": 2,
    "updated_at": datetime(2023, 10, 1),
}

BLOCKS = [
    block(0, timestamp=0),
    block(
        1,
        timestamp=NOON,
        author=A,
        extra_data=b"x",
        gas_used=300,
        base_fee_per_gas=2 * GWEI,
    ),
    block(2, timestamp=NOON + 70, author=A, extra_data=b"w", gas_used=500),
    block(5, timestamp=MIDNIGHT, author=B, gas_used=100, base_fee_per_gas=9 * GWEI),
    block(22, timestamp=MIDNIGHT + 1, author=A, gas_used=0),
]
TRANSACTIONS = [
    tx(0, 0, 0),
    tx(
        1,
        1,
        0,
        A,
        B,
        nonce=0,
        gas_used=100,
        gas_limit=200,
        gas_price=3 * GWEI,
        value_string="9",
        input=CALLDATA,
    ),
    tx(
        2,
        1,
        1,
        A,
        B,
        nonce=3,
        gas_used=200,
        gas_limit=100,
        gas_price=6 * GWEI,
        input=CALLDATA + b"\0",
        success=False,
    ),
    tx(
        3,
        2,
        2,
        B,
        A,
        gas_used=100,
        gas_price=12 * GWEI,
        value_string=" 10 ",
        transaction_type=2,
        **MISMATCHED_INPUT_LENGTH,
    ),
    tx(4, 3, 0, value_string="1e3"),
    tx(5, 5, 0, A, C, nonce=3, gas_used=100, gas_price=8 * GWEI, max_fee_per_gas=GWEI),
    tx(6, 5, 1, C, b"", gas_used=None, gas_price=None, value_string="9" * 38),
    tx(7, 30, 0, A, b"short"),
]
TABLES = {
    "source_blocks": [*BLOCKS, BLOCKS[1]],
    "source_transactions": [*TRANSACTIONS, TRANSACTIONS[1]],
    "late_blocks": [BLOCKS[1], block(3), block(5), block(40)],
    "late_transactions": [TRANSACTIONS[1], tx(8, 2, 0), tx(1, 5, 2), tx(9, 40, 0)],
    "fork_blocks": [block(1), block(1, gas_used=1), block(2, block_hash=None)],
    "fork_transactions": [tx(1, 1, 0), tx(2, 1, 0), tx(3, None, 0), tx(3, None, 0)],
    "ingestion_meta": [CHECKPOINT],
}
HEX_A, HEX_B, HEX_C = A.hex(), B.hex(), C.hex()


def tx_hash_hex(number):
    return tx_hash(number).hex()


EXPECTED = {
    "latest_block": [(40, 22, 2, 38)],
    "missing_block_ranges": [(3, 4, 2, 1), (6, 21, 16, 0)],
    "unloadable_transactions": [
        (tx_hash_hex(0), 0, 0, "before_first_block"),
        (tx_hash_hex(4), 3, 0, "missing_block"),
        (tx_hash_hex(7), 30, 0, "above_head"),
    ],
    "incomplete_blocks": [(2, 1, 2, 500, 100, 0)],
    "missed_late_rows": [
        (2, False, False, 1, 0, 1),
        (3, True, False, 0, 0, 1),
        (5, False, True, 0, 1, 1),
    ],
    "nonce_gaps": [
        (tx_hash_hex(2), HEX_A, 1, 0, 3, "gap", 2),
        (tx_hash_hex(5), HEX_A, 5, 3, 3, "repeat", 0),
    ],
    "transaction_field_audit": [
        (tx_hash_hex(2), "gas_over_limit", 1),
        (tx_hash_hex(3), "input_counts", 2),
        (tx_hash_hex(4), "bad_value", 3),
        (tx_hash_hex(5), "price_over_cap", 5),
        (tx_hash_hex(6), "oversized_value", 5),
        (tx_hash_hex(7), "bad_length", 30),
    ],
    "top_counterparties": [
        (HEX_A, 1, HEX_B, 2, 1, 2),
        (HEX_A, 2, HEX_C, 1, 0, 5),
        (HEX_B, 1, HEX_A, 1, 2, 2),
        (HEX_C, 1, HEX_A, 0, 1, 5),
    ],
    "method_usage": [(HEX_B, "01020304", 2, 1, 1, 150, 1, 1)],
    "block_author_shares": [
        (HEX_A, 1, 3, 0.75, 0.75, b"w".hex(), 2),
        (HEX_B, 2, 1, 0.25, 1, None, 1),
    ],
    "hourly_block_index": [
        (NOON, 1, NOON, 2 * GWEI, 1),
        *(
            (NOON + 3_600 * hours, 2, NOON + 70, None, int(hours == 1))
            for hours in range(1, 12)
        ),
        (MIDNIGHT, 5, MIDNIGHT, 9 * GWEI, 1),
        (MIDNIGHT + 3_600, 22, MIDNIGHT + 1, None, 1),
    ],
    "daily_active_addresses": [(SUNDAY, 2, 2, 2, 2, 2), (MONDAY, 2, 1, 2, 1, 3)],
    "sender_retention": [
        (WEEK_BEFORE, 0, 2, 2, 1),
        (WEEK_BEFORE, 1, 1, 2, 0.5),
        (MONDAY, 0, 1, 1, 1),
    ],
    "largest_daily_transfers": [
        (SUNDAY, 1, tx_hash_hex(3), 2, HEX_B, HEX_A, 10),
        (SUNDAY, 2, tx_hash_hex(1), 1, HEX_A, HEX_B, 9),
        (MONDAY, 1, tx_hash_hex(5), 5, HEX_A, HEX_C, 1),
    ],
    "transaction_type_mix": [
        (SUNDAY, -1, 2, 2 / 3, 4.5, 0, 1.25),
        (SUNDAY, 2, 1, 1 / 3, 12, 7, None),
        (MONDAY, -1, 2, 1, 8, 0, None),
    ],
    "gas_series_rollups": [
        (60, NOON, 4.5, 2, 2),
        (60, NOON + 60, 12, 1, 1),
        *((width, NOON, 7, 3, 3) for width in (300, 900, 3_600)),
        *((width, MIDNIGHT, 8, 2, 1) for width in (60, 300, 900, 3_600)),
        (10_800, NOON - 3_600, 7, 3, 3),
        (10_800, MIDNIGHT - 3_600, 8, 2, 1),
    ],
    "block_fee_split": [
        (1, HEX_A, 2, 1_500 * GWEI, 600 * GWEI, 900 * GWEI, 5),
        (2, HEX_A, 1, 1_200 * GWEI, 0, 1_200 * GWEI, 12),
        (5, HEX_B, 1, 800 * GWEI, 800 * GWEI, 0, 8),
        (22, HEX_A, 0, 0, 0, 0, None),
    ],
    "tip_suggestions": [
        (1, 2, GWEI, GWEI, 4 * GWEI),
        (2, 3, GWEI, 4 * GWEI, 12 * GWEI),
        (5, 4, 0, GWEI, 12 * GWEI),
        (22, 1, 0, 0, 0),
    ],
    "gas_heatmap": [(1, 0, 2, 8, 8), (7, 12, 3, 7, 6)],
    "top_gas_consumers": [
        (SUNDAY, 1, HEX_B, 2, 300, 0.75, 1_500 * GWEI),
        (SUNDAY, 2, HEX_A, 1, 100, 0.25, 1_200 * GWEI),
        (MONDAY, 1, HEX_C, 1, 100, 1, 800 * GWEI),
    ],
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, data_dir, name):
    assert values(REPORTS[name](spark, data_dir)) == sort_rows(EXPECTED[name])


def test_constraint_violations(spark, data_dir):
    actual = values(REPORTS["constraint_violations"](spark, data_dir))
    assert len(actual) == 33
    assert [row for row in actual if row[2]] == [
        ("fork_blocks", "block_hash_null", 1),
        ("fork_blocks", "conflicting_key", 1),
        ("fork_blocks", "repeated_key", 1),
        ("fork_transactions", "block_number_null", 2),
        ("fork_transactions", "repeated_key", 1),
        ("fork_transactions", "shared_position", 1),
        ("late_transactions", "conflicting_key", 1),
        ("late_transactions", "repeated_key", 1),
        ("source_blocks", "repeated_key", 1),
        ("source_transactions", "repeated_key", 1),
    ]


def test_gas_series_includes_local_time(spark, data_dir):
    series = values(REPORTS["gas_series"](spark, data_dir))
    assert series == [
        (NOON, 7, 3, datetime(2023, 10, 1, 12)),
        (MIDNIGHT, 8, 2, datetime(2023, 10, 2)),
    ]
