"""A test chain small enough to verify by hand, spanning the 23-hour DST transition day of 26 March 2023."""

from tests.rows import ETH, GWEI, A, B, C, block, tx

BLOCKS = [
    block(0, timestamp=0),
    # Blocks 1-3: the last second of 25 March, the first second of 26 March and the first second of DST.
    block(1, timestamp=1_679_785_199),
    block(2, timestamp=1_679_785_200),
    block(3, timestamp=1_679_792_400),
    # Block 4 is missing. Block 5 has no transactions and falls on the last second of 26 March.
    block(5, timestamp=1_679_867_999),
    block(6, timestamp=1_679_868_000),
]

TRANSACTIONS = [
    tx(0, 0, 0, A, B),
    tx(1, 1, 0, A, B, value_string=str(ETH), gas_price=20 * GWEI),
    tx(2, 2, 0, A, A, value_string="15000000000", gas_price=10 * GWEI),
    tx(3, 2, 1, B, b"", value_string="0", gas_price=30 * GWEI, gas_used=100_000),
    tx(4, 2, 2, B, None, value_string=None, gas_price=None, success=False),
    tx(5, 3, 0, C, A, value_string="1234567890123456789012", gas_price=500_000 * GWEI),
    tx(6, 4, 0, A, C),
    tx(7, 6, 0, B, C, value_string="25000000000", gas_price=40 * GWEI, success=False),
]
