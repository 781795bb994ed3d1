"""Tests for reports whose sums overflow the 38-digit decimal precision of SQL engines."""

import pytest

from chainhouse.operators import addresses, daily
from tests.rows import A, B, C, address, block, create_chain, tx, values

MAX_AMOUNT = 10**37 - 1
D, E = address(4), address(5)


@pytest.fixture
def chain(spark):
    """Transfer MAX_AMOUNT 11 times from A through B to C, so only B's net flow of the three fits in 38 digits."""
    address_pairs = [(A, B)] * 11 + [(B, C)] * 11
    large_transfers = [
        tx(n, 1, n, *pair, value_string=str(MAX_AMOUNT), gas_price=None)
        for n, pair in enumerate(address_pairs)
    ]
    return create_chain(
        spark,
        [block(1)],
        [*large_transfers, tx(99, 1, 99, D, E, value_string="0", gas_price=1)],
    )


def test_net_flows_rank_ties_equally_and_nulls_last(chain):
    assert values(addresses.address_net_flows(chain)) == [
        (A, 0, None, 0, None, 4),
        (B, None, None, 0, 0, 1),
        (C, None, 0, 0, None, 4),
        (D, 0, 0, 21_000, -21_000, 3),
        (E, 0, 0, 0, 0, 1),
    ]


@pytest.mark.usefixtures("many_tasks")
def test_running_total_recovers_after_decimal_overflow(chain):
    statements_df = addresses.address_statements(chain)
    running_totals = values(
        statements_df.where(statements_df.address == B), "entry_number", "running_wei"
    )
    net_transfer_counts = [*range(1, 12), *range(10, -1, -1)]
    assert running_totals == [
        (n, None if count == 11 else count * MAX_AMOUNT)
        for n, count in enumerate(net_transfer_counts, start=1)
    ]


def test_daily_transferred_total_is_null_on_overflow(chain):
    assert values(daily.daily_chain_stats(chain), "fees_wei", "moved_wei") == [
        (21_000, None)
    ]
