"""Test that reports still include a block with an out-of-range timestamp (milliseconds instead of seconds)."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from chainhouse.functions.times import HOUR
from chainhouse.operators import blocks, daily, gas_percentiles
from chainhouse.sketches import estimates
from tests.rows import A, B, C, block, create_chain, tx, values

MONDAY = date(2023, 10, 2)
MONDAY_NOON = 1_696_240_800


@pytest.fixture(scope="module")
def chain(spark):
    headers = [
        block(1, timestamp=MONDAY_NOON),
        block(2, timestamp=MONDAY_NOON * 1_000),
        block(3, timestamp=None),
    ]
    return create_chain(
        spark,
        headers,
        [tx(1, 1, 0, A, B), tx(2, 2, 0, A, B), tx(3, 2, 1, C, B), tx(4, 3, 0)],
    )


@pytest.mark.parametrize(
    ("job", "columns", "expected"),
    [
        (
            daily.daily_chain_stats,
            "local_date block_count tx_count",
            [(MONDAY, 1, 1), (None, 1, 2)],
        ),
        (
            daily.daily_active_addresses,
            "*",
            [(MONDAY, 1, 1, 2, 2, 2), (None, 2, 1, 3, 1, 3)],
        ),
        (
            daily.sender_retention,
            "*",
            [(MONDAY, 0, 1, 1, 1), (MONDAY, None, 1, 1, 1), (None, None, 1, 1, 1)],
        ),
        (
            daily.top_gas_consumers,
            "local_date tx_count gas_share",
            [(MONDAY, 1, 1), (None, 2, 1)],
        ),
        (
            daily.largest_daily_transfers,
            "local_date position",
            [(MONDAY, 1), (None, 1), (None, 2)],
        ),
        (
            daily.transaction_type_mix,
            "local_date tx_count share",
            [(MONDAY, 1, 1), (None, 2, 1)],
        ),
        (gas_percentiles.gas_heatmap, "*", [(1, 12, 1, 1, 1), (None, None, 2, 1, 1)]),
        (
            estimates.gas_quantiles,
            "period priced_tx",
            [("2023-10-02", 1), ("all", 3), (None, 2)],
        ),
    ],
)
def test_corrupt_timestamp_is_grouped_under_null_date(chain, job, columns, expected):
    assert values(job(chain), *columns.split()) == expected


def test_corrupt_timestamp_is_included_in_daily_sketches(spark, chain, tmp_path):
    estimates.write_daily_sketches(chain, str(tmp_path / "days"))
    active_addresses_df = estimates.active_addresses(spark, str(tmp_path / "days"))
    assert values(active_addresses_df) == [(MONDAY, 1, 2, 2, 2), (None, 2, 3, 3, 3)]


def test_hourly_index_gap_fill_is_distributed_across_partitions(chain):
    aggregations = (
        F.count("*").alias("hours"),
        F.sum(F.expr(f"hour_ts div {HOUR}")).alias("total"),
    )
    partition_stats = (
        blocks.hourly_block_index(chain)
        .groupBy(F.spark_partition_id())
        .agg(*aggregations)
        .collect()
    )
    expected_hours = range(MONDAY_NOON // HOUR, MONDAY_NOON * 1_000 // HOUR + 1)
    assert sum(row.hours for row in partition_stats) == len(expected_hours)
    assert 2 * sum(row.total for row in partition_stats) == len(expected_hours) * (
        expected_hours[0] + expected_hours[-1]
    )
    assert max(row.hours for row in partition_stats) < len(expected_hours) / 4
