"""Test that sketch estimates stay within their error bounds of exact results computed in plain Python."""

import hashlib
from collections import Counter, defaultdict
from datetime import datetime
from itertools import combinations
from pathlib import Path
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.sketches import estimates, hash_index
from chainhouse.sources.chain import ExportedChain, open_chain
from tests.rows import block, create_df, read_served_transactions, values


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def wide_chain(spark):
    """Build a chain with more distinct senders than any sketch can retain.

    Sender n pays recipient 1 if n < 60,000 and recipient 2 if n >= 40,000.
    """
    row_id = F.col("id")
    sender = F.when(row_id < 60_000, row_id).otherwise(row_id - 20_000)
    transactions_df = spark.range(120_000).select(
        F.unhex(F.sha2(row_id.cast("string"), 256)).alias("transaction_hash"),
        F.when(row_id < 119_000, 1)
        .otherwise(50_000)
        .cast("long")
        .alias("block_number"),
        F.unhex(F.sha1(sender.cast("string"))).alias("from_address"),
        F.when(row_id < 60_000, F.lit(b"\x01"))
        .otherwise(F.lit(b"\x02"))
        .alias("to_address"),
        row_id.alias("gas_price"),
    )
    return ExportedChain(
        create_df(spark, [block(1), block(50_000, timestamp=100_000)], schemas.BLOCKS),
        transactions_df,
    )


def group_transactions_by_day(data_dir):
    rows_by_day = defaultdict(list)
    for row in read_served_transactions(data_dir):
        if row["time"] is not None:
            rows_by_day[
                datetime.fromtimestamp(row["time"], ZoneInfo("CET")).date()
            ].append(row)
    return rows_by_day


def extract_addresses(rows):
    return [
        address
        for row in rows
        for address in (row["from_address"], row["to_address"])
        if address is not None
    ]


def test_active_addresses(spark, data_dir, tmp_path):
    rows_by_day = group_transactions_by_day(data_dir)
    path = str(tmp_path / "sketches")
    estimates.write_daily_sketches(open_chain(spark, data_dir), path)
    actual = values(estimates.active_addresses(spark, path))
    assert [row[:2] for row in actual] == sorted(
        (day, len(rows)) for day, rows in rows_by_day.items()
    )
    for day, _, *active_counts in actual:
        windows = [
            [
                row
                for other_day in rows_by_day
                if 0 <= (day - other_day).days < n
                for row in rows_by_day[other_day]
            ]
            for n in (1, 7, 30)
        ]
        assert active_counts == pytest.approx(
            [len(set(extract_addresses(rows))) for rows in windows], rel=0.05, abs=3
        )


def test_gas_quantiles(spark, data_dir):
    prices = {
        str(day): [row["gas_price"] for row in rows if row["gas_price"] is not None]
        for day, rows in group_transactions_by_day(data_dir).items()
    }
    prices["all"] = sum(prices.values(), [])
    actual = values(estimates.gas_quantiles(open_chain(spark, data_dir)))
    assert [row[:2] for row in actual] == sorted(
        (period, len(period_prices))
        for period, period_prices in prices.items()
        if period_prices
    )
    for period, count, *quantiles in actual:
        for rank, quantile in zip((0.1, 0.5, 0.9, 0.99), quantiles):
            assert (
                sum(price < quantile for price in prices[period])
                <= (rank + 0.005) * count + 1
            )
            assert (
                sum(price <= quantile for price in prices[period])
                >= (rank - 0.005) * count - 1
            )


def test_heavy_addresses(spark, data_dir):
    entry_counts = Counter(extract_addresses(read_served_transactions(data_dir)))
    total = entry_counts.total()
    actual = values(estimates.heavy_addresses(open_chain(spark, data_dir)))
    assert {row[0] for row in actual} >= {
        address for address, count in entry_counts.items() if count >= 0.005 * total
    }
    for address, estimate, reported_total in actual:
        assert entry_counts[address] >= 0.004 * total
        assert abs(estimate - entry_counts[address]) <= max(1, 0.001 * total)
        assert reported_total == total


def test_shared_senders(spark, data_dir):
    senders = defaultdict(list)
    for row in read_served_transactions(data_dir):
        if row["to_address"]:
            senders[row["to_address"]].append(row["from_address"])
    top_recipients = sorted(
        senders, key=lambda recipient: (-len(senders[recipient]), recipient)
    )[:20]
    actual = values(estimates.shared_senders(open_chain(spark, data_dir)))
    assert [row[:2] for row in actual] == list(combinations(sorted(top_recipients), 2))
    for first, second, *counts in actual:
        union_size = len({*senders[first], *senders[second]})
        intersection_size = len({*senders[first]} & {*senders[second]})
        assert counts == pytest.approx(
            [union_size, intersection_size], abs=max(3, 0.05 * union_size)
        )


def test_estimates_stay_within_bounds_above_sketch_capacity(
    spark, wide_chain, tmp_path
):
    estimates.write_daily_sketches(wide_chain, str(tmp_path / "sketches"))
    active_7d = values(
        estimates.active_addresses(spark, str(tmp_path / "sketches")), "active_7d"
    )[-1][0]
    assert active_7d == pytest.approx(100_000, rel=0.05)
    assert values(estimates.shared_senders(wide_chain))[0][2:] == pytest.approx(
        (100_000, 20_000), abs=5_000
    )
    heavy_hitters = dict(
        values(estimates.heavy_addresses(wide_chain), "address", "estimated_entries")
    )
    assert heavy_hitters == pytest.approx({b"\x01": 60_000, b"\x02": 60_000}, abs=240)
    overall = values(estimates.gas_quantiles(wide_chain))[-1]
    assert overall[2:] == pytest.approx((12_000, 60_000, 108_000, 118_800), abs=600)


def test_hash_index_is_compact_with_no_false_negatives_and_few_false_positives(
    spark, wide_chain, tmp_path
):
    path = str(tmp_path / "index")
    hash_index.write_hash_index(wide_chain, path)
    assert (
        sum(file.stat().st_size for file in Path(path).rglob("*.parquet"))
        < 2.5 * 120_000
    )

    hashes = {
        number: hashlib.sha256(str(number).encode()).digest()
        for number in range(110_000, 130_000)
    }
    lookup_df = create_df(
        spark,
        [{"transaction_hash": value} for value in hashes.values()] * 2,
        schemas.TRANSACTIONS[:1],
    )
    actual = values(hash_index.locate_hashes(lookup_df, path))
    true_positives = {
        (hashes[number], 0 if number < 119_000 else 50_000)
        for number in range(110_000, 120_000)
    }
    assert true_positives <= set(actual)
    assert len(actual) - len(true_positives) < 0.002 * 2 * len(hashes)
