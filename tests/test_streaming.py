"""Streaming tests covering late-arriving files, duplicates, restarts and batch retries after a crash."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chainhouse import schemas
from chainhouse.plans.merges import ConstraintViolationError
from chainhouse.sources.tables import Table
from chainhouse.sources.warehouse import Warehouse
from chainhouse.streaming import events, sessions, views
from chainhouse.streaming.feed import Feed
from chainhouse.streaming.load import stream_blocks
from tests import rows
from tests.rows import (
    GWEI,
    A,
    B,
    C,
    SimulatedCrash,
    block,
    create_chain,
    create_df,
    write_landing_files,
    crash_after,
    tx,
    tx_hash,
    values,
)
from tests.small_chain import BLOCKS, TRANSACTIONS


@pytest.fixture
def feed(spark, tmp_path):
    return Feed(
        spark,
        write_landing_files(tmp_path / "landing"),
        str(tmp_path / "job"),
        files_per_batch=1,
    )


@pytest.fixture
def crash_once(monkeypatch):
    """Return a runner that crashes a job just after its table is written, before Spark commits the batch."""

    def run_with_crash(job):
        original_replace = Table.replace

        def replace_then_crash(*args):
            original_replace(*args)
            raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Table, "replace", replace_then_crash)
            job()

    return run_with_crash


def test_streamed_tables_match_batch_load(spark, feed, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    write_landing_files(feed.landing_dir, BLOCKS[3:], TRANSACTIONS)
    with pytest.raises(SimulatedCrash):
        stream_blocks(feed, warehouse, crash_after("tx"))
    assert warehouse.checkpoint() == 0

    write_landing_files(feed.landing_dir, BLOCKS[:4])
    stream_blocks(feed, warehouse)
    expected = create_chain(spark, BLOCKS, TRANSACTIONS)
    assert values(warehouse.blocks.read()) == values(expected.blocks())
    assert values(warehouse.tx.read()) == values(expected.transactions())
    assert values(warehouse.address_tx.read()) == values(expected.ledger())
    assert warehouse.checkpoint() == 6

    warehouse.set_checkpoint(50)
    stream_blocks(feed, warehouse)
    assert warehouse.checkpoint() == 50


def test_conflicting_batch_fails_stream_before_writing(spark, feed, tmp_path):
    write_landing_files(feed.landing_dir, [block(1)], [tx(1, 1, 0), tx(2, 1, 0)])
    with pytest.raises(ConstraintViolationError, match="position_taken"):
        stream_blocks(feed, Warehouse(spark, tmp_path / "warehouse"))
    assert not list(Path(tmp_path / "warehouse").rglob("*.parquet"))


def test_unmatched_rows_on_either_side_join_after_restart(feed, crash_once):
    write_landing_files(
        feed.landing_dir,
        [block(0), block(1), block(3)],
        [tx(0, 0, 0), tx(2, 2, 0), tx(3, 3, 0), tx(9, 9, 0)],
    )
    assert values(events.stream_block_matches(feed), "transaction_hash") == [
        (tx_hash(3),)
    ]
    write_landing_files(
        feed.landing_dir,
        [block(2, timestamp=None), block(3)],
        [tx(1, 1, 0), tx(3, 3, 0)],
    )
    crash_once(lambda: events.stream_block_matches(feed))
    matches = values(
        events.stream_block_matches(feed), "transaction_hash", "block_timestamp"
    )
    assert matches == [(tx_hash(1), 1_000), (tx_hash(2), None), (tx_hash(3), 3_000)]


def test_watchlist_alerts_once_per_transaction_and_direction(spark, feed):
    watchlist_df = create_df(
        spark,
        [{"address": address} for address in (A, A, None, b"")],
        schemas.WATCHLIST,
    )
    for batch in (TRANSACTIONS[2:], TRANSACTIONS[:3]):
        write_landing_files(feed.landing_dir, BLOCKS, batch)
        alerts_df = events.follow_watchlist(feed, watchlist_df)
    expected = [(tx_hash(1), 0), (tx_hash(2), 0), (tx_hash(2), 1), (tx_hash(5), 1)]
    assert values(alerts_df, "transaction_hash", "direction") == expected


def test_late_row_updates_existing_time_bucket(feed, crash_once):
    write_landing_files(
        feed.landing_dir, [block(1), block(2, timestamp=None), block(9_000)]
    )
    first_batch = [
        tx(1, 1, 0, gas_price=GWEI),
        tx(2, 2, 0),
        tx(3, 9_000, 0, gas_price=None),
    ]
    write_landing_files(feed.landing_dir, transactions=first_batch)
    views.follow_gas_series(feed)
    write_landing_files(
        feed.landing_dir, transactions=[*first_batch, tx(4, 1, 1, gas_price=4 * GWEI)]
    )
    crash_once(lambda: views.follow_gas_series(feed))
    assert values(views.follow_gas_series(feed)) == [
        (900, 2.5, 2),
        (9_000_000, None, 1),
    ]


def test_address_summaries_count_each_transaction_once(feed, crash_once):
    write_landing_files(feed.landing_dir, BLOCKS[2:], TRANSACTIONS[3:])
    views.follow_address_summaries(feed)
    write_landing_files(feed.landing_dir, BLOCKS, TRANSACTIONS[:6])
    crash_once(lambda: views.follow_address_summaries(feed))
    summaries_df = views.follow_address_summaries(feed)
    assert values(summaries_df) == [
        (A, 2, 2, 4, 1, 3),
        (B, 3, 1, 4, 1, 6),
        (C, 1, 1, 2, 3, 6),
    ]


def test_late_file_does_not_evict_newer_transactions(feed, crash_once):
    write_landing_files(feed.landing_dir, BLOCKS, TRANSACTIONS[5:] * 3)
    crash_once(lambda: views.follow_recent_transactions(feed, limit=3))
    write_landing_files(feed.landing_dir, BLOCKS, TRANSACTIONS[:6])
    recent_df = views.follow_recent_transactions(feed, limit=3)
    assert values(recent_df, "position", "transaction_hash") == [
        (1, tx_hash(7)),
        (2, tx_hash(5)),
        (3, tx_hash(4)),
    ]


def test_late_transaction_merges_sessions_across_partitions(feed, crash_once):
    week_seconds = 604_800
    timestamps = {
        1: week_seconds - 1_800,
        2: week_seconds,
        3: week_seconds + 1_800,
        4: week_seconds + 3_601,
        5: None,
    }
    write_landing_files(
        feed.landing_dir,
        [
            block(number, timestamp=timestamp)
            for number, timestamp in timestamps.items()
        ],
    )
    first_batch = [
        tx(1, 1, 0, success=False),
        tx(3, 3, 0, success=None),
        tx(4, 4, 0),
        tx(5, 5, 0),
        tx(6, 2, 1, sender=B),
    ]
    write_landing_files(feed.landing_dir, transactions=first_batch)
    assert sessions.follow_sender_sessions(feed).count() == 4

    write_landing_files(feed.landing_dir, transactions=[tx(2, 2, 0), *first_batch])
    crash_once(lambda: sessions.follow_sender_sessions(feed))
    assert values(sessions.follow_sender_sessions(feed)) == [
        (A, timestamps[1], timestamps[3], 3, 1),
        (A, timestamps[4], timestamps[4], 1, 0),
        (B, timestamps[2], timestamps[2], 1, 0),
    ]


def test_reads_file_with_very_old_modification_time(feed):
    write_landing_files(feed.landing_dir, [block(1)], [tx(1, 1, 0)])
    events.stream_block_matches(feed)
    folder = Path(feed.landing_dir) / "transactions"
    existing_files = set(folder.iterdir())
    write_landing_files(feed.landing_dir, transactions=[tx(2, 1, 1)])
    os.utime(*(set(folder.iterdir()) - existing_files), times=(10**9, 10**9))
    assert events.stream_block_matches(feed).count() == 2


def test_running_stream_processes_blocks_that_arrive_after_start(spark, feed):
    write_landing_files(feed.landing_dir, [block(1)], [tx(1, 1, 0)])
    with ThreadPoolExecutor(1) as executor:
        series_future = executor.submit(
            views.follow_gas_series, replace(feed, interval="200 milliseconds")
        )
        while not spark.streams.active and not series_future.done():
            time.sleep(0.1)
        (query,) = spark.streams.active
        try:
            query.processAllAvailable()
            staging_dir = Path(
                write_landing_files(
                    Path(feed.landing_dir) / "staged",
                    [block(2)],
                    [tx(2, 2, 0), tx(1, 1, 0)],
                )
            )
            # Move files in atomically, since the stream may list the directory at any time.
            for file in sorted(staging_dir.glob("*/*.parquet")):
                file.rename(feed.landing_dir / file.relative_to(staging_dir))
            # The first call may return based on a file listing that started before the files arrived.
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()
    assert values(series_future.result()) == [(900, 1.0, 1), (1_800, 1.0, 1)]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (events.follow_watchlist, "direction", [(0,)]),
        (views.follow_gas_series, "tx_count", [(1,)]),
        (views.follow_address_summaries, "tx_count", [(1,), (1,)]),
        (views.follow_recent_transactions, "position", [(1,)]),
        (sessions.follow_sender_sessions, "tx_count", [(1,)]),
    ],
)
def test_transaction_arriving_before_its_block_is_counted_once(
    spark, feed, crash_once, job, column, expected
):
    extra_args = [create_df(spark, [{"address": A}], schemas.WATCHLIST)] * (
        job is events.follow_watchlist
    )
    write_landing_files(feed.landing_dir, transactions=[tx(1, 1, 0)] * 2)
    assert job(feed, *extra_args).isEmpty()
    write_landing_files(feed.landing_dir, [block(1)])
    crash_once(lambda: job(feed, *extra_args))
    assert values(job(feed, *extra_args), column) == expected


def test_streams_files_with_mixed_integer_types(spark, feed, tmp_path):
    for number, integer_type in enumerate(rows.INTEGER_TYPES, start=1):
        rows.write_block_file(feed.landing_dir, number, integer_type)
        table = rows.cast_integer_columns(
            rows.to_arrow_table([tx(number, number, 0)], schemas.TRANSACTIONS),
            integer_type,
        )
        pq.write_table(table, f"{feed.landing_dir}/transactions/{number}.parquet")
    mixed_feed = replace(feed, files_per_batch=2)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert values(views.follow_gas_series(mixed_feed, bucket_s=10_000)) == [(0, 1.0, 4)]
    stream_blocks(replace(mixed_feed, job_dir=str(tmp_path / "load")), warehouse)
    assert values(warehouse.tx.read(), "block_number", "gas_price") == [
        (number, GWEI) for number in (1, 2, 3, 4)
    ]


def test_stream_without_files_returns_empty_table(feed):
    assert events.stream_block_matches(feed).isEmpty()
