"""Shuffle volume tests: full rows are shuffled only once for new transactions and never for stored ones."""

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.operators import serving, shortlists
from chainhouse.operators.audits import ledger_discrepancies
from chainhouse.plans import load, merges
from chainhouse.plans.quarantine import quarantine_table, quarantine_transactions
from chainhouse.reports import trials
from chainhouse.sources.chain import StoredChain
from chainhouse.sources.warehouse import Warehouse
from chainhouse.streaming.feed import Feed
from chainhouse.streaming.load import stream_blocks
from tests import rows
from tests.heavy_chain import BLOCKS, PAYLOAD_BYTES, TRANSACTIONS, measure_shuffle_bytes
from tests.rows import block, tx, values

TRANSACTION_COUNT = len(TRANSACTIONS)


@pytest.fixture(scope="module")
def stopped(spark, tmp_path_factory):
    """Create a landing folder and a warehouse whose load crashed just before writing its checkpoint."""
    path = tmp_path_factory.mktemp("stopped")
    landing = rows.write_landing_files(
        path / "landing", BLOCKS, TRANSACTIONS + TRANSACTIONS[:5]
    )
    with pytest.raises(rows.SimulatedCrash):
        load.incremental_load(
            spark, landing, path / "warehouse", progress=rows.crash_after("address_tx")
        )
    return path


@pytest.fixture
def landing(stopped, tmp_path):
    return str(shutil.copytree(stopped / "landing", tmp_path / "landing"))


@pytest.fixture
def warehouse(spark, stopped, tmp_path):
    return Warehouse(
        spark, shutil.copytree(stopped / "warehouse", tmp_path / "warehouse")
    )


def row_counts(warehouse):
    return warehouse.tx.read().count(), warehouse.address_tx.read().count()


def test_restart_skips_stored_rows(spark, landing, warehouse, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert (
        measure_shuffle_bytes(
            spark, lambda: load.incremental_load(spark, landing, warehouse.folder.path)
        )
        < 150 * TRANSACTION_COUNT
    )
    assert (row_counts(warehouse), warehouse.checkpoint()) == (
        (TRANSACTION_COUNT, 2 * TRANSACTION_COUNT),
        100,
    )


@pytest.mark.parametrize("most_keys", [0, shortlists.BROADCAST_KEYS])
def test_finds_duplicates_with_and_without_broadcast(spark, monkeypatch, most_keys):
    monkeypatch.setattr(shortlists, "BROADCAST_KEYS", most_keys)
    duplicates = [tx(1, 1, 0), tx(2, 1, 1, transaction_hash=None)] * 2
    source_df = rows.create_df(
        spark, [*duplicates, tx(1, 2, 0), tx(3, 2, 1)], schemas.TRANSACTIONS
    )
    with shortlists.duplicate_hash_filter(source_df) as duplicate_filter:
        assert values(
            duplicate_filter.apply(source_df, lambda df: df.distinct())
        ) == values(source_df.distinct())


@pytest.mark.parametrize(
    ("most_bytes", "rivals"), [(0, []), (2**20, []), (2**20, [block(64, timestamp=1)])]
)
def test_bulk_timestamp_enrichment_matches_join(spark, monkeypatch, most_bytes, rivals):
    monkeypatch.setattr(serving, "BROADCAST_TIME_BYTES", most_bytes)
    block_rows = [
        block(-1),
        block(0),
        block(63, timestamp=None),
        block(64),
        block(1, block_number=None),
        *rivals,
    ]
    blocks_df, tx_df = rows.create_batch(
        spark,
        block_rows,
        [tx(1, number, 0) for number in (-1, 0, 1, 63, 64, 128, None)],
    )
    assert values(serving.enrich_transactions_bulk(tx_df, blocks_df)) == values(
        serving.enrich_transactions(tx_df, blocks_df)
    )


def test_replay_shuffles_only_blocks_with_late_rows(spark, landing, warehouse):
    rows.write_landing_files(
        landing,
        [],
        [tx(1, 7, 20), TRANSACTIONS[0] | {"block_number": 8, "transaction_index": 20}],
    )
    assert (
        measure_shuffle_bytes(
            spark,
            lambda: load.replay_from_block(spark, landing, warehouse.folder.path, 0),
        )
        < 150 * TRANSACTION_COUNT
    )
    assert row_counts(warehouse) == (TRANSACTION_COUNT + 1, 2 * TRANSACTION_COUNT + 4)


def test_ledger_audit_joins_entries_only_in_suspect_blocks(spark, warehouse):
    common_rows = [
        tx(1, 1, 20, sender=None, recipient=None),
        *(tx(2, 2, 20, recipient=None, chain_id=n) for n in (1, 2)),
    ]
    stored_df, ledger_source_df = (
        rows.create_df(
            spark, [*common_rows, tx(3, 3, 20, value_string=value)], schemas.TX
        )
        for value in "12"
    )
    warehouse.tx.append(stored_df)
    warehouse.address_tx.append(serving.address_ledger(ledger_source_df))
    actual = []

    def run_audit():
        actual.extend(
            values(
                ledger_discrepancies(StoredChain(warehouse)), "block_number", "issue"
            )
        )

    shuffle_bytes = measure_shuffle_bytes(spark, run_audit)
    assert actual == [
        (1, "missing"),
        (1, "orphaned"),
        *[(2, "different")] * 2,
        *[(3, "different")] * 2,
    ]
    assert shuffle_bytes < schemas.HASH_BYTES * TRANSACTION_COUNT


def test_backfill_shuffles_calldata_once_and_compresses_with_zstd(
    spark, landing, tmp_path
):
    assert (
        measure_shuffle_bytes(
            spark, lambda: load.incremental_load(spark, landing, tmp_path / "new")
        )
        < 1.5 * PAYLOAD_BYTES
    )
    assert row_counts(Warehouse(spark, tmp_path / "new")) == (
        TRANSACTION_COUNT,
        2 * TRANSACTION_COUNT,
    )
    files = (tmp_path / "new" / "tx").rglob("*.parquet")
    assert {
        pq.read_metadata(file).row_group(0).column(0).compression for file in files
    } == {"ZSTD"}


def test_stream_shuffles_calldata_once(spark, tmp_path):
    landing = rows.write_landing_files(tmp_path / "landing", BLOCKS[::2], TRANSACTIONS)
    warehouse = Warehouse(spark, tmp_path / "new")
    feed = Feed(
        spark,
        rows.write_landing_files(landing, BLOCKS[1::2]),
        str(tmp_path / "job"),
        files_per_batch=1,
    )
    assert (
        measure_shuffle_bytes(spark, lambda: stream_blocks(feed, warehouse))
        < 1.5 * PAYLOAD_BYTES
    )
    assert row_counts(warehouse) == (TRANSACTION_COUNT, 2 * TRANSACTION_COUNT)


def test_incremental_load_shuffles_new_calldata_once(spark, landing, warehouse):
    new_rows = [
        row
        | {
            "block_number": row["block_number"] + 100,
            "transaction_hash": row["transaction_hash"][::-1],
        }
        for row in TRANSACTIONS
    ]
    rows.write_landing_files(
        landing,
        [block(number) for number in range(101, 201)],
        [*new_rows, new_rows[0] | {"transaction_index": 20}],
    )
    path = warehouse.folder.path
    assert (
        measure_shuffle_bytes(
            spark, lambda: load.incremental_load(spark, landing, path)
        )
        < 1.5 * PAYLOAD_BYTES
    )
    assert row_counts(warehouse) == (2 * TRANSACTION_COUNT, 4 * TRANSACTION_COUNT + 2)


def test_dry_run_shuffles_calldata_once(spark, tmp_path):
    tables = {
        "source_blocks": BLOCKS,
        "source_transactions": TRANSACTIONS + TRANSACTIONS[:5],
    }
    data_dir = rows.write_data_folder(
        tmp_path, **tables, fork_transactions=[tx(1, 7, 20), TRANSACTIONS[0]]
    )
    actual = []
    shuffle_bytes = measure_shuffle_bytes(
        spark,
        lambda: actual.extend(
            trials.quarantine_transactions(spark, data_dir).collect()
        ),
    )
    assert sorted(row.verdict for row in actual) == ["accepted", "already_stored"]
    assert shuffle_bytes < 1.5 * PAYLOAD_BYTES


def strip_calldata(transactions):
    """Return the transactions with empty calldata, so that hashes dominate their size."""
    return [row | {"input": b""} for row in transactions]


def test_ledger_entries_of_new_blocks_are_not_shuffled(spark, tmp_path, monkeypatch):
    store_entries = merges.store_entries
    shuffle_bytes = []
    monkeypatch.setattr(
        merges,
        "store_entries",
        lambda *args: shuffle_bytes.append(
            measure_shuffle_bytes(spark, lambda: store_entries(*args))
        ),
    )
    landing = rows.write_landing_files(
        tmp_path / "landing", BLOCKS, strip_calldata(TRANSACTIONS + TRANSACTIONS[:5])
    )
    load.replay_from_block(spark, landing, tmp_path / "new", 0)
    assert row_counts(Warehouse(spark, tmp_path / "new")) == (
        TRANSACTION_COUNT,
        2 * TRANSACTION_COUNT,
    )
    assert shuffle_bytes == [0]


@pytest.mark.parametrize("most_keys", [0, 6, shortlists.BROADCAST_KEYS])
def test_blocks_with_conflicts_get_ledger_entries_from_incoming_rows(
    spark, tmp_path, monkeypatch, most_keys
):
    def build_ledger(transactions):
        return serving.address_ledger(rows.create_df(spark, transactions, schemas.TX))

    monkeypatch.setattr(shortlists, "BROADCAST_KEYS", most_keys)
    warehouse = Warehouse(spark, tmp_path).prepare()
    ledger_tx = tx(3, 3, 0, value_string="stored")
    warehouse.tx.append(
        rows.create_df(
            spark, [tx(1, 1, 0, value_string="stored"), tx(2, 2, 0)], schemas.TX
        )
    )
    warehouse.address_tx.append(build_ledger([ledger_tx]))
    stored_hash_rows = [tx(1, 1, 0), tx(2, 4, 0)]
    duplicate_hash_rows = [tx(5, 5, 0), tx(5, 5, 1)]
    new_ledger_rows = [
        *stored_hash_rows,
        *duplicate_hash_rows,
        tx(6, 6, 0),
        tx(7, 7, 0),
        tx(8, 8, 0),
        tx(9, 9, 0),
    ]
    conflicting_rows = [
        tx(3, 3, 0),
        tx(6, 6, 0, nonce=-1, value_string=None),
        tx(7, 7, 0),
    ]
    load.store_batch(
        warehouse,
        *rows.create_batch(
            spark,
            [block(n, timestamp=None) for n in range(10)],
            new_ledger_rows + conflicting_rows,
        ),
    )
    expected_df = build_ledger([ledger_tx, *new_ledger_rows]).withColumn(
        "block_timestamp", F.lit(None)
    )
    assert values(warehouse.address_tx.read()) == values(expected_df)


def test_small_file_gets_small_bloom_filter(spark, tmp_path):
    Warehouse(spark, tmp_path).prepare().tx.append(
        rows.create_df(spark, strip_calldata(TRANSACTIONS), schemas.TX)
    )
    (file,) = (tmp_path / "tx").rglob("*.parquet")
    footer = pq.read_metadata(file)
    page_bytes = sum(
        footer.row_group(0).column(index).total_compressed_size
        for index in range(footer.num_columns)
    )
    assert (
        TRANSACTION_COUNT
        < file.stat().st_size - page_bytes - footer.serialized_size
        < 6 * TRANSACTION_COUNT
    )


def test_batch_does_not_shuffle_stored_positions_between_its_blocks(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path).prepare()
    count = 40_000
    column_exprs = {
        "transaction_hash": "unhex(sha2(string(id), 256))",
        "block_number": "2L",
        "transaction_index": "id",
    }
    stored_df = spark.range(count).crossJoin(
        rows.create_df(spark, [tx(0, 2, 0)], schemas.TX)
    )
    warehouse.tx.append(
        stored_df.withColumns(
            {name: F.expr(expr) for name, expr in column_exprs.items()}
        )
    )
    batch = rows.create_batch(spark, [block(1), block(3)], [tx(1, 1, 0), tx(3, 3, 0)])
    assert (
        measure_shuffle_bytes(spark, lambda: load.store_batch(warehouse, *batch))
        < count
    )
    assert row_counts(warehouse) == (count + 2, 4)


def test_collision_filter_selects_blocks_with_duplicate_indexes(spark):
    indexes_by_block = {
        1: [-64, -1, 0, 31, 32, 63, 64, 2**40],
        2: [0, 63, 63],
        3: [-1, -1],
        4: [None, None],
        5: [2**40] * 3,
    }
    positions = [
        (number, index)
        for number, indexes in indexes_by_block.items()
        for index in indexes
    ]
    positions_df = spark.createDataFrame(
        positions, "block_number long, transaction_index long"
    )
    with shortlists.position_collision_filter(positions_df) as collision_filter:
        assert values(
            collision_filter.narrow(positions_df).select("block_number").distinct()
        ) == [(2,), (3,), (4,), (5,)]


def test_large_batch_shuffles_only_hashes_with_matching_fingerprints(
    spark, warehouse, monkeypatch, configure
):
    monkeypatch.setattr(merges, "BROADCAST_HASHES", 0)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    new_rows = [
        row | {"transaction_hash": row["transaction_hash"][::-1]}
        for row in TRANSACTIONS
    ]
    incoming_df = rows.create_df(
        spark, strip_calldata([*new_rows, *TRANSACTIONS[:1] * 2]), schemas.TX
    )
    actual = []

    def collect_known_hashes():
        with merges.known_hashes(warehouse.tx, incoming_df) as known_df:
            actual.extend(values(known_df))

    shuffle_bytes = measure_shuffle_bytes(spark, collect_known_hashes)
    assert actual == [(TRANSACTIONS[0]["transaction_hash"], 1)]
    assert shuffle_bytes < 1.5 * schemas.HASH_BYTES * TRANSACTION_COUNT


def test_quarantine_classifies_rows_without_shuffling_calldata(
    spark, warehouse, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    conflicting_rows = [
        row | {"transaction_hash": row["transaction_hash"][::-1]}
        for row in TRANSACTIONS
    ]
    incoming_df = rows.create_df(
        spark, [*conflicting_rows, TRANSACTIONS[0], tx(1, 7, 20)], schemas.TRANSACTIONS
    )
    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: quarantine_transactions(warehouse, incoming_df)
    )
    quarantined = values(
        quarantine_table(warehouse).read(), "transaction_hash", "input", "verdict"
    )
    assert sorted(quarantined) == sorted(
        (row["transaction_hash"], row["input"], "position_taken")
        for row in conflicting_rows
    )
    assert row_counts(warehouse) == (TRANSACTION_COUNT + 1, 2 * TRANSACTION_COUNT + 2)
    assert shuffle_bytes < 3.5 * PAYLOAD_BYTES
