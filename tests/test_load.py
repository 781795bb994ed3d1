"""Tests for the incremental load: checkpoints, replays, constraint violations and crash recovery."""

from pathlib import Path

import pytest

from chainhouse import schemas
from chainhouse.operators.audits import ledger_discrepancies
from chainhouse.plans import merges, sizing
from chainhouse.plans.load import LoadReport, incremental_load, replay_from_block
from chainhouse.sources.chain import StoredChain
from chainhouse.sources.warehouse import Warehouse
from tests.rows import (
    SimulatedCrash,
    block,
    create_chain,
    create_batch,
    create_df,
    write_landing_files,
    crash_after,
    tx,
    tx_hash,
    values,
)
from tests.small_chain import BLOCKS, TRANSACTIONS


@pytest.fixture
def landing(tmp_path):
    return write_landing_files(
        tmp_path / "landing", BLOCKS + BLOCKS[:2], TRANSACTIONS + TRANSACTIONS[:2]
    )


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def warehouse(spark, path):
    return Warehouse(spark, path, range_blocks=3).prepare()


@pytest.fixture(scope="module")
def whole_chain(spark):
    chain = create_chain(spark, BLOCKS, TRANSACTIONS)
    return [
        values(chain.blocks()),
        values(chain.transactions()),
        values(chain.ledger()),
    ]


def read_warehouse_tables(warehouse):
    return [
        values(table.read())
        for table in (warehouse.blocks, warehouse.tx, warehouse.address_tx)
    ]


def list_parquet_files(path):
    return sorted(Path(path).rglob("*.parquet"))


def test_backfill_deduplicates_rows_and_rerun_writes_nothing(
    spark, landing, path, warehouse, whole_chain
):
    assert incremental_load(spark, landing, path) == LoadReport(
        1, 6, block_rows=6, tx_rows=7, ledger_rows=12
    )
    assert [len(rows) for rows in whole_chain] == [5, 6, 10]
    assert (read_warehouse_tables(warehouse), warehouse.checkpoint()) == (
        whole_chain,
        6,
    )

    files_before = list_parquet_files(path)
    assert incremental_load(spark, landing, path) == LoadReport(7, 6, 0, 0, 0)
    assert list_parquet_files(path) == files_before


def test_two_partial_loads_match_full_load(
    spark, landing, path, warehouse, whole_chain
):
    incremental_load(spark, landing, path, last_block=4)
    assert warehouse.checkpoint() == 3
    incremental_load(spark, landing, path)
    assert read_warehouse_tables(warehouse) == whole_chain


def test_load_recovers_from_crash_after_each_table(
    spark, landing, path, warehouse, whole_chain
):
    for table in ("blocks", "tx", "address_tx"):
        with pytest.raises(SimulatedCrash):
            incremental_load(spark, landing, path, progress=crash_after(table))
        assert warehouse.checkpoint() == 0
        expected_issues = [("missing",)] * 10 if table == "tx" else []
        assert (
            values(ledger_discrepancies(StoredChain(warehouse)), "issue")
            == expected_issues
        )
    incremental_load(spark, landing, path)
    assert (read_warehouse_tables(warehouse), warehouse.checkpoint()) == (
        whole_chain,
        6,
    )


def test_late_rows_load_only_on_replay_which_preserves_stored_transactions(
    spark, landing, path, warehouse
):
    incremental_load(spark, landing, path)
    write_landing_files(landing, [block(4), block(2, timestamp=5)], [tx(1, 5, 0)])
    assert incremental_load(spark, landing, path).block_rows == 0

    replay_from_block(spark, landing, path, checkpoint=1)
    inventory = values(
        sizing.block_inventory(warehouse),
        "block_number",
        "tx_rows",
        "ledger_rows",
        "stale_tx_rows",
    )
    assert inventory == [
        (1, 1, 2, 0),
        (2, 3, 4, 3),
        (3, 1, 2, 0),
        (4, 1, 2, 0),
        (5, 0, 2, 0),
        (6, 1, 2, 0),
    ]
    assert warehouse.checkpoint() == 6


def test_replay_from_minus_one_includes_block_zero_and_preserves_other_checkpoints(
    spark, landing, path, warehouse
):
    warehouse.set_checkpoint(99, load="another load")
    replay_from_block(spark, landing, path, checkpoint=-1)
    assert (tx_hash(0),) in values(warehouse.tx.read(), "transaction_hash")
    checkpoints = values(
        warehouse.ingestion_meta.read(), "pipeline_name", "last_ingested_block"
    )
    assert checkpoints == [("another load", 99), ("serving_tables_v1", 6)]


def test_rejected_load_reports_violations_and_writes_nothing(
    spark, landing, path, warehouse
):
    incremental_load(spark, landing, path)
    warehouse.set_checkpoint(0)
    invalid_rows = [
        tx(8, 1, 0),
        tx(9, 7, None),
        tx(10, 7, 1, sender=None),
        tx(11, 99, None),
    ]
    write_landing_files(landing, [block(7, block_hash=None)], invalid_rows * 2)
    files_before = list_parquet_files(path)
    with pytest.raises(
        merges.ConstraintViolationError, match="position_taken=1"
    ) as exc_info:
        incremental_load(spark, landing, path)
    assert exc_info.value.violations == {
        "block_hash_null": 1,
        "transaction_hash_null": 0,
        "transaction_index_null": 1,
        "from_address_null": 1,
        "position_taken": 1,
    }
    assert list_parquet_files(path) == files_before


def test_empty_landing_directory_loads_nothing(spark, tmp_path, path, warehouse):
    assert incremental_load(
        spark, write_landing_files(tmp_path / "empty"), path
    ) == LoadReport(1, 0, 0, 0, 0)
    assert read_warehouse_tables(warehouse) == [[], [], []]


@pytest.mark.parametrize("broadcast_hashes", [0, merges.BROADCAST_HASHES])
def test_append_deduplicates_hashes_across_partitions(
    spark, warehouse, monkeypatch, broadcast_hashes
):
    monkeypatch.setattr(merges, "BROADCAST_HASHES", broadcast_hashes)
    warehouse.tx.append(create_df(spark, [tx(1, 1, 0)], schemas.TX))
    merges.append_transactions(
        warehouse,
        create_df(spark, [tx(1, 90, 0), tx(2, 91, 0), tx(2, 90, 0)], schemas.TX),
    )
    with pytest.raises(merges.ConstraintViolationError):
        merges.append_transactions(
            warehouse, create_df(spark, [tx(3, 2, 0), tx(4, 90, 0)], schemas.TX)
        )
    assert values(warehouse.tx.read(), "transaction_hash", "block_number") == [
        (tx_hash(1), 1),
        (tx_hash(2), 90),
    ]


def test_ranges_start_after_checkpoint_and_end_at_chain_head(spark):
    batch = create_batch(spark, [*BLOCKS, block(14)], TRANSACTIONS)
    assert values(sizing.range_counts(*batch, checkpoint=1, width=5)) == [
        (2, 6, 4, 5, 8),
        (7, 11, 0, 0, 0),
        (12, 14, 1, 0, 0),
    ]
    assert sizing.range_counts(*batch, checkpoint=20).isEmpty()
    with pytest.raises(ValueError, match="width"):
        sizing.range_counts(*batch, checkpoint=0, width=0)
