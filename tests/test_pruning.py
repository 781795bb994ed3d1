"""Tests for partition pruning. Partitions that a job should skip are deliberately corrupted, so reading one fails."""

import shutil
from datetime import UTC, date, datetime

import pytest

from chainhouse.functions.times import DAY, HOUR
from chainhouse.operators import (
    addresses,
    blocks,
    constraints,
    daily,
    gas,
    requests,
    transactions,
)
from chainhouse.plans.load import incremental_load, load_delivery, store_batch
from chainhouse.sketches import estimates
from chainhouse.sources.chain import StoredChain, open_chain
from chainhouse.sources.exports import read_table
from chainhouse.sources.warehouse import Warehouse
from tests.rows import block, create_batch, write_landing_files, tx, tx_hash, values

# Partition n starts at block 10 * n, timestamped at noon on day n. Block 12 is out of order (day 3), and 51 is empty.
DAY_BY_BLOCK = {1: 0, 11: 1, 12: 3, 21: 2, 31: 3, 41: 4, 42: 4, 51: 5}
BLOCKS = [
    block(number, timestamp=day * DAY + 12 * HOUR)
    for number, day in DAY_BY_BLOCK.items()
]
TRANSACTIONS = [tx(number, number, 0) for number in DAY_BY_BLOCK if number != 51]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("pruning")
    load_delivery(
        Warehouse(spark, path, range_blocks=10),
        *create_batch(spark, BLOCKS, TRANSACTIONS),
    )
    return path


@pytest.fixture
def only(spark, loaded, tmp_path):
    """Return a factory that copies the warehouse and corrupts all but the given partitions of the serving tables."""

    def copy_warehouse(*readable_partitions):
        shutil.copytree(loaded, tmp_path / "copy")
        for table in ("blocks", "tx", "address_tx"):
            for file in (tmp_path / "copy" / table).glob("range_start=*/*.parquet"):
                if int(file.parent.name.partition("=")[2]) not in readable_partitions:
                    file.write_text("corrupted for the test")
        return Warehouse(spark, tmp_path / "copy")

    return copy_warehouse


def capture_executed_plans(spark, job):
    """Run the job and return the physical plans of all queries it executes."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList(
            max(0, status_store.executionsCount() - 100), 100
        )
        return {
            executions.apply(i).executionId(): executions.apply(i)
            for i in range(executions.size())
        }

    last_id = max(get_recent_executions(), default=-1)
    job()
    return [
        query.physicalPlanDescription()
        for exec_id, query in get_recent_executions().items()
        if exec_id > last_id
    ]


def test_recent_lookups_read_only_latest_partitions(only):
    chain = StoredChain(only(40, 50))
    assert values(blocks.recent_blocks(chain, 3), "block_number") == [
        (41,),
        (42,),
        (51,),
    ]
    assert values(transactions.recent_transactions(chain, 2), "block_number") == [
        (41,),
        (42,),
    ]


def test_recent_transactions_returns_all_rows_of_short_chain(spark, loaded):
    assert transactions.recent_transactions(
        StoredChain(Warehouse(spark, loaded))
    ).count() == len(TRANSACTIONS)


def test_lookup_by_block_numbers_prunes_partitions(only):
    chain = StoredChain(only(0, 40))
    for lookup in (
        blocks.find_block,
        blocks.block_detail,
        blocks.block_transactions,
        gas.block_gas_prices,
    ):
        assert values(lookup(chain, [42, 1, 99, None]), "block_number") == [(1,), (42,)]
    assert blocks.find_block(chain, []).isEmpty()


def test_time_range_pruning_includes_block_with_out_of_order_timestamp(spark, only):
    chain = StoredChain(only(10, 30))
    assert values(gas.gas_series(chain, 3 * DAY, 4 * DAY - 1, DAY)) == [
        (3 * DAY, 1.0, 2)
    ]
    request = requests.build_preset_gas_request(
        spark, "Last 6 hours", datetime(1970, 1, 4, 13, tzinfo=UTC)
    )
    assert values(gas.gas_trend(chain, request), "tx_count") == [(2,)]
    assert values(gas.gas_summary(chain, request), "points") == [(1,)]


def test_date_lookup_prunes_partitions_beyond_adjacent_days(spark, only):
    result_df = blocks.blocks_by_date(
        StoredChain(only(40, 50)), requests.build_date_request(spark, date(1970, 1, 6))
    )
    assert values(result_df, "block_number") == [(51,)]


def test_store_batch_reads_only_target_partitions_and_those_with_matching_hashes(
    spark, only
):
    warehouse = only(0, 30, 60)
    store_batch(
        warehouse,
        *create_batch(
            spark, [block(2), block(61)], [tx(2, 2, 0), tx(61, 61, 0), tx(31, 61, 1)]
        ),
    )
    assert values(warehouse.tx.read([0, 60]), "transaction_hash") == [
        (tx_hash(1),),
        (tx_hash(2),),
        (tx_hash(61),),
    ]


def test_unindexed_warehouse_uses_full_scan_and_is_indexed_on_next_write(
    spark, loaded, tmp_path
):
    shutil.copytree(
        loaded,
        tmp_path / "old",
        ignore=shutil.ignore_patterns("tx_hashes", "_days", "*_INDEXED*"),
    )
    warehouse = Warehouse(spark, tmp_path / "old")
    assert warehouse.tx.partitions_during(0, 1) == [0, 10, 20, 30, 40]
    load_delivery(warehouse, *create_batch(spark, [block(61)], [tx(31, 61, 0)]))
    assert (warehouse.tx.partitions_during(0, 1), warehouse.tx.read().count()) == (
        [0],
        len(TRANSACTIONS),
    )


def test_incremental_load_scans_new_files_twice_and_skips_old_files(
    spark, only, tmp_path
):
    landing = write_landing_files(tmp_path / "landing", BLOCKS, TRANSACTIONS)
    warehouse = only(60)
    (old_file,) = (tmp_path / "landing" / "transactions").iterdir()
    old_file.rename(old_file.with_name("old.parquet"))
    write_landing_files(landing, [block(61)], [tx(61, 61, 0)])
    plans = capture_executed_plans(
        spark, lambda: incremental_load(spark, landing, warehouse.folder.path)
    )
    assert sum("landing/transactions/" in plan for plan in plans) == 2
    assert not any("old.parquet" in plan for plan in plans)


def test_time_range_pushes_block_filter_down_to_export_scan(spark, sample_dir, capsys):
    chain = open_chain(spark, sample_dir)
    number, timestamp = (
        chain.blocks("block_number", "timestamp").dropna().sort("timestamp").first()
    )
    gas.gas_series(chain, timestamp, timestamp, 60).explain("formatted")
    assert f"LessThanOrEqual(block_number,{number})" in capsys.readouterr().out


def test_address_lookup_aggregates_before_joining_blocks(
    spark, sample_dir, configure, capsys
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    addresses.find_address(
        open_chain(spark, sample_dir), read_table(spark, sample_dir, "watchlist")
    ).explain()
    plan = capsys.readouterr().out
    assert plan.index("SortMergeJoin [block_number") < plan.index("partial_count(1)")


def test_constraints_are_checked_without_shuffling_payloads(spark, sample_dir, capsys):
    constraints.transaction_violations(
        read_table(spark, sample_dir, "fork_transactions")
    ).explain("formatted")
    exchanges = [
        node for node in capsys.readouterr().out.split("\n\n") if ") Exchange" in node
    ]
    assert exchanges and not any("input#" in node for node in exchanges)


@pytest.mark.parametrize(
    ("job", "most_scans"), [(daily.top_gas_consumers, 1), (estimates.shared_senders, 2)]
)
def test_reused_aggregates_are_computed_once(
    spark, sample_dir, configure, job, most_scans
):
    configure("spark.sql.adaptive.enabled", "false")
    plans = capture_executed_plans(
        spark, lambda: job(open_chain(spark, sample_dir)).collect()
    )
    assert 0 < "".join(plans).count("source_transactions.parquet") <= most_scans
