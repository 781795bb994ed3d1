"""Test that repairs and merges keep the stored tables correct, even when interrupted or rerun."""

import pytest

from chainhouse import schemas
from chainhouse.plans import quarantine, summaries
from chainhouse.sources.warehouse import Warehouse
from tests.rows import (
    A,
    B,
    C,
    SimulatedCrash,
    address,
    block,
    create_chain,
    create_batch,
    create_df,
    crash_after,
    tx,
    tx_hash,
    values,
)

BLOCKS = [block(1), block(2), block(11), block(21, timestamp=None)]
TRANSACTIONS = [
    tx(1, 1, 0),
    tx(2, 2, 0),
    tx(3, 2, 1, A, None),
    tx(4, 11, 0),
    tx(5, 21, 0, C, A),
]


@pytest.fixture
def warehouse(spark, tmp_path):
    chain = create_chain(spark, BLOCKS, TRANSACTIONS)
    warehouse = Warehouse(spark, tmp_path, range_blocks=10).prepare()
    warehouse.blocks.append(chain.blocks())
    warehouse.tx.append(chain.transactions())
    warehouse.address_tx.append(chain.ledger())
    return warehouse


def assert_warehouse_matches(warehouse, blocks, transactions):
    expected = create_chain(warehouse.spark, blocks, transactions)
    assert values(warehouse.blocks.read()) == values(expected.blocks())
    assert values(warehouse.tx.read()) == values(expected.transactions())
    assert values(warehouse.address_tx.read()) == values(expected.ledger())


def test_valid_rows_are_stored_and_invalid_rows_quarantined_idempotently(
    spark, warehouse
):
    valid_row = tx(10, 1, 1, A, b"")
    invalid = {
        "missing_required": [tx(11, None, 0)],
        "bad_length": [tx(12, 1, 2, A, b"short")],
        "unknown_block": [tx(13, 3, 0)],
        "position_taken": [tx(14, 2, 0)],
        "batch_conflict": [tx(15, 1, 3), tx(16, 1, 3), tx(17, 1, 4), tx(17, 1, 5)],
    }
    rows = [
        valid_row,
        valid_row,
        TRANSACTIONS[0],
        *(row for group in invalid.values() for row in group),
    ]
    for verdict in ("accepted", "already_stored"):
        verdicts_df = quarantine.quarantine_transactions(
            warehouse, create_df(spark, rows, schemas.TRANSACTIONS)
        )
        assert (tx_hash(10), 1, 1, verdict, 2) in values(verdicts_df)

    assert_warehouse_matches(warehouse, BLOCKS, [*TRANSACTIONS, valid_row])
    quarantined = values(
        quarantine.quarantine_table(warehouse).read(), "verdict", "transaction_hash"
    )
    assert quarantined == sorted(
        (name, row["transaction_hash"])
        for name, group in invalid.items()
        for row in group
    )


def test_summaries_merge_overlapping_batches_without_double_counting(spark, tmp_path):
    chain = create_chain(spark, BLOCKS, TRANSACTIONS)
    summary = summaries.summary_table(spark, tmp_path)
    for batch in (
        chain.between(last=0),
        chain.between(last=11),
        chain,
        chain.between(first=2),
    ):
        summaries.merge_address_summaries(summary, batch)
    assert summaries.last_merged_block(summary) == 21
    assert values(summaries.changes_since(summary, 11)) == [
        (A, 5, 1, 21, "updated"),
        (B, 3, 1, 11, "unchanged"),
        (C, 1, 21, 21, "inserted"),
    ]


def test_small_merges_preserve_base_files_and_limit_layer_count(spark, tmp_path):
    initial_rows = [
        tx(number, 1, number, address(number), None) for number in range(1, 200)
    ]
    incremental_rows = [
        tx(1_000 + number, number, 0, A, None) for number in range(2, 8)
    ]
    chain = create_chain(
        spark,
        [block(number) for number in range(1, 8)],
        initial_rows + incremental_rows,
    )
    summary = summaries.summary_table(spark, tmp_path)
    summaries.merge_address_summaries(summary, chain.between(last=1))
    base_files = set(tmp_path.rglob("*.parquet"))
    for head in range(2, 8):
        summaries.merge_address_summaries(summary, chain.between(last=head))
    assert (
        base_files < set(tmp_path.rglob("*.parquet"))
        and len(list(tmp_path.glob("layers/layer=*"))) == 2
    )
    assert values(summary.read())[:2] == [(A, 7, 1, 7), (B, 1, 1, 1)]


def test_large_merge_compacts_all_layers_into_one(spark, tmp_path):
    summary = summaries.summary_table(spark, tmp_path).prepare()
    for version, size in enumerate((100, 20, 3, 90)):
        batch_df = spark.range(size).selectExpr(
            "binary(string(id)) AS address", "1 AS tx_count"
        )
        for _ in range(2):
            summary.add(
                batch_df.selectExpr(
                    "*", f"{version} AS first_block", f"{version} AS latest_block"
                ),
                version,
            )
    assert values(
        spark.read.parquet(str(tmp_path / "layers")).groupBy("layer").count()
    ) == [(0, 100)]
    assert (
        summary.version(),
        sum(count for (count,) in values(summary.read(), "tx_count")),
    ) == (3, 213)
