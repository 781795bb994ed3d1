"""Test that compaction changes file layout and sort order while preserving all rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainhouse import schemas
from chainhouse.operators.serving import address_ledger
from chainhouse.plans.compaction import compact_and_compare, compact_warehouse
from chainhouse.sources.folders import Folder
from chainhouse.sources.tables import RangePartitionedTable, Table
from chainhouse.sources.warehouse import Warehouse
from tests.heavy_chain import measure_shuffle_bytes
from tests.rows import A, B, SimulatedCrash, block, create_chain, tx, values

SORT_COLUMNS = {
    "blocks": ["block_number"],
    "tx": schemas.CHAIN_ORDER,
    "address_tx": ["address", *schemas.CHAIN_ORDER],
}


def is_sorted(file, columns):
    keys = pq.ParquetFile(file).read(list(columns))
    return keys.equals(keys.sort_by([(column, "ascending") for column in columns]))


def test_compaction_recovers_from_crash_and_is_idempotent(spark, tmp_path, monkeypatch):
    warehouse = Warehouse(spark, str(tmp_path), range_blocks=10).prepare()
    for block_numbers in ([3, 12], [1, 4]):
        rows = [
            tx(100 - 2 * n - i, n, i, *address_pair)
            for n in block_numbers
            for i, address_pair in enumerate([(A, B), (B, None)])
        ]
        chain = create_chain(spark, [block(number) for number in block_numbers], rows)
        warehouse.blocks.append(chain.blocks())
        warehouse.tx.append(chain.transactions())
        warehouse.address_tx.append(address_ledger(chain.transactions()))
    warehouse.set_checkpoint(12)

    def snapshot_tables():
        return [
            values(getattr(warehouse, name).read())
            for name in (*SORT_COLUMNS, "ingestion_meta")
        ]

    def crash(*_):
        raise SimulatedCrash

    before = snapshot_tables()
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_apply", crash)
        compact_warehouse(warehouse)
    report_df = (
        compact_and_compare(warehouse)
        .where("table_name = 'address_tx'")
        .drop("table_name", "stored_bytes")
    )
    assert values(report_df) == [(0, 9, 120, 2, 1), (10, 3, 40, 1, 1)]
    assert snapshot_tables() == before
    for name, sort_columns in SORT_COLUMNS.items():
        assert [
            is_sorted(file, sort_columns)
            for file in tmp_path.glob(f"{name}/range_start=*/*.parquet")
        ] == [True, True]

    files = set(tmp_path.rglob("*.parquet"))
    assert compact_warehouse(warehouse) == dict.fromkeys(SORT_COLUMNS, [])
    assert set(tmp_path.rglob("*.parquet")) == files


def test_large_partition_is_compacted_into_multiple_files_near_target_size(
    spark, tmp_path
):
    schema = StructType(schemas.long_fields("block_number", "noise"))
    target_file_bytes = 2**17
    table = RangePartitionedTable(Folder(spark, str(tmp_path)), schema)
    df = spark.range(30_000).select(
        F.col("id").alias("block_number"), F.xxhash64("id").alias("noise")
    )
    df.repartition(40).write.parquet(f"{tmp_path}/range_start=0")

    assert table.compact(target_file_bytes) == [0]
    files = list(Path(tmp_path, "range_start=0").glob("*.parquet"))
    assert len(files) > 1 and all(
        file.stat().st_size > target_file_bytes / 4 for file in files
    )
    assert all(is_sorted(file, ["block_number"]) for file in files)
    assert values(table.read()) == values(df)
    assert table.compact(target_file_bytes) == []


def test_compacting_empty_warehouse_is_noop(spark, tmp_path):
    assert compact_and_compare(Warehouse(spark, str(tmp_path))).isEmpty()


def test_small_partitions_are_compacted_in_parallel_without_shuffle(spark, tmp_path):
    table = RangePartitionedTable(
        Folder(spark, str(tmp_path)),
        StructType(schemas.long_fields("block_number", "noise")),
    )
    df = spark.range(150_000).select(
        F.col("id").alias("block_number"), F.xxhash64("id").alias("noise")
    )
    table.append(df.repartition(3), rebalance=False)

    assert measure_shuffle_bytes(spark, table.compact) == 0
    files = list(tmp_path.glob("range_start=*/*.parquet"))
    assert [is_sorted(file, ["block_number"]) for file in files] == [True] * 3
    writer_task_ids = {file.name.split("-")[1] for file in files}
    assert len(writer_task_ids) == 3
    assert (
        table.read().toArrow().sort_by("block_number").to_pydict()
        == df.toArrow().to_pydict()
    )
