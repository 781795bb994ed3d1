"""Tests for reading exports and recovering tables after an interrupted write."""

from itertools import permutations
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.sources import exports, scratch
from chainhouse.sources.folders import Folder
from chainhouse.sources.tables import Table
from chainhouse.sources.warehouse import Warehouse
from tests.rows import (
    INTEGER_TYPES,
    SimulatedCrash,
    to_arrow_table,
    block,
    create_df,
    write_landing_files,
    values,
    write_block_file,
)


@pytest.mark.parametrize(
    "types", [*permutations(INTEGER_TYPES, 3), (pa.uint64(), pa.uint64(), pa.int32())]
)
def test_reads_files_with_mixed_integer_widths_and_extra_columns(
    spark, tmp_path, types
):
    for number, integer_type in enumerate(types, start=1):
        write_block_file(tmp_path, number, integer_type, **{f"extra_{number}": "x"})
    (tmp_path / "blocks" / "notes.txt").write_text("not a Parquet file")
    blocks_df = exports.scan_blocks(spark, str(tmp_path))
    assert blocks_df.schema == schemas.BLOCKS.toNullable()
    assert values(blocks_df.where("block_number > 1"), "block_number", "gas_used") == [
        (2, 7),
        (3, 7),
    ]


def test_rejects_files_missing_required_columns(spark, tmp_path):
    pq.write_table(
        pa.table({"block_number": [1]}),
        f"{write_landing_files(tmp_path)}/blocks/1.parquet",
    )
    with pytest.raises(ValueError, match="lack the columns block_hash"):
        exports.scan_blocks(spark, str(tmp_path))


@pytest.mark.parametrize("name", ["0.parquet", "2.parquet"])
def test_rejects_missing_column_regardless_of_file_order(spark, tmp_path, name):
    write_block_file(tmp_path, 1, pa.int64())
    pq.write_table(
        to_arrow_table([block(2)], schemas.BLOCKS).drop(["timestamp"]),
        tmp_path / "blocks" / name,
    )
    with pytest.raises(ValueError, match=f"{name} lack the columns timestamp"):
        exports.scan_blocks(spark, str(tmp_path))


def test_block_range_prunes_files_and_is_pushed_down_for_unsigned_columns(
    spark, tmp_path, capsys
):
    for number in (1, 2):
        write_block_file(tmp_path, number, pa.uint64())
    blocks_df = exports.scan_blocks(spark, str(tmp_path), [(2, None)])
    blocks_df.explain("formatted")
    assert "GreaterThanOrEqual(block_number,2)" in capsys.readouterr().out
    assert (len(blocks_df.inputFiles()), values(blocks_df, "block_number")) == (
        1,
        [(2,)],
    )


def test_reads_files_without_statistics_or_with_special_characters_in_name(
    spark, tmp_path
):
    path = f"{write_landing_files(tmp_path)}/blocks/a [b]{{c}} 100%#é.parquet"
    pq.write_table(
        to_arrow_table([block(1), block(2)], schemas.BLOCKS),
        path,
        write_statistics=False,
    )
    assert values(
        exports.scan_blocks(spark, str(tmp_path), [(2, 2)]), "block_number"
    ) == [(2,)]


def test_reads_mixed_schema_files_from_hadoop_only_filesystem(
    spark, tmp_path, configure
):
    for number, integer_type in enumerate(INTEGER_TYPES, start=1):
        write_block_file(tmp_path, number, integer_type)
    configure("fs.viewfs.mounttable.exports.link./landing", tmp_path.as_uri())
    blocks_df = exports.scan_blocks(spark, "viewfs://exports/landing", [(2, None)])
    assert values(blocks_df, "block_number") == [(2,), (3,), (4,)]


@pytest.fixture
def table(spark, tmp_path):
    """Create a table with ids 0 to 29 in three partitions."""
    df = spark.range(30)
    table = Table(
        Folder(spark, tmp_path / "a table"),
        df.schema,
        "tens",
        F.floor(F.col("id") / 10),
    )
    table.prepare()
    table.append(df)
    return table


def test_replace_overwrites_only_specified_partitions(spark, table, tmp_path):
    untouched_files = sorted((tmp_path / "a table" / "tens=2").iterdir())
    table.replace(spark.range(3), partitions=[0, 1])
    assert [number for (number,) in values(table.read())] == [0, 1, 2, *range(20, 30)]
    assert sorted((tmp_path / "a table" / "tens=2").iterdir()) == untouched_files


def test_compaction_rewrites_only_fragmented_partitions(spark, table):
    for number in (0, 1):
        table.append(spark.range(number, number + 1))
    rows_before = values(table.read())
    assert table.compact() == [0]
    assert (values(table.read()), len(table.read().inputFiles())) == (rows_before, 3)


def test_interrupted_replace_is_recovered_exactly_once(spark, table, monkeypatch):
    def crash(*_):
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Table, "_apply", crash)
        table.replace(spark.range(1), partitions=[0, 1, 2])
    table.prepare()
    assert values(table.read()) == [(0,)]

    table.append(spark.range(1, 2))
    table.prepare()
    assert values(table.read()) == [(0,), (1,)]


def test_warehouse_persists_partition_width_and_creates_sql_views(spark, tmp_path):
    Warehouse(spark, tmp_path, range_blocks=10).prepare().blocks.append(
        create_df(spark, [block(25)], schemas.BLOCKS)
    )
    reopened = Warehouse(spark, tmp_path)
    assert values(reopened.blocks.between(25, 25), "block_number") == [(25,)]
    assert (tmp_path / "blocks" / "range_start=20").is_dir()
    reopened.create_views()
    assert values(
        spark.sql("SELECT max(block_number), (SELECT count(*) FROM tx) FROM blocks")
    ) == [(25, 0)]


def test_scratch_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with scratch.materialized(spark.range(1)) as df:
        file = df.inputFiles()[0]
        assert scratch.shared_folder(spark).path.removeprefix("file:") in file
    assert not Folder(spark, file).exists()


def test_iteration_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = scratch.IterationCheckpointer()
    first_df, _ = checkpointer.advance(spark.range(3), F.sum("id"))
    second_df, total = checkpointer.advance(
        first_df.withColumn("id", F.col("id") + 1), F.sum("id")
    )
    assert (values(second_df), total) == ([(1,), (2,), (3,)], 6)
    assert not Folder(spark, first_df.inputFiles()[0]).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.shared_folder(SimpleNamespace(sparkContext=context, conf={}))
