"""Test data builders for small chains. All hashes and addresses are synthetic."""

from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from chainhouse import schemas
from chainhouse.sources.chain import ExportedChain
from chainhouse.sources.exports import TABLES

GWEI = 10**9
ETH = 10**18
INTEGER_TYPES = (pa.int32(), pa.int64(), pa.uint32(), pa.uint64())


def address(number):
    return b"\xad" + number.to_bytes(19)


def tx_hash(number):
    return b"\xe0" + number.to_bytes(31)


def block_hash(number):
    return b"\xb0" + number.to_bytes(31, signed=True)


A, B, C = address(1), address(2), address(3)


def block(number, **overrides):
    return {
        "block_number": number,
        "block_hash": block_hash(number),
        "timestamp": 1_000 * number,
    } | overrides


def tx(number, block_number, index, sender=A, recipient=B, **overrides):
    return {
        "transaction_hash": tx_hash(number),
        "block_number": block_number,
        "transaction_index": index,
        "from_address": sender,
        "to_address": recipient,
        "value_string": "1",
        "gas_price": GWEI,
        "gas_used": 21_000,
        "success": True,
    } | overrides


def to_arrow_table(rows, schema):
    return pa.Table.from_pylist(rows, to_arrow_schema(schema.toNullable()))


def create_df(spark, rows, schema):
    return spark.createDataFrame(to_arrow_table(rows, schema))


def create_batch(spark, blocks, transactions):
    return create_df(spark, blocks, schemas.BLOCKS), create_df(
        spark, transactions, schemas.TRANSACTIONS
    )


def create_chain(spark, blocks, transactions):
    return ExportedChain(*create_batch(spark, blocks, transactions))


def write_landing_files(landing_dir, blocks=(), transactions=()):
    """Write blocks and transactions to the landing directory, as one Parquet file per non-empty input."""
    tables = {
        "blocks": (blocks, schemas.BLOCKS),
        "transactions": (transactions, schemas.TRANSACTIONS),
    }
    for name, (rows, schema) in tables.items():
        table_dir = Path(landing_dir) / name
        table_dir.mkdir(parents=True, exist_ok=True)
        if rows:
            pq.write_table(
                to_arrow_table(list(rows), schema), table_dir / f"{uuid4().hex}.parquet"
            )
    return str(landing_dir)


def write_block_file(landing_dir, number, integer_type, **extra_columns):
    """Write a single-block landing file with int64 columns cast to `integer_type` and any extra columns prepended."""
    table = cast_integer_columns(
        to_arrow_table([block(number, gas_used=7)], schemas.BLOCKS), integer_type
    )
    for name, value in extra_columns.items():
        table = table.add_column(0, name, [[value]])
    pq.write_table(table, f"{write_landing_files(landing_dir)}/blocks/{number}.parquet")


def cast_integer_columns(table, integer_type):
    fields = [
        field.with_type(integer_type) if field.type == pa.int64() else field
        for field in table.schema
    ]
    return table.cast(pa.schema(fields))


def write_data_folder(folder, **tables):
    """Write one Parquet file per export table to `folder`. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema),
            Path(folder) / f"{name}.parquet",
        )
    return str(folder)


def read_served_transactions(data_dir):
    """Return the served transactions in `data_dir` as dicts in chain order, computed without Spark."""
    blocks = pq.read_table(f"{data_dir}/source_blocks.parquet").to_pylist()
    block_timestamps = {
        row["block_number"]: row["timestamp"]
        for row in blocks
        if row["block_number"] > 0
    }
    transactions_by_hash = {
        row["transaction_hash"]: row
        | {
            "to_address": row["to_address"] or None,
            "time": block_timestamps[row["block_number"]],
        }
        for row in pq.read_table(f"{data_dir}/source_transactions.parquet").to_pylist()
        if row["block_number"] in block_timestamps
    }
    return sorted(
        transactions_by_hash.values(),
        key=lambda row: [row[name] for name in schemas.CHAIN_ORDER],
    )


def values(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    selected_df = df.select(*columns) if columns else df
    return sort_rows(selected_df.collect())


def sort_rows(rows):
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )


class SimulatedCrash(Exception):
    """Raised by tests to simulate a job crash."""


def crash_after(table_name):
    """Return a progress callback that raises SimulatedCrash after the given table is written."""

    def on_progress(written_table):
        if written_table == table_name:
            raise SimulatedCrash(table_name)

    return on_progress
