"""Transformations from raw blocks and transactions to the serving tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse import schemas
from chainhouse.functions.identifiers import recipient
from chainhouse.operators.joins import skew_join
from chainhouse.operators.ordering import deduplicate_by_key
from chainhouse.sources.exports import conform_to_schema

# Broadcast size limit for packed block timestamps, enough for about six million consecutive blocks.
BROADCAST_TIME_BYTES = 64 * 2**20
_PACK_BITS = 6
_BYTES_PER_PACK = 100
_BYTES_PER_TIME = 9


def filter_block_range(
    rows: DataFrame, first: int | None = None, last: int | None = None
) -> DataFrame:
    """Filter to an inclusive range of block numbers. None means unbounded."""
    return _filter_between(rows, F.col("block_number"), first, last)


def filter_time_range(
    rows: DataFrame, start_ts: int | None = None, end_ts: int | None = None
) -> DataFrame:
    """Filter blocks, transactions or ledger entries to an inclusive range of epoch seconds."""
    timestamp_col = "timestamp" if "timestamp" in rows.columns else "block_timestamp"
    return _filter_between(rows, F.col(timestamp_col), start_ts, end_ts)


def conform_blocks(blocks: DataFrame) -> DataFrame:
    """Conform blocks to the eight-column header schema, with 64-bit integers."""
    return conform_to_schema(blocks, schemas.BLOCKS)


def conform_transactions(transactions: DataFrame) -> DataFrame:
    """Conform transactions to the twenty-column schema, with 64-bit integers and empty recipients set to null."""
    return conform_to_schema(transactions, schemas.TRANSACTIONS).withColumn(
        "to_address", recipient()
    )


def deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Keep one header per block number. Conflicts resolve deterministically to the header that sorts first."""
    return deduplicate_by_key(conform_blocks(blocks), ["block_number"])


def enrich_transactions(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add `block_timestamp` from deduplicated block headers. Transactions without a matching block are dropped."""
    block_timestamps = blocks.select(
        "block_number", F.col("timestamp").alias("block_timestamp")
    )
    return skew_join(transactions, block_timestamps, "block_number").select(
        *transactions.columns, "block_timestamp"
    )


def enrich_transactions_bulk(transactions: DataFrame, blocks: DataFrame) -> DataFrame:
    """Variant of `enrich_transactions` for wide rows, which are expensive to shuffle. Counts the blocks eagerly.

    Packing the timestamps of adjacent blocks into maps makes millions of them small enough to broadcast.
    """
    block_number = F.col("block_number")
    pack_id = F.shiftright(block_number, _PACK_BITS)
    offset = block_number.bitwiseAND(2**_PACK_BITS - 1).cast("byte")
    row_count, block_count, pack_count = blocks.agg(
        F.count(block_number), F.count_distinct(block_number), F.count_distinct(pack_id)
    ).first()
    if (
        row_count > block_count
        or row_count * _BYTES_PER_TIME + pack_count * _BYTES_PER_PACK
        > BROADCAST_TIME_BYTES
    ):
        return enrich_transactions(transactions, blocks)
    timestamps_by_offset = F.map_from_entries(
        F.collect_list(F.struct(offset, "timestamp"))
    )
    packed_timestamps = (
        blocks.where(block_number.isNotNull())
        .groupBy(pack_id.alias("_pack"))
        .agg(timestamps_by_offset.alias("_times"))
    )
    joined = transactions.join(
        F.broadcast(packed_timestamps), pack_id == F.col("_pack")
    ).where(F.map_contains_key("_times", offset))
    return joined.select(
        *transactions.columns, F.col("_times")[offset].alias("block_timestamp")
    )


def explode_directions(transactions: DataFrame) -> DataFrame:
    """Explode each conformed transaction into one row for its sender and one for its recipient, if any.

    Adds `direction`, `address` and `counterparty`. A self-transfer produces both rows.
    """
    sender = F.col("from_address")
    receiver = F.col("to_address")
    directions = F.array(F.lit(schemas.SENT), F.lit(schemas.RECEIVED)).cast(
        "array<short>"
    )
    is_sent = F.col("direction") == schemas.SENT
    exploded = transactions.withColumn("direction", F.explode(directions)).where(
        is_sent | receiver.isNotNull()
    )
    return exploded.withColumns(
        {
            "address": F.when(is_sent, sender).otherwise(receiver),
            "counterparty": F.when(is_sent, receiver).otherwise(sender),
        }
    )


def address_ledger(transactions: DataFrame) -> DataFrame:
    """Build ledger entries from conformed transactions, selecting whichever ledger columns are available."""
    entries = explode_directions(transactions)
    return entries.select(
        *(name for name in schemas.ADDRESS_TX.names if name in entries.columns)
    )


def _filter_between(
    rows: DataFrame, value: Column, lowest: int | None, highest: int | None
) -> DataFrame:
    if lowest is not None:
        rows = rows.where(value >= lowest)
    if highest is not None:
        rows = rows.where(value <= highest)
    return rows
