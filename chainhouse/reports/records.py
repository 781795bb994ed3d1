"""Row-level extracts for downstream tools, from the raw export through to the serving records."""

from pyspark.sql import DataFrame, SparkSession

from chainhouse.operators import addresses, blocks, gas, serving, transactions
from chainhouse.operators.display import encode_identifiers
from chainhouse.sources.chain import open_chain
from chainhouse.sources.exports import read_delivery, read_table
from chainhouse.sources.hex_files import read_hex_files, write_hex_files
from chainhouse.sources.scratch import new_output_path
from chainhouse.sources.warehouse import get_checkpoint


def conform_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all exported block rows to the serving schema."""
    return encode_identifiers(
        serving.conform_blocks(read_table(spark, data_dir, "source_blocks"))
    )


def conform_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform all exported transaction rows to the serving schema, converting empty recipients to null."""
    return encode_identifiers(
        serving.conform_transactions(read_table(spark, data_dir, "source_transactions"))
    )


def filter_block_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported transactions for the next load: after the checkpoint and up to the latest block."""
    block_rows, transaction_rows = read_delivery(spark, data_dir, "source")
    first_block = get_checkpoint(read_table(spark, data_dir, "ingestion_meta")) + 1
    pending_rows = serving.filter_block_range(
        transaction_rows, first_block, blocks.get_max_block_number(block_rows) or 0
    )
    return encode_identifiers(serving.conform_transactions(pending_rows))


def filter_time_range(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the transactions within each requested gas timeframe."""
    timeframes = gas.resolve_timeframes(read_table(spark, data_dir, "gas_requests"))
    chain = gas.filter_chain_to_timeframes(
        open_chain(spark, chain_dir or data_dir), timeframes
    )
    timestamped_tx = chain.timed_transactions("transaction_hash", "gas_price")
    return encode_identifiers(
        gas.join_timeframes(timestamped_tx, timeframes).select(
            "request_id", *timestamped_tx.columns
        )
    )


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all served transactions, enriched with their block timestamp."""
    return encode_identifiers(open_chain(spark, data_dir).transactions())


def address_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all address ledger entries."""
    return encode_identifiers(open_chain(spark, data_dir).ledger())


def find_block(
    spark: SparkSession, data_dir: str, number: int | None = None
) -> DataFrame:
    """Return the search record for the given block, or for all blocks by default."""
    return encode_identifiers(blocks.find_block(open_chain(spark, data_dir), number))


def block_detail(
    spark: SparkSession, data_dir: str, number: int | None = None
) -> DataFrame:
    """Return the header for the given block, or for all blocks by default."""
    return encode_identifiers(blocks.block_detail(open_chain(spark, data_dir), number))


def find_transaction(
    spark: SparkSession, data_dir: str, transaction_hash: str | None = None
) -> DataFrame:
    """Return the search record for the given transaction, or for all transactions by default."""
    return encode_identifiers(
        transactions.find_transaction(open_chain(spark, data_dir), transaction_hash)
    )


def transaction_detail(
    spark: SparkSession, data_dir: str, transaction_hash: str | None = None
) -> DataFrame:
    """Return the full record for the given transaction, or for all transactions by default."""
    return encode_identifiers(
        transactions.transaction_detail(open_chain(spark, data_dir), transaction_hash)
    )


def find_address(
    spark: SparkSession, data_dir: str, address: str | None = None
) -> DataFrame:
    """Return the search record for the given address, or for all addresses by default."""
    return encode_identifiers(
        addresses.find_address(open_chain(spark, data_dir), address)
    )


def export_transactions_hex(
    spark: SparkSession,
    data_dir: str,
    first_block: int | None = None,
    last_block: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the transactions in a block range (all blocks by default) as JSON Lines and read the files back."""
    output_dir = output_dir or new_output_path(spark, "hex-export")
    write_hex_files(
        open_chain(spark, data_dir).between(first_block, last_block), output_dir
    )
    return read_hex_files(spark, output_dir)
