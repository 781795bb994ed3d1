"""On-chain activity reports by address, contract, block and day."""

from pyspark.sql import DataFrame, SparkSession

from chainhouse.operators import addresses, blocks, calls, daily, tokens
from chainhouse.operators.display import encode_identifiers
from chainhouse.sources.chain import open_chain


def address_summaries(
    spark: SparkSession, data_dir: str, address: str | None = None
) -> DataFrame:
    """Return the ledger entry count and the first and latest block, with timestamps, for one or all addresses."""
    return encode_identifiers(
        addresses.address_summary(open_chain(spark, data_dir), address)
    )


def address_net_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all addresses by their exact net flow in wei."""
    return encode_identifiers(addresses.address_net_flows(open_chain(spark, data_dir)))


def address_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's full history with row numbers and a running total."""
    return encode_identifiers(addresses.address_statements(open_chain(spark, data_dir)))


def top_counterparties(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the most frequent counterparties of each address."""
    return encode_identifiers(
        addresses.top_counterparties(open_chain(spark, data_dir), limit)
    )


def contract_deployments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful contract creations and the resulting contract addresses."""
    return encode_identifiers(calls.contract_deployments(open_chain(spark, data_dir)))


def method_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate calls, callers, gas usage and failures per contract method."""
    return encode_identifiers(calls.method_usage(open_chain(spark, data_dir)))


def token_transfer_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode standard token transfers from calldata."""
    return encode_identifiers(calls.token_transfer_calls(open_chain(spark, data_dir)))


def token_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each token's holders by the exact net amount received through transfer calls."""
    return encode_identifiers(tokens.token_holdings(open_chain(spark, data_dir)))


def token_allowances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding token allowances by owner and spender."""
    return encode_identifiers(tokens.token_allowances(open_chain(spark, data_dir)))


def sandwich_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible sandwich attacks: calls preceded and followed by another sender's calls to the same contract."""
    return encode_identifiers(calls.sandwich_candidates(open_chain(spark, data_dir)))


def blocks_in_range(
    spark: SparkSession,
    data_dir: str,
    start_ts: int | None = None,
    end_ts: int | None = None,
    limit: int = blocks.DEFAULT_DATE_ROWS,
) -> DataFrame:
    """Return the latest blocks in a time range (epoch seconds, unbounded by default) with their mean gas price."""
    return encode_identifiers(
        blocks.blocks_in_range(open_chain(spark, data_dir), start_ts, end_ts, limit)
    )


def block_author_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the concentration of block production by author."""
    return encode_identifiers(blocks.block_author_shares(open_chain(spark, data_dir)))


def hourly_block_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chain head at each hour boundary, for mapping timestamps to block numbers."""
    return blocks.hourly_block_index(open_chain(spark, data_dir))


def daily_chain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate blocks, transactions, failures, contract creations, gas, fees and value transferred per local day."""
    return daily.daily_chain_stats(open_chain(spark, data_dir))


def daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new and cumulative addresses per local day."""
    return daily.daily_active_addresses(open_chain(spark, data_dir))


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for weekly cohorts of first-time senders."""
    return daily.sender_retention(open_chain(spark, data_dir))


def largest_daily_transfers(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the largest successful transfers of each local day."""
    return encode_identifiers(
        daily.largest_daily_transfers(open_chain(spark, data_dir), limit)
    )


def transaction_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily share, prices and calldata volume of each transaction type."""
    return daily.transaction_type_mix(open_chain(spark, data_dir))
