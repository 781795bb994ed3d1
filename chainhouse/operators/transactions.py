"""Transaction queries. `hashes` is a single hash, a DataFrame of hashes, or None for all transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.amounts import format_eth, fee_wei, gwei_text, parse_wei
from chainhouse.operators.display import hex_values_in_eth
from chainhouse.operators.ordering import top_rows
from chainhouse.schemas import CHAIN_ORDER, POSITION
from chainhouse.sources.chain import Chain, Keys

RECENT_COLUMNS = [
    "transaction_hash",
    *POSITION,
    "from_address",
    "to_address",
    "value_string",
    "block_timestamp",
]


def recent_transactions(chain: Chain, limit: int = 20) -> DataFrame:
    """Return the latest transactions in chain order, newest first."""
    return rank_latest_transactions(
        chain.last_transactions(limit).transactions(*RECENT_COLUMNS), limit
    )


def rank_latest_transactions(transactions: DataFrame, limit: int) -> DataFrame:
    """Rank the transactions in descending chain order and return the top `limit`."""
    return top_rows(transactions, [F.desc(name) for name in CHAIN_ORDER], limit)


def find_transaction(chain: Chain, hashes: Keys = None) -> DataFrame:
    """Return the summary columns shown in search results for each matching transaction."""
    return chain.transactions(
        "transaction_hash",
        *POSITION,
        "value_string",
        "block_timestamp",
        transaction_hash=hashes,
    )


def transaction_detail(chain: Chain, hashes: Keys = None) -> DataFrame:
    """Return the detailed record of each matching transaction."""
    return chain.transactions(
        "transaction_hash",
        *POSITION,
        "nonce",
        "from_address",
        "to_address",
        "value_string",
        "gas_limit",
        "gas_used",
        "gas_price",
        "transaction_type",
        "success",
        "block_timestamp",
        transaction_hash=hashes,
    )


def deduplicate_transactions(source_df: DataFrame, *columns: str) -> DataFrame:
    """Return an export's distinct rows of hash and `columns`, including transactions with no matching block."""
    return source_df.select("transaction_hash", *columns).distinct()


def transfer_values(source_df: DataFrame) -> DataFrame:
    """Return each transaction's value in exact wei and as an ETH string, or null if it is malformed."""
    amounts = deduplicate_transactions(source_df, "value_string").select(
        "transaction_hash", parse_wei().alias("value_wei")
    )
    return amounts.withColumn("value_eth", format_eth(F.col("value_wei")))


def hex_transfer_values(source_df: DataFrame) -> DataFrame:
    """Convert each transaction's 256-bit hex value to ETH, or null if it is malformed or too large."""
    return hex_values_in_eth(
        deduplicate_transactions(source_df, "value_binary_hex")
    ).drop("value_binary_hex")


def transaction_fees(source_df: DataFrame) -> DataFrame:
    """Return each transaction's fee in exact wei and as an ETH string, and its gas price as a Gwei string."""
    fees = deduplicate_transactions(source_df, "gas_price", "gas_used").withColumn(
        "fee_wei", fee_wei()
    )
    return fees.select(
        "transaction_hash",
        "fee_wei",
        format_eth(F.col("fee_wei")).alias("transaction_fee_eth"),
        gwei_text(F.col("gas_price")).alias("gas_price_gwei"),
    )
