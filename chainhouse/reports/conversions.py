"""Reports that convert identifiers, wei amounts and timestamps between raw and human-readable formats."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.functions.times import local_date, format_local_time
from chainhouse.operators import display, search, transactions
from chainhouse.sources.chain import open_chain
from chainhouse.sources.exports import read_table


def normalize_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each search term with its normalized form."""
    return search.normalize_identifiers(
        read_table(spark, data_dir, "search_terms")
    ).drop("page")


def classify_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each search term as a block number, hash or address, and derive its join key."""
    return search.classify_identifiers(read_table(spark, data_dir, "search_terms"))


def decode_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode hex search terms of any length to bytes."""
    terms = read_table(spark, data_dir, "search_terms")
    return display.decode_identifiers(
        terms.select("term_id", F.col("term").alias("key_bytes_hex"))
    )


def encode_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving blocks with their binary columns encoded as `0x`-prefixed hex."""
    return display.encode_identifiers(open_chain(spark, data_dir).blocks(), prefix="0x")


def transfer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source transaction's decimal value to exact wei and to ETH."""
    return display.encode_identifiers(
        transactions.transfer_values(_read_source_transactions(spark, data_dir))
    )


def hex_transfer_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source transaction's hex value to ETH."""
    return display.encode_identifiers(
        transactions.hex_transfer_values(_read_source_transactions(spark, data_dir))
    )


def transaction_fees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source transaction's exact fee in wei and ETH, and its gas price in Gwei."""
    return display.encode_identifiers(
        transactions.transaction_fees(_read_source_transactions(spark, data_dir))
    )


def gas_prices_gwei(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each serving transaction's gas price, max priority fee and max fee to Gwei."""
    price_columns = ["gas_price", "max_priority_fee_per_gas", "max_fee_per_gas"]
    prices = open_chain(spark, data_dir).transactions(
        "transaction_hash", *price_columns
    )
    return display.encode_identifiers(display.gas_prices_in_gwei(prices, price_columns))


def localize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each source block's timestamp to Central European time and date."""
    block_times = (
        read_table(spark, data_dir, "source_blocks")
        .select("block_number", "timestamp")
        .distinct()
    )
    timestamp = F.col("timestamp")
    return block_times.withColumns(
        {
            "timestamp_cet": format_local_time(timestamp),
            "local_date": local_date(timestamp),
        }
    )


def _read_source_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_transactions")
