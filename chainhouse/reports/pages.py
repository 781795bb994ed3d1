"""Block explorer page queries, each processing a table of requests in a single batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.functions.times import local_datetime
from chainhouse.operators import addresses, blocks, gas, search, transactions
from chainhouse.operators.display import encode_identifiers, format_for_display
from chainhouse.sources.chain import open_chain
from chainhouse.sources.exports import read_table


def recent_blocks(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the latest blocks."""
    return format_for_display(blocks.recent_blocks(open_chain(spark, data_dir), limit))


def recent_transactions(
    spark: SparkSession, data_dir: str, limit: int = 20
) -> DataFrame:
    """Return the latest transactions, with values in ETH and local times."""
    return format_for_display(
        transactions.recent_transactions(open_chain(spark, data_dir), limit)
    )


def bulk_search(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Resolve each search term to a block, transaction or address, or report why it did not match."""
    terms = read_table(spark, data_dir, "search_terms")
    return encode_identifiers(
        search.search(open_chain(spark, chain_dir or data_dir), terms)
    )


def search_page(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the result for each term entered on the search page, with values in ETH and local times."""
    return format_for_display(
        search.search(
            open_chain(spark, chain_dir or data_dir),
            _read_search_terms(spark, data_dir, "search"),
        )
    )


def block_details(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Look up the block header for each term entered on the block page."""
    terms = _read_search_terms(spark, data_dir, "block")
    return format_for_display(
        search.look_up_blocks(open_chain(spark, chain_dir or data_dir), terms)
    )


def block_transactions(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the first 100 transactions of each block requested on the block page."""
    block_numbers = search.requested_blocks(
        _read_search_terms(spark, data_dir, "block")
    )
    return format_for_display(
        blocks.block_transactions(
            open_chain(spark, chain_dir or data_dir), block_numbers
        )
    )


def blocks_by_date(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the latest blocks in each requested local date range, with their mean gas price."""
    requests = read_table(spark, data_dir, "date_requests")
    return format_for_display(
        blocks.blocks_by_date(open_chain(spark, chain_dir or data_dir), requests)
    )


def transaction_details(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Look up each term entered on the transaction page, with value, price and fee in display units."""
    terms = _read_search_terms(spark, data_dir, "tx")
    return format_for_display(
        search.look_up_transactions(open_chain(spark, chain_dir or data_dir), terms)
    )


def address_lookup(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Look up the address summary for each term entered on the address page."""
    terms = _read_search_terms(spark, data_dir, "address")
    return format_for_display(
        search.look_up_addresses(open_chain(spark, chain_dir or data_dir), terms)
    )


def watchlist_summary(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return a summary of each watchlist address that has any activity."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return format_for_display(
        addresses.address_summary(open_chain(spark, chain_dir or data_dir), watchlist)
    )


def address_activity(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the latest 100 ledger entries for each address requested on the address page."""
    requested_addresses = search.requested_addresses(
        _read_search_terms(spark, data_dir, "address")
    )
    return format_for_display(
        addresses.address_activity(
            open_chain(spark, chain_dir or data_dir), requested_addresses
        )
    )


def gas_trend(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return a time series of mean gas price and transaction count for each requested timeframe."""
    requests = read_table(spark, data_dir, "gas_requests")
    series = gas.gas_trend(open_chain(spark, chain_dir or data_dir), requests)
    bucket_cet = local_datetime(F.col("bucket_ts")).cast("string").alias("bucket_cet")
    return series.select(
        "request_id",
        "bucket_s",
        "bucket_ts",
        bucket_cet,
        "avg_gas_price_gwei",
        "tx_count",
    )


def gas_summary(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the data point count and the latest, lowest and highest mean gas price per requested timeframe."""
    requests = read_table(spark, data_dir, "gas_requests")
    return gas.gas_summary(open_chain(spark, chain_dir or data_dir), requests)


def _read_search_terms(spark: SparkSession, data_dir: str, page: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms").where(F.col("page") == page)
