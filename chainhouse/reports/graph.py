"""Graph analytics reports on the payment graph between addresses."""

from pyspark.sql import DataFrame, SparkSession

from chainhouse.graph import clusters, cycles, pagerank, tracing
from chainhouse.operators.display import encode_identifiers
from chainhouse.sources.chain import open_chain
from chainhouse.sources.exports import read_table


def address_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the payment graph."""
    return encode_identifiers(clusters.address_components(open_chain(spark, data_dir)))


def address_communities(
    spark: SparkSession, data_dir: str, resolution: float = 1.0
) -> DataFrame:
    """Detect communities of addresses that mostly pay each other."""
    return encode_identifiers(
        clusters.address_communities(open_chain(spark, data_dir), resolution)
    )


def circular_flow_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of addresses whose payments form cycles, a sign of wash trading."""
    return encode_identifiers(cycles.circular_flow_groups(open_chain(spark, data_dir)))


def address_pagerank(
    spark: SparkSession, data_dir: str, iterations: int = 20
) -> DataFrame:
    """Compute the PageRank score of each address."""
    return encode_identifiers(
        pagerank.address_pagerank(open_chain(spark, data_dir), iterations)
    )


def funding_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each address's first funder and root funding source."""
    return encode_identifiers(tracing.funding_roots(open_chain(spark, data_dir)))


def watchlist_hops(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Return the minimum number of payment hops between each address and a watchlist address."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return encode_identifiers(
        tracing.watchlist_hops(open_chain(spark, chain_dir or data_dir), watchlist)
    )


def trace_watched_funds(
    spark: SparkSession, data_dir: str, chain_dir: str | None = None
) -> DataFrame:
    """Trace the possible destinations of funds sent from watchlist addresses."""
    watchlist = read_table(spark, data_dir, "watchlist")
    return encode_identifiers(
        tracing.trace_watched_funds(open_chain(spark, chain_dir or data_dir), watchlist)
    )
