"""Approximate reports based on sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from chainhouse.models import anomalies, failures, gas_forecast, gas_used, segments
from chainhouse.operators.display import encode_identifiers
from chainhouse.operators.search import requested_hashes
from chainhouse.sketches import estimates, hash_index
from chainhouse.sources.chain import open_chain
from chainhouse.sources.exports import read_table
from chainhouse.sources.scratch import new_output_path

# Default train/test split: models train on data before 2023-10-20 00:00 UTC and are tested on the rest.
CUTOFF_TS = 1_697_760_000


def approx_active_addresses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active addresses from one stored sketch per day."""
    output_dir = output_dir or new_output_path(spark, "daily-sketches")
    estimates.write_daily_sketches(open_chain(spark, data_dir), output_dir)
    return estimates.active_addresses(spark, output_dir)


def approx_gas_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gas price percentiles per day and over the full history."""
    return estimates.gas_quantiles(open_chain(spark, data_dir))


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters: addresses that account for a large share of ledger entries."""
    return encode_identifiers(estimates.heavy_addresses(open_chain(spark, data_dir)))


def approx_shared_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of senders shared by each pair of the 20 busiest recipients."""
    return encode_identifiers(estimates.shared_senders(open_chain(spark, data_dir)))


def approx_hash_locator(
    spark: SparkSession,
    data_dir: str,
    chain_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a compact hash index and use it to find the block ranges that may contain each requested hash."""
    output_dir = output_dir or new_output_path(spark, "hash-index")
    hash_index.write_hash_index(open_chain(spark, chain_dir or data_dir), output_dir)
    lookup_hashes = requested_hashes(read_table(spark, data_dir, "search_terms"))
    return encode_identifiers(hash_index.locate_hashes(lookup_hashes, output_dir))


def predict_transaction_failure(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: int = CUTOFF_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on transactions before the cutoff, then predict failure probability for the rest."""
    output_dir = output_dir or new_output_path(spark, "failure-model")
    return encode_identifiers(
        failures.predict_transaction_failure(
            open_chain(spark, data_dir), cutoff_ts, output_dir
        )
    )


def estimate_gas_used(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: int = CUTOFF_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train and save a model on transactions before the cutoff, then predict gas usage for the rest."""
    output_dir = output_dir or new_output_path(spark, "gas-model")
    return encode_identifiers(
        gas_used.estimate_gas_used(open_chain(spark, data_dir), cutoff_ts, output_dir)
    )


def forecast_gas_price(
    spark: SparkSession,
    data_dir: str,
    cutoff_ts: int = CUTOFF_TS,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast the hourly median gas price after the cutoff, alongside the actual and previous-hour values."""
    output_dir = output_dir or new_output_path(spark, "gas-forecast")
    return gas_forecast.forecast_gas_price(
        open_chain(spark, data_dir), cutoff_ts, output_dir
    )


def address_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each address's behavioural features and segment, and save the cluster centroids."""
    output_dir = output_dir or new_output_path(spark, "segments")
    return encode_identifiers(
        segments.address_segments(open_chain(spark, data_dir), output_dir)
    )


def unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each transaction from its value, gas price and recipient."""
    return encode_identifiers(
        anomalies.unusual_transactions(open_chain(spark, data_dir))
    )
