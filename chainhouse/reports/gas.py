"""Gas price and fee reports over the full chain history."""

from pyspark.sql import DataFrame, SparkSession

from chainhouse.functions.times import LOCAL_ZONE, MINUTE
from chainhouse.operators import blocks, daily, gas, gas_percentiles
from chainhouse.operators.display import encode_identifiers, localize_buckets
from chainhouse.sources.chain import open_chain
from chainhouse.sources.scratch import new_output_path


def gas_series(
    spark: SparkSession,
    data_dir: str,
    start_ts: int | None = None,
    end_ts: int | None = None,
    bucket_s: int = 15 * MINUTE,
    zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Return mean gas price, transaction count and local time per bucket, for an optional range of epoch seconds."""
    return localize_buckets(
        gas.gas_series(open_chain(spark, data_dir), start_ts, end_ts, bucket_s), zone
    )


def gas_series_rollups(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the gas series for each bucket width on the gas page, partitioned by width, and read it back."""
    output_dir = output_dir or new_output_path(spark, "gas-rollups")
    rollups = gas.gas_series_rollups(open_chain(spark, data_dir))
    rollups.sortWithinPartitions("bucket_s", "bucket_ts").write.partitionBy(
        "bucket_s"
    ).parquet(output_dir)
    return (
        spark.read.schema(rollups.schema).parquet(output_dir).select(*rollups.columns)
    )


def block_gas_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean gas price per block."""
    return gas.block_gas_prices(open_chain(spark, data_dir))


def block_fee_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each block's fees into the amount burned and the amount paid to the block author."""
    return encode_identifiers(blocks.block_fee_split(open_chain(spark, data_dir)))


def gas_price_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact hourly gas price percentiles."""
    return gas_percentiles.gas_price_percentiles(open_chain(spark, data_dir))


def tip_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return slow, standard and fast tip suggestions for each block."""
    return gas_percentiles.tip_suggestions(open_chain(spark, data_dir))


def gas_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gas prices by local weekday and hour to show the cheapest times to transact."""
    return gas_percentiles.gas_heatmap(open_chain(spark, data_dir))


def gas_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gas price spikes, which indicate network congestion."""
    return gas_percentiles.gas_spikes(open_chain(spark, data_dir))


def top_gas_consumers(spark: SparkSession, data_dir: str, limit: int = 20) -> DataFrame:
    """Return the top recipients by gas used for each local day."""
    return encode_identifiers(
        daily.top_gas_consumers(open_chain(spark, data_dir), limit)
    )
