"""Gas price statistics based on exact percentiles, which unlike means are robust to outliers such as mistyped prices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.amounts import WEI_TYPE, WEI_PER_GWEI, gwei_per_unit
from chainhouse.functions.numbers import floor_to_multiple, or_zero
from chainhouse.functions.times import DAY, HOUR, local_date, local_hour
from chainhouse.operators.joins import skew_join
from chainhouse.operators.ordering import calendar_window, exact_percentiles
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize, materialize_measured

TIP_PERCENTILES = {"slow_wei": 25, "standard_wei": 50, "fast_wei": 90}
# Maximum number of tips per block to collect into an array.
MAX_COLLECTED_TIPS = 10_000


def hourly_percentiles(
    transactions: DataFrame, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute hourly `priced_tx` and the named percentiles of non-null gas prices from timestamped transactions."""
    hour_ts = floor_to_multiple(F.col("block_timestamp"), HOUR).alias("hour_ts")
    price_counts = (
        transactions.dropna(subset="gas_price").groupBy(hour_ts, "gas_price").count()
    )
    hourly_stats = exact_percentiles(
        price_counts, ["hour_ts"], "gas_price", percentiles
    )
    return hourly_stats.withColumnRenamed("sample_size", "priced_tx")


def gas_price_percentiles(chain: Chain) -> DataFrame:
    """Return the hourly gas price distribution: minimum, p10, p50, p90, p99 and maximum."""
    percentiles = {
        "min_wei": 0,
        "p10_wei": 10,
        "p50_wei": 50,
        "p90_wei": 90,
        "p99_wei": 99,
        "max_wei": 100,
    }
    return hourly_percentiles(chain.timed_transactions("gas_price"), percentiles)


def tip_suggestions(
    chain: Chain, window_blocks: int = 20, listed_tips: int = MAX_COLLECTED_TIPS
) -> DataFrame:
    """Suggest slow, standard and fast tips for each block, from a trailing window of `window_blocks` block numbers.

    A tip is the gas price minus the block's base fee, floored at 0. Missing blocks do not widen the window.

    Each block's tips are normally collected into one array. Windows containing a block with more than `listed_tips`
    tips fall back to a slower, distributed ranking. Both paths are exact.
    """
    block_number = F.col("block_number")
    blocks = chain.blocks("block_number", "base_fee_per_gas")
    priced_transactions = chain.transactions("block_number", "gas_price").dropna()
    tip = F.greatest(F.col("gas_price") - or_zero("base_fee_per_gas"), F.lit(0))
    tips = materialize(
        skew_join(priced_transactions, blocks, "block_number").select(
            block_number, tip.alias("tip")
        )
    )
    skewed_blocks, skewed_block_count = materialize_measured(
        tips.groupBy(block_number).count().where(F.col("count") > listed_tips)
    )

    unskewed_tips = skew_join(tips, skewed_blocks, "block_number", "left_anti")
    tip_arrays = unskewed_tips.groupBy(block_number).agg(
        F.collect_list("tip").alias("tips")
    )
    suggestions = _percentiles_from_arrays(
        _explode_block_window(tip_arrays, window_blocks - 1)
    )
    if skewed_block_count:
        skewed_windows = _explode_block_window(skewed_blocks, window_blocks - 1)
        skewed_suggestions = _percentiles_by_rank(tips, skewed_windows, window_blocks)
        suggestions = suggestions.join(
            skewed_windows, "block_number", "left_anti"
        ).unionByName(skewed_suggestions)
    return (
        blocks.select(block_number)
        .join(suggestions, "block_number", "left")
        .fillna({"sample_size": 0})
    )


def gas_heatmap(chain: Chain) -> DataFrame:
    """Compute the mean and median gas price by local weekday (1 = Monday) and hour.

    The weekday and hour are null for invalid timestamps.
    """
    timestamp = F.col("block_timestamp")
    price = F.col("gas_price")
    count = F.col("count")
    cell = F.struct(
        (F.weekday(local_date(timestamp)) + 1).alias("weekday"),
        local_hour(timestamp).alias("local_hour"),
    )
    price_counts = (
        chain.timed_transactions("gas_price").groupBy(cell.alias("cell"), price).count()
    )
    means = price_counts.groupBy("cell").agg(
        F.sum(count).alias("tx_count"),
        gwei_per_unit(
            F.sum(price.cast(WEI_TYPE) * count), F.sum(F.when(price.isNotNull(), count))
        ).alias("avg_gas_price_gwei"),
    )
    medians = exact_percentiles(
        price_counts.dropna(), ["cell"], "gas_price", {"median": 50}
    )
    return means.join(medians, "cell", "left").select(
        "cell.*",
        "tx_count",
        "avg_gas_price_gwei",
        (F.col("median") / WEI_PER_GWEI).alias("median_gas_price_gwei"),
    )


def gas_spikes(chain: Chain, percent_of_baseline: int = 150) -> DataFrame:
    """Find runs of consecutive hours whose median gas price exceeds `percent_of_baseline` percent of the baseline.

    The baseline is the mean of the hourly medians over the preceding 24 hours.
    """
    hourly_medians = hourly_percentiles(
        chain.timed_transactions("gas_price"), {"level": 50}
    )
    hour_window = calendar_window("hour_ts")
    baseline_window = hour_window.rangeBetween(-DAY, -HOUR)
    median_price = F.col("level").cast(WEI_TYPE)
    # Cross-multiply to avoid rounding, so a median exactly at the threshold is never a spike.
    is_spike = (
        median_price * F.count("*").over(baseline_window) * 100
        > F.sum(median_price).over(baseline_window) * percent_of_baseline
    )
    spike_hours = hourly_medians.withColumn("spikes", is_spike).where("spikes")
    runs = spike_hours.withColumn(
        "run", F.col("hour_ts") - F.row_number().over(hour_window).cast("long") * HOUR
    )
    return (
        runs.groupBy("run")
        .agg(
            F.min("hour_ts").alias("start_ts"),
            (F.max("hour_ts") + HOUR).alias("end_ts"),
            F.max_by("hour_ts", F.struct("level", -F.col("hour_ts"))).alias("peak_ts"),
            F.max("level").alias("peak_wei"),
            F.sum("priced_tx").alias("priced_tx"),
        )
        .drop("run")
    )


def _explode_block_window(rows: DataFrame, offset: int) -> DataFrame:
    """Replicate each row for every block number from its own to its own plus `offset`, which may be negative."""
    block_number = F.col("block_number")
    return rows.withColumn(
        "block_number", F.explode(F.sequence(block_number, block_number + offset))
    )


def _percentiles_by_rank(
    tips: DataFrame, windows: DataFrame, window_blocks: int
) -> DataFrame:
    """Compute tip percentiles for the given windows from the count of each distinct tip."""
    relevant_tips = skew_join(
        tips,
        _explode_block_window(windows, 1 - window_blocks),
        "block_number",
        "left_semi",
    )
    block_tip_counts = relevant_tips.groupBy("block_number", "tip").count()
    exploded_counts = skew_join(
        _explode_block_window(block_tip_counts, window_blocks - 1),
        windows,
        "block_number",
        "left_semi",
    )
    window_tip_counts = exploded_counts.groupBy("block_number", "tip").agg(
        F.sum("count").alias("count")
    )
    return exact_percentiles(
        window_tip_counts, ["block_number"], "tip", TIP_PERCENTILES
    )


def _percentiles_from_arrays(tip_arrays: DataFrame) -> DataFrame:
    window_tips = tip_arrays.groupBy("block_number").agg(
        F.sort_array(F.flatten(F.collect_list("tips"))).alias("tips")
    )
    sample_size = F.size("tips").cast("long")
    percentile_cols = [
        F.element_at("tips", F.ceil(sample_size * percentile / 100).cast("int")).alias(
            name
        )
        for name, percentile in TIP_PERCENTILES.items()
    ]
    return window_tips.select(
        "block_number", sample_size.alias("sample_size"), *percentile_cols
    )
