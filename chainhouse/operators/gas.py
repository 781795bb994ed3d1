"""Mean gas prices by block and over time.

Means are unweighted, per transaction, and include failed transactions but exclude null prices. `tx_count` includes
transactions with a null price. Buckets are aligned to the epoch, and empty buckets are omitted.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainhouse.functions.amounts import gwei_per_unit, mean_price_gwei, sum_gas_price
from chainhouse.functions.numbers import floor_to_multiple, or_zero
from chainhouse.functions.times import DAY, HOUR, MINUTE, WEEK
from chainhouse.operators.joins import skew_join
from chainhouse.sources.chain import Chain, Keys

# Lookback of each preset timeframe, in seconds before the request time.
TIMEFRAMES = {
    "Last 1 hour": HOUR,
    "Last 6 hours": 6 * HOUR,
    "Last 24 hours": DAY,
    "Last 7 days": 7 * DAY,
    "Last 30 days": 30 * DAY,
}
DEFAULT_TIMEFRAME = "Last 24 hours"
CUSTOM_TIMEFRAME = "Custom"

# Maps a maximum span (inclusive) to its bucket width. Longer spans use MAX_BUCKET_WIDTH.
BUCKET_FOR_SPAN = {
    6 * HOUR: MINUTE,
    DAY: 5 * MINUTE,
    7 * DAY: 15 * MINUTE,
    30 * DAY: HOUR,
}
MAX_BUCKET_WIDTH = 3 * HOUR
BUCKET_WIDTHS = [*BUCKET_FOR_SPAN.values(), MAX_BUCKET_WIDTH]


def block_gas_prices(chain: Chain, numbers: Keys = None) -> DataFrame:
    """Return the mean gas price of each block that has transactions."""
    transactions = chain.with_strays().transactions(
        "block_number", "gas_price", block_number=numbers
    )
    block_prices = transactions.groupBy("block_number").agg(
        F.count("*").alias("tx_count"),
        F.count("gas_price").alias("priced_tx"),
        mean_price_gwei().alias("avg_gas_price_gwei"),
    )
    return chain.without_strays(block_prices)


def gas_series(
    chain: Chain, start_ts: int | None, end_ts: int | None, bucket_s: int
) -> DataFrame:
    """Return the gas price series for an inclusive range of epoch seconds, oldest first. None means unbounded."""
    if bucket_s <= 0:
        raise ValueError(f"bucket_s must be positive, got {bucket_s}")
    return (
        chain.during(start_ts, end_ts)
        .timed_transactions("gas_price")
        .groupBy(
            floor_to_multiple(F.col("block_timestamp"), bucket_s).alias("bucket_ts")
        )
        .agg(
            mean_price_gwei().alias("avg_gas_price_gwei"),
            F.count("*").alias("tx_count"),
        )
        .orderBy("bucket_ts")
    )


def resolve_timeframes(requests: DataFrame) -> DataFrame:
    """Resolve each request to inclusive `start_ts` and `end_ts` bounds in epoch seconds, and a bucket width.

    Unknown presets, incomplete requests and custom ranges that do not end after they start are dropped.
    """
    timeframe = F.coalesce("timeframe", F.lit(DEFAULT_TIMEFRAME))
    lookback_map = F.create_map(
        *(F.lit(item) for preset in TIMEFRAMES.items() for item in preset)
    )
    is_valid_custom = (timeframe == CUSTOM_TIMEFRAME) & (
        F.col("custom_end") > F.col("custom_start")
    )
    request_ts = F.unix_seconds("asked_at")
    start = F.when(is_valid_custom, F.unix_seconds("custom_start")).otherwise(
        request_ts - F.try_element_at(lookback_map, timeframe)
    )
    end = F.when(is_valid_custom, F.unix_seconds("custom_end")).otherwise(request_ts)
    bounds = requests.select(
        "request_id", start.alias("start_ts"), end.alias("end_ts")
    ).dropna()

    span = F.col("end_ts") - F.col("start_ts")
    candidate_widths = [
        F.when(span <= max_span, width) for max_span, width in BUCKET_FOR_SPAN.items()
    ]
    return bounds.withColumn(
        "bucket_s", F.coalesce(*candidate_widths, F.lit(MAX_BUCKET_WIDTH)).cast("long")
    )


def filter_chain_to_timeframes(chain: Chain, timeframes: DataFrame) -> Chain:
    """Filter a chain to the range from the earliest start to the latest end of the resolved timeframes."""
    return chain.during(
        *timeframes.agg(or_zero(F.min("start_ts")), or_zero(F.max("end_ts"))).first()
    )


def join_timeframes(rows: DataFrame, timeframes: DataFrame) -> DataFrame:
    """Join each row to every resolved timeframe that contains its `block_timestamp`.

    Timeframes are exploded into the weeks they overlap, which turns the range join into an equi-join.
    """
    timestamp = F.col("block_timestamp")
    weeks = F.sequence(
        floor_to_multiple(F.col("start_ts"), WEEK), "end_ts", F.lit(WEEK)
    )
    return (
        rows.withColumn("week", floor_to_multiple(timestamp, WEEK))
        .transform(skew_join, timeframes.withColumn("week", F.explode(weeks)), "week")
        .where(timestamp.between(F.col("start_ts"), F.col("end_ts")))
        .drop("week")
    )


def gas_trend(chain: Chain, requests: DataFrame) -> DataFrame:
    """Compute the gas price series for every request in a single scan of the transactions."""
    timeframes = resolve_timeframes(requests)
    transactions = filter_chain_to_timeframes(chain, timeframes).timed_transactions(
        "gas_price"
    )
    request_sums = join_timeframes(
        aggregate_price_sums(transactions, F.col("block_timestamp")), timeframes
    )
    return _merge_into_buckets(request_sums, "request_id").drop("priced_tx")


def gas_summary(chain: Chain, requests: DataFrame) -> DataFrame:
    """Summarize each valid request's series with its point count and its latest, minimum and maximum mean price."""
    avg_price = F.col("avg_gas_price_gwei")
    summaries = (
        gas_trend(chain, requests)
        .groupBy("request_id")
        .agg(
            F.count("*").alias("points"),
            F.max_by(avg_price, "bucket_ts").alias("latest_gwei"),
            F.min(avg_price).alias("min_gwei"),
            F.max(avg_price).alias("max_gwei"),
        )
    )
    timeframes = resolve_timeframes(requests).select("request_id", "bucket_s")
    return timeframes.join(summaries, "request_id", "left").fillna({"points": 0})


def gas_series_rollups(chain: Chain) -> DataFrame:
    """Compute the full-history series at every bucket width in a single scan of the transactions."""
    minute_ts = floor_to_multiple(F.col("block_timestamp"), min(BUCKET_WIDTHS)).alias(
        "block_timestamp"
    )
    minute_sums = aggregate_price_sums(chain.timed_transactions("gas_price"), minute_ts)
    return _merge_into_buckets(
        minute_sums.withColumn(
            "bucket_s", F.explode(F.lit(BUCKET_WIDTHS).cast("array<long>"))
        )
    )


def aggregate_price_sums(transactions: DataFrame, timestamp: Column) -> DataFrame:
    """Compute price sums and counts per timestamp. Unlike means, these can be re-aggregated exactly."""
    return transactions.groupBy(timestamp).agg(
        sum_gas_price().alias("price_total"),
        F.count("*").alias("tx_count"),
        F.count("gas_price").alias("priced_tx"),
    )


def _merge_into_buckets(partial_sums: DataFrame, *keys: str) -> DataFrame:
    bucket_ts = floor_to_multiple(F.col("block_timestamp"), F.col("bucket_s")).alias(
        "bucket_ts"
    )
    return partial_sums.groupBy(*keys, "bucket_s", bucket_ts).agg(
        gwei_per_unit(F.sum("price_total"), F.sum("priced_tx")).alias(
            "avg_gas_price_gwei"
        ),
        F.sum("tx_count").alias("tx_count"),
        F.sum("priced_tx").alias("priced_tx"),
    )
