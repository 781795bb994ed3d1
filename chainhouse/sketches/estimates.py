"""Approximate counts and percentiles using Spark's mergeable sketches, built independently by each task."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainhouse.operators.ordering import top_rows
from chainhouse.operators.serving import explode_directions
from chainhouse.schemas import SENT
from chainhouse.sources.chain import Chain
from chainhouse.sources.scratch import materialize

# 2^14 entries give distinct counts a standard error of about 0.8%.
_DISTINCT_SKETCH_BITS = 14
# Bounds the percentile rank error to about 0.1%.
_QUANTILE_SKETCH_SIZE = 4_096
# Bounds the frequency error to about 0.02% of the total entry count.
_TRACKED_ADDRESSES = 10_000
# Pre-aggregate the per-task frequency sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256

ACTIVE_WINDOWS = {"active_1d": 1, "active_7d": 7, "active_30d": 30}
GAS_QUANTILES = {"p10_wei": 0.10, "p50_wei": 0.50, "p90_wei": 0.90, "p99_wei": 0.99}


def write_daily_sketches(chain: Chain, path: str) -> None:
    """Write the exact transaction count and a HyperLogLog sketch of addresses for each local day."""
    entries = explode_directions(chain.dated_transactions("from_address", "to_address"))
    entries.groupBy("local_date").agg(
        F.count_if(F.col("direction") == SENT).alias("tx_count"),
        F.hll_sketch_agg("address", _DISTINCT_SKETCH_BITS).alias("addresses"),
    ).write.parquet(path)


def active_addresses(spark: SparkSession, path: str) -> DataFrame:
    """Estimate active addresses over trailing 1-, 7- and 30-day windows from the stored daily sketches."""
    age_days = F.col("age")
    day_offsets = F.explode(F.lit(list(range(max(ACTIVE_WINDOWS.values())))))
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(age_days < days, F.col("addresses")))
        ).alias(name)
        for name, days in ACTIVE_WINDOWS.items()
    ]
    return (
        spark.read.schema("local_date date, tx_count long, addresses binary")
        .parquet(path)
        .withColumn("age", day_offsets)
        .groupBy(F.date_add("local_date", age_days).alias("local_date"))
        .agg(
            F.max(F.when(age_days == 0, F.col("tx_count"))).alias("tx_count"),
            *estimates,
        )
        .dropna(subset="tx_count")
    )


def gas_quantiles(chain: Chain) -> DataFrame:
    """Estimate gas price percentiles per local day, and for the period `all` by merging the daily KLL sketches."""
    daily_sketches = (
        chain.dated_transactions("gas_price")
        .dropna(subset="gas_price")
        .groupBy("local_date")
        .agg(
            F.kll_sketch_agg_bigint("gas_price", _QUANTILE_SKETCH_SIZE).alias("prices")
        )
    )
    period_sketches = (
        daily_sketches.withColumn(
            "period",
            F.explode(F.array(F.col("local_date").cast("string"), F.lit("all"))),
        )
        .groupBy("period")
        .agg(F.kll_merge_agg_bigint("prices", _QUANTILE_SKETCH_SIZE).alias("prices"))
    )
    return period_sketches.select(
        "period",
        F.kll_sketch_get_n_bigint("prices").alias("priced_tx"),
        *(
            F.kll_sketch_get_quantile_bigint("prices", F.lit(rank)).alias(name)
            for name, rank in GAS_QUANTILES.items()
        ),
    )


def heavy_addresses(chain: Chain, min_share: float = 0.0045) -> DataFrame:
    """Return the heavy hitters: addresses whose estimated share of all ledger entries is at least `min_share`.

    The default threshold includes every address above 0.5% and excludes every address below 0.4%.
    """
    max_items_tracked = F.lit(_TRACKED_ADDRESSES)
    partial_sketches = (
        chain.ledger("address")
        .withColumn("group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.hex("address"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("entries"),
        )
    )
    # Combining zero sketches raises an error, so group by a constant to return no rows for an empty ledger.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("entries").alias("total_entries"),
    )
    candidates = F.call_function(
        "approx_top_k_estimate", "sketch", F.lit(int(1 / min_share) + 1)
    )
    return (
        merged_sketch.select(F.inline(candidates), "total_entries")
        .where(F.col("count") >= F.col("total_entries") * min_share)
        .select(
            F.unhex("item").alias("address"),
            F.col("count").alias("estimated_entries"),
            "total_entries",
        )
    )


def shared_senders(chain: Chain, recipients: int = 20) -> DataFrame:
    """Estimate the union and intersection sizes of the sender sets for each pair of top recipients.

    The self-join runs on a fixed number of theta sketches rather than on individual senders.
    """
    transactions = chain.transactions("from_address", "to_address").dropna(
        subset="to_address"
    )
    top_recipients = top_rows(
        transactions.groupBy("to_address").count(),
        [F.desc("count"), "to_address"],
        recipients,
    )
    sketches = materialize(
        transactions.join(F.broadcast(top_recipients), "to_address")
        .groupBy("position", "to_address")
        .agg(F.theta_sketch_agg("from_address", _DISTINCT_SKETCH_BITS).alias("senders"))
    )
    preceding_positions = F.explode(F.sequence(F.lit(0), F.col("position") - 1))
    other_sketches = sketches.toDF("other_position", "other_address", "other_senders")
    pairs = sketches.withColumn("other_position", preceding_positions).join(
        other_sketches, "other_position"
    )
    union_sketch = F.theta_union("senders", "other_senders", _DISTINCT_SKETCH_BITS)
    return pairs.select(
        F.least("to_address", "other_address").alias("first"),
        F.greatest("to_address", "other_address").alias("second"),
        F.theta_sketch_estimate(union_sketch).alias("either_senders"),
        F.theta_sketch_estimate(F.theta_intersection("senders", "other_senders")).alias(
            "shared_senders"
        ),
    )
